"""Reusable series operators; each takes and returns DataFrames."""
