"""Structured Streaming jobs over live sensor data, restartable from a checkpoint."""
