"""Readers and writers: typed raw tables, CSV files, model and detector stores."""
