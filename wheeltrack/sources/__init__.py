"""Readers and writers for XML traces, CSV directories and stored tables."""
