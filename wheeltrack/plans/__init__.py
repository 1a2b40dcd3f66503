"""Batch jobs that read their input, apply operators and write to an output directory."""
