"""Batch jobs that read input from storage, apply operators and write the results."""
