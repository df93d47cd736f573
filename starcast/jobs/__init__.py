"""Batch jobs that write to storage. Each takes its input and output paths."""
