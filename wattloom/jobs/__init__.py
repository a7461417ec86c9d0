"""Batch jobs that read and write tables. Each is safe to interrupt and rerun."""
