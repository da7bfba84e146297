"""Batch jobs that read their inputs, overwrite or append to tables and report run metrics."""
