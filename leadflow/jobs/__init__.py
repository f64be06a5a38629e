"""Batch jobs that write tables or documents. Each is safe to rerun, even after an interruption."""
