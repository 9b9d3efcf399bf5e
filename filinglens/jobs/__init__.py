"""Batch jobs that write data. Each is idempotent and safe to rerun after an interruption."""
