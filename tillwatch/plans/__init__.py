"""Batch jobs that read inputs, apply operators and write outputs. All are safe to rerun after an interruption."""
