"""Batch jobs that chain transforms and write their outputs. Each is safe to rerun after an interruption."""
