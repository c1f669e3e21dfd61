"""Batch jobs. Each validates its inputs, publishes tables, and is safe to rerun if interrupted."""
