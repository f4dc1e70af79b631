"""Batch jobs that write to a store. Each is idempotent and can be restarted after a failure."""
