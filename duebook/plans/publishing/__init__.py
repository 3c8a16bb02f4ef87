"""Publish results: the reporting table, stored snapshots and file exports for external consumers."""
