"""Data quality checks for source table errors that the nightly job would silently propagate."""
