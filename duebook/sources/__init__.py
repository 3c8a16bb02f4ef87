"""Data I/O: source schemas, scratch storage, versioned tables and JDBC targets."""
