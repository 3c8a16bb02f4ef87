"""Reports on portfolio status and collection performance."""
