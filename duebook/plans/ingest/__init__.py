"""Data ingestion: source exports, partner bank files, the change log and archiving."""
