"""Accounting and audit reports on the ledger: journals, movements, yields and samples."""
