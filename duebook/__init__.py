"""Loan and lease delinquency analytics on Apache Spark."""

from duebook.book import Book
from duebook.rules import Rules
from duebook.settings import Settings

__all__ = ["Book", "Rules", "Settings"]
