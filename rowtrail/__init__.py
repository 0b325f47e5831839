"""Bulk table changes, audit history, point-in-time recovery and schema migration on Spark."""

__version__ = "0.1.0"
