"""Reporting queries on the store."""
