"""Queries that maintain or audit the store."""
