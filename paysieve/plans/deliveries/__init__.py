"""Queries on delivered CSV files."""
