"""Batch queries on topic messages."""
