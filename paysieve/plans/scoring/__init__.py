"""Queries that train and apply models."""
