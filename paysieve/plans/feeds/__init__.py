"""Queries on the loaded card and bank feeds."""
