"""Queries on bank accounts and the transfers between them."""
