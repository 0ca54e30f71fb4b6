"""Queries that run a streaming job until all messages in the topic are consumed."""
