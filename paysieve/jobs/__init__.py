"""Batch jobs that write tables, topics or reports to caller-supplied locations."""
