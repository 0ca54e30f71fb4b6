"""Data sources and sinks: CSV files, topics, the store, databases and report folders."""
