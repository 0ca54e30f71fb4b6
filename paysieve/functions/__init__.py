"""Column expressions that run in the JVM and behave the same on batch and streaming DataFrames."""
