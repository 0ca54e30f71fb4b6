"""Fraud scores, anomaly scores and account segments, fitted with Spark ML and applied as column expressions."""
