"""Structured Streaming jobs over the churn feed."""
