"""Relational operators assembled from Spark's DataFrame API."""
