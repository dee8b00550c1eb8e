"""Spark transformations shared by the corpus jobs."""
