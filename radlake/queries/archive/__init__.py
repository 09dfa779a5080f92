"""Queries on ``archive_series``, the curated series index."""
