"""Queries on the tag dictionary and catalog column metadata."""
