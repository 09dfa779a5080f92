"""Readers and writers for landed files, catalog tables and scratch storage."""
