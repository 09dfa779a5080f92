"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package; see ``README.md`` in this directory for details.
"""
