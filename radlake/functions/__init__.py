"""Row-level expressions.

``sql``, ``values``, ``json_text`` and ``payload`` generate SQL strings, so DataFrames and
persistent views can share the same logic. The other modules return ``Column`` objects.
"""
