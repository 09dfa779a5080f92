"""Jobs and queries on ``raw_instances`` and ``landing_lines``, which hold JSON payloads."""
