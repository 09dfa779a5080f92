"""Default table names used by the jobs."""

RAW_TABLE = "raw.instances"
STREAMED_RAW_TABLE = "raw.streamed_instances"
VARIANT_RAW_TABLE = "raw.variant_instances"
MERGED_RAW_TABLE = "raw.current_instances"
DROPPED_LINES_TABLE = "raw.dropped_lines"
TAG_VIEW = "raw.series_tags"

SERIES_TABLE = "curated.series"
STUDY_TABLE = "curated.studies"
LIVE_SERIES_TABLE = "curated.series_live"
DOSE_EVENTS_TABLE = "curated.dose_events"
PRIVATE_VALUES_TABLE = "curated.private_values"
ANALYST_EXPORT_TABLE = "curated.analyst_export"

EXPECTATIONS_TABLE = "monitoring.series_expectations"
DAILY_INGEST_TABLE = "monitoring.daily_ingest"
DOSE_ALERTS_TABLE = "monitoring.dose_alerts"

RULES_TABLE = "lookup.series_type_rules"
KEYWORD_TABLE = "lookup.tag_keywords"
