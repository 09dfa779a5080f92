"""Models fitted to the series index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlake.operators import models
from radlake.sources.dataset import archive_series


def dose_expectation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CT dose with the dose predicted from its technique settings."""
    return models.predict_doses(archive_series(spark, data_dir))


def scout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each CT series with a scout classifier trained on labelled series from before 2025."""
    is_holdout = F.col("study_date") >= dt.date(2025, 1, 1)
    return models.score_scouts(archive_series(spark, data_dir), is_holdout)


def mr_protocol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MR series into six clusters by their timing parameters."""
    return models.cluster_mr_timings(archive_series(spark, data_dir), k=6)
