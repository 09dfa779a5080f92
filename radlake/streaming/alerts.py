"""Alerts on CT series whose dose exceeds the reference level for their body region."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radlake.fields import FIELDS_BY_NAME, SERIES_KEY, get_fields
from radlake.frames import join_null_safe
from radlake.operators.dose_levels import ADULT_REFERENCE_LEVELS, with_reference_levels
from radlake.operators.extract import prefilter_by_substrings, with_fields
from radlake.plans import defaults
from radlake.sources.scratch import temporary
from radlake.sources.upserts import UpsertTable
from radlake.streaming.runner import StreamSettings, stream_raw

_ALERT_KEY = (*SERIES_KEY, "region")


def find_excess_doses(
    raw: DataFrame, levels: Mapping[str, float] = ADULT_REFERENCE_LEVELS
) -> DataFrame:
    """Return the series key, region and reference level of each non-scout CT row whose dose exceeds that level."""
    fields = get_fields("modality", "image_type", "body_part_examined", "ctdi_vol")
    images_df = with_fields(
        prefilter_by_substrings(raw, FIELDS_BY_NAME["ctdi_vol"].path), fields
    )
    return (
        with_reference_levels(images_df, levels)
        .filter("ctdi_vol > drl_mgy")
        .select(*_ALERT_KEY, "drl_mgy")
    )


def start_dose_alerts(
    spark: SparkSession,
    raw: str,
    settings: StreamSettings,
    target: str = defaults.DOSE_ALERTS_TABLE,
    levels: Mapping[str, float] = ADULT_REFERENCE_LEVELS,
) -> StreamingQuery:
    """Append one alert per series and region, in the first micro-batch with an excess dose.

    Alerts are deduplicated against the target table rather than streaming state, so
    neither late-arriving images nor replayed batches produce duplicates.
    """
    table = UpsertTable(spark, target, _ALERT_KEY)

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with temporary(spark, batch_df.distinct(), "alerts") as alerts_df:
            if table.exists:
                alerts_df = join_null_safe(
                    alerts_df,
                    table.lookup(alerts_df, columns=[]),
                    _ALERT_KEY,
                    "left_anti",
                )
            table.upsert(alerts_df, "stream", batch_id)

    excess_doses_df = find_excess_doses(stream_raw(spark, raw, settings), levels)
    return settings.writer(excess_doses_df).foreachBatch(append_new_alerts).start()
