"""Sharing the sort of each series' tags between tasks. Every id and value here is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from radlake.fields import INSTANCE_UID_COL, PAYLOAD_COL
from radlake.operators import tags
from radlake.plans import tag_view
from radlake.sources.tables import replace_table
from tests.builders import payload, tag
from tests.support import assert_rows, executed_plan


def instances(spark, count: int):
    """Generate series of 100 instances, with each series' first slice thickness cycling through 0, 1 and 2."""
    payload_template = payload(None, "s%d", tags={"00180050": tag("%d", vr="DS")})
    return spark.range(count).select(
        F.format_string("i%010d", "id").alias(INSTANCE_UID_COL),
        F.format_string(payload_template, F.expr("id DIV 100"), F.col("id") % 3).alias(
            PAYLOAD_COL
        ),
    )


def get_sort_partition_count(df) -> int:
    return int(
        re.search(
            r"hashpartitioning\(series_uid.*lane#\d+, (\d+)\)", executed_plan(df)
        )[1]
    )


@pytest.mark.parametrize("rows", [100_000_000, 1_000_000_000])
def test_rows_per_sort_partition_stay_constant_as_table_grows(spark, rows):
    assert (
        rows / get_sort_partition_count(tags.top_values(instances(spark, rows)))
        == 250_000
    )


def test_sort_respects_higher_shuffle_partitions_setting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    assert (
        get_sort_partition_count(tags.top_values(instances(session, 300_000))) == 1000
    )


@pytest.mark.parametrize("rows", [0, 300])
def test_small_table_has_no_explicit_partition_count(spark, rows):
    top_values_df = tags.top_values(instances(spark, rows))
    assert "REPARTITION_BY_NUM" not in executed_plan(top_values_df)
    assert top_values_df.count() == rows // 100


def test_top_values_sorts_large_table_once(spark):
    top_values_df = tags.top_values(instances(spark, 300_000))
    assert_rows(
        top_values_df,
        [("00180050", value + 1, str(value), 1000, 3) for value in range(3)],
    )
    assert (
        executed_plan(top_values_df)
        .partition("== Initial Plan ==")[0]
        .count("partial_min(")
        == 1
    )


def test_tag_view_avoids_partition_skew_on_large_table(spark, workspace):
    source_table, keyword_table, view_name = map(
        workspace.table, ("raw", "keywords", "tags")
    )
    replace_table(instances(spark, 300_000), source_table)
    replace_table(
        spark.sql(
            "SELECT '00180050' AS tag_id, 'Thickness' AS tag_keyword, 'mm' AS tag_name"
        ),
        keyword_table,
    )
    view_df = tag_view.publish_tag_view(spark, source_table, keyword_table, view_name)
    partition_sizes = [
        row["count"]
        for row in view_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 50
