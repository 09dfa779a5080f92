"""Test that salted joins match unsalted joins and mitigate key skew without AQE."""

import pytest
from pyspark.sql import functions as F

from radlake.frames import join_null_safe, join_salted
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    # Hot keys: null, one duplicated in the lookup and one missing from it. The join key types differ.
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(400).selectExpr("id", key_expr)
    lookup = spark.createDataFrame(
        [(None, "a"), (7, "b"), (7, "c"), (11, "d"), (12, "e")], "key int, value string"
    )
    salted = join_salted(skewed_df, lookup, ["key"], ["id"], how, part_rows=10)
    assert salted.columns == join_null_safe(skewed_df, lookup, ["key"], how).columns
    assert_same_rows(salted, join_null_safe(skewed_df, lookup, ["key"], how))


@pytest.mark.parametrize("hub", ["NULL", "1"])
def test_salting_distributes_hot_key_across_partitions(spark, hub):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    skewed_df = session.range(30_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hub}, id) AS key"
    )
    joined = join_salted(
        skewed_df, skewed_df.select("key").distinct(), ["key"], ["id"], part_rows=100
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_000


def test_empty_input_returns_empty_result(spark):
    lookup = spark.range(3).selectExpr("id AS key")
    assert join_salted(
        spark.range(0).selectExpr("id", "id AS key"), lookup, ["key"], ["id"], "left"
    ).isEmpty()
