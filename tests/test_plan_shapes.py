"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from radlake.fields import PAYLOAD_COL
from radlake.frames import join_null_safe
from radlake.queries.index import discover_queries
from radlake.session import apply_defaults
from radlake.sources.dataset import raw_instances
from tests.support import data_dir, executed_plan

QUERIES = discover_queries()


def count_json_parses(plan: str) -> int:
    """Count the ``from_json`` calls applied to every row, excluding the check run on parse failures."""
    return plan.count("from_json(") - plan.count(
        "from_json(StructField(body,ArrayType(StructType(),"
    )


@pytest.fixture(scope="module")
def plan_of(spark):
    """Return a function that gets a query's physical plan with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_plan(query_name: str) -> str:
        return executed_plan(QUERIES[query_name](session, data_dir("sf0.001")))

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "instance_extract",
        "series_constant_violations",
        "dose_report_inventory",
    ],
)
def test_payloads_are_read_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan .*raw_instances", plan)) == 1
    assert count_json_parses(plan) == 1


def find_payload_sorts_and_shuffles(df) -> list[str]:
    """Return the names of the Sort and Exchange nodes whose schema includes the payload column."""
    node_names = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if (
            re.search("Sort|Exchange", node.nodeName())
            and PAYLOAD_COL in node.schema().fieldNames()
        ):
            node_names.append(node.nodeName())
    return node_names


@pytest.mark.parametrize(
    "name",
    [
        "instance_extract",
        "threshold_filter",
        "series_type_assign",
        "manufacturer_config_groups",
    ],
)
def test_row_level_queries_have_no_shuffle_or_join(plan_of, name):
    assert not re.search("Exchange|Join", plan_of(name))


@pytest.mark.parametrize(
    "name", ["thickness_by_vendor", "parameter_trend", "study_duration"]
)
def test_exact_percentiles_scan_once_without_collecting_groups(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "EqualTo(modality,CT)" in plan
    assert not re.search(
        "percentile|collect_|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = re.findall("FileScan .*", plan_of("dose_outliers"))
    assert "GreaterThan(ctdi_vol,14.0)" in scan
    assert "protocol_name" not in scan


@pytest.mark.parametrize(("hub", "how"), [("NULL", "inner"), ("1", "left")])
def test_aqe_splits_skewed_partition_when_lookup_is_not_broadcast(spark, hub, how):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    skewed_df = session.range(30_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 10 = 0, id, {hub}) AS key"
    )
    joined = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    assert len(joined.collect()) == 30_000
    assert "skew=true" in executed_plan(joined)
