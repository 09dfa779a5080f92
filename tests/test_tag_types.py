"""Tests for batched validation of tag values against their declared types."""

from radlake.operators.quality import validate_tag_types
from tests.builders import instance, raw_table, tag
from tests.support import assert_rows, executed_plan


def test_validation_preaggregates_values_and_counts_duplicates(spark):
    values = ["1.5"] * 4 + ["2,0"] * 3 + [""] * 2
    report_df = validate_tag_types(
        raw_table(
            spark, *(instance(tags={"00180050": tag(v, vr="DS")}) for v in values)
        )
    )
    assert "MapInArrow" in executed_plan(report_df)
    assert_rows(report_df, [("00180050", "DS", 9, 5, "")])
