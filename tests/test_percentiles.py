"""Test exact percentiles against NumPy and approximate percentiles against exact ranks."""

import math

import numpy as np
import pytest

from radlake.operators.percentiles import (
    compute_exact_percentiles,
    build_percentile_names,
)
from radlake.queries.archive.parameters import approx_parameter_percentiles
from radlake.queries.index import with_definitions
from tests.support import assert_rows

FRACTIONS = build_percentile_names([0, 0.001, 0.25, 0.5, 0.999, 1])


def test_exact_percentiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(7)
    groups = {
        "wide": rng.standard_normal(3000) * 10.0 ** rng.integers(-8, 4, 3000),
        "within one bin": 1000 + rng.random(2000) * 1e-3,
        "few values": rng.choice([0.625, 1.25, 5.0], 4000),
        "around zero": [-5e-324, -0.0, 0.0, 0.0, 5e-324, 1e300],
        "single": [3.5],
        None: [2.0, 1.0],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("single", None), ("no values", None)]
    df = spark.createDataFrame(rows, "key string, value double")

    expected = [("no values", 1, 0, 0, None, *[None] * len(FRACTIONS))]
    for key, values in groups.items():
        counts = (
            len(values) + (key == "single"),
            len(values),
            sum(int(v < 0) for v in values),
        )
        quantiles = np.quantile(values, list(FRACTIONS.values())).tolist()
        expected.append((key, *counts, float(np.mean(values)), *quantiles))
    assert_rows(compute_exact_percentiles(df, ["key"], "value", FRACTIONS), expected)


def test_percentiles_without_grouping_keys(spark):
    assert (
        compute_exact_percentiles(spark.range(10), [], "id", {"median": 0.5}).first()[
            "median"
        ]
        == 4.5
    )


def test_rejects_out_of_range_fractions(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_exact_percentiles(spark.range(1), [], "id", {"p50": 50})


def test_approximate_percentile_rank_error_is_within_one_percent(spark, tables, duck):
    query = """
        SELECT (modality, manufacturer_model_name, name), list(value ORDER BY value)
        FROM archive UNPIVOT (value FOR name IN (slice_thickness, kvp, ctdi_vol, repetition_time, echo_time))
        WHERE scout_free GROUP BY ALL
    """
    groups = dict(duck.sql(with_definitions(query)).fetchall())
    rows = approx_parameter_percentiles(spark, tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row[:3]]
        assert row.value_count == len(values)
        for name, fraction in build_percentile_names([0.5, 0.9, 0.99]).items():
            min_rank = max(math.floor((fraction - 0.01) * len(values)), 1)
            max_rank = min(math.ceil((fraction + 0.01) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]
