"""Test the models against NumPy references, held-out accuracy and expected invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY
from radlake.operators import models
from radlake.queries.archive.models import (
    dose_expectation_model,
    mr_protocol_clusters,
    scout_classifier,
)
from radlake.queries.index import with_definitions
from tests.builders import series_row, series_table
from tests.support import assert_rows


def join_with_input_series(result, duck, condition):
    """Join ``result`` one-to-one with the series matching ``condition`` and return a pandas DataFrame."""
    expected = duck.sql(with_definitions(f"FROM archive WHERE {condition}")).df()
    actual = result.toArrow().to_pandas()
    joined = actual.merge(
        expected, on=list(SERIES_KEY), suffixes=("", "_input"), validate="1:1"
    )
    assert len(joined) == len(actual) == len(expected) > 0
    return joined


def test_expected_doses_match_least_squares_fit(spark, tables, duck):
    positive_filter = (
        "ctdi_vol > 0 AND kvp > 0 AND xray_tube_current > 0 AND exposure_time > 0"
    )
    result = dose_expectation_model(spark, tables)
    rows = join_with_input_series(
        result, duck, f"scout_free AND modality = 'CT' AND {positive_filter}"
    )
    is_head = rows.part.str.contains("HEAD|BRAIN", na=False)
    log_settings = np.log(rows[list(models.TECHNIQUE_SETTINGS)].astype(float))
    design_matrix = np.column_stack([np.ones(len(rows)), log_settings, is_head])
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(rows.ctdi_vol))[0]
    )
    np.testing.assert_allclose(rows.expected_ctdi, fitted, rtol=1e-9)
    np.testing.assert_allclose(rows.dose_ratio, rows.ctdi_vol / fitted, rtol=1e-9)


def test_dose_model_handles_constant_and_collinear_features(spark):
    rows = [
        series_row(
            str(n), kvp=120.0, xray_tube_current=n, exposure_time=3 * n, ctdi_vol=n / 2
        )
        for n in range(1, 30)
    ]
    assert_rows(
        models.predict_doses(series_table(spark, *rows)), [(1.0,)] * 29, "dose_ratio"
    )


def test_scout_model_is_no_worse_than_rule_baseline_on_held_out_series(
    spark, tables, duck
):
    rows = join_with_input_series(
        scout_classifier(spark, tables), duck, "modality = 'CT'"
    )
    assert rows.scout_score.between(0, 1).all()
    assert (rows.predicted_scout == (rows.scout_score >= 0.5)).all()
    assert (rows.is_held_out == (rows.study_date >= "2025-01-01")).all()
    held_out = rows[rows.is_held_out & rows.known_scout.notna()]
    baseline = (held_out.instance_count <= 5) & (held_out.slice_thickness > 50)
    assert held_out.known_scout.nunique() == 2
    assert (held_out.predicted_scout != held_out.known_scout).sum() <= (
        baseline != held_out.known_scout
    ).sum()


def test_scout_model_uses_only_training_labels(spark):
    def make_rows(prefix, count, image_type, thickness):
        attributes = {
            "image_type": image_type,
            "instance_count": 8,
            "slice_thickness": thickness,
        }
        return [series_row(f"{prefix}{n}", **attributes) for n in range(count)]

    series = series_table(
        spark,
        *make_rows("train", 20, ["SCOUT"], 10.0),
        *make_rows("held", 20, ["SCOUT"], 1.0),
        *make_rows("new like train", 1, None, 11.0),
        *make_rows("new like held", 1, None, 1.0),
    )
    scored = models.score_scouts(
        series, F.col("series_instance_uid").startswith("held")
    )
    expected = [("new like train0", True), ("new like held0", False)]
    assert_rows(
        scored.where("known_scout IS NULL"),
        expected,
        "series_instance_uid",
        "predicted_scout",
    )


def test_series_are_assigned_to_nearest_centroid(spark, tables, duck):
    mr_filter = "scout_free AND modality = 'MR' AND repetition_time > 0 AND echo_time > 0 AND flip_angle > 0"
    rows = join_with_input_series(mr_protocol_clusters(spark, tables), duck, mr_filter)
    points = np.column_stack(
        [np.log(rows.repetition_time), np.log(rows.echo_time), rows.flip_angle]
    )
    points /= points.std(axis=0)
    assert set(rows.cluster_id) == set(range(6))
    centroids = np.array(
        [points[rows.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[rows.index, rows.cluster_id] - distances.min(axis=1)
    ).max() <= 0.04


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 7])
def test_cluster_count_matches_distinct_points_up_to_k(spark, distinct_points):
    angles = [
        10.0 * n + 10 for n in range(distinct_points) for _ in range(1 if n else 500)
    ]
    rows = [
        series_row(
            str(n),
            str(angle),
            modality="MR",
            repetition_time=7.0,
            echo_time=3.0,
            flip_angle=angle,
        )
        for n, angle in enumerate(angles)
    ]
    clustered = models.cluster_mr_timings(series_table(spark, *rows)).collect()
    assert len(clustered) == len(rows)
    assert (
        len({(row.study_instance_uid, row.cluster_id) for row in clustered})
        == distinct_points
    )
    assert {row.cluster_id for row in clustered} == set(range(min(distinct_points, 6)))
