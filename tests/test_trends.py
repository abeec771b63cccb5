"""Trend rules on a made-up series, cut into blocks shorter and longer than it."""

import pytest

from spclens.operators.reviews import chart_trend_rules

VALUES = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0]


@pytest.mark.parametrize("block", [5, 7, 1000])
def test_trends_cross_block_edges(spark, block):
    points = spark.createDataFrame(
        [(i, 1, 1, i, v, "Y", "Y") for i, v in enumerate(VALUES)],
        "spcs_id long, chart_id long, limit_id long, chart_point_seq long, value double, "
        "valid_flag string, standard_flag string",
    )
    limits = points.sparkSession.createDataFrame(
        [(1, 1, 4.0, 0.0, 8.0)],
        "chart_id long, limit_id long, centerline double, lo_control_lmt double, "
        "up_control_lmt double",
    )
    sessions = points.selectExpr(
        "spcs_id", "TIMESTAMP_NTZ '2026-12-01 00:00:00' AS data_collection_time"
    )
    rows = chart_trend_rules(points, limits, sessions, block=block).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(VALUES) + 1))
    # Six points in a row rise up to the sixth and seventh; equal neighbours end the trend.
    assert sorted(r.position for r in rows if r.rising) == [6, 7]
    assert sorted(r.position for r in rows if r.falling) == [13]
