"""Large values and daylight-saving gaps; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from spclens.functions.text import micros_between
from spclens.operators.reviews import tool_matching_by_chart
from spclens.streaming.sinks import event_time, wall_clock


def test_time_differences_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2026-03-08 01:30:00' a, timestamp_ntz'2026-03-08 02:30:00.000001' b"
        )
        row = df.select(
            micros_between(F.col("a"), F.col("b")), (wall_clock(event_time(F.col("b"))) == F.col("b"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (3_600_000_001, True)


def test_spread_of_large_values(spark):
    from spclens.config import MEASUREMENT_SCHEMA

    empty = spark.createDataFrame([], MEASUREMENT_SCHEMA)
    values = [("TA", 1e9), ("TA", 1e9 + 0.5), ("TB", 1e9 + 1), ("TB", 1e9 + 2), ("TB", 1e9 + 3)]
    rows = spark.createDataFrame(values, "entity string, raw_value double").select(
        "*", F.lit("chart").alias("chart_test_name"), F.lit("90").alias("spc_chart_subset"),
        F.lit("Y").alias("valid"),
    )
    df = empty.unionByName(rows, allowMissingColumns=True)
    got = {r.entity: r for r in tool_matching_by_chart(df).collect()}
    assert got["TA"].stddev == pytest.approx(0.125**0.5, rel=1e-6)
    assert got["TA"].others_stddev == pytest.approx(1.0, rel=1e-6)
    assert got["TB"].mean_diff == pytest.approx(1.75, rel=1e-6)
