"""Control limits proposed from a chart's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.functions.zones import control_zone, is_out_of_control, validity_flag
from spclens.session import materialize

# A table with a row per chart is sent to every task up to this many rows; a larger one is
# joined by shuffle.
BROADCAST_CHARTS = 10_000


def _by_chart(points: DataFrame, charts: DataFrame) -> DataFrame:
    """Points joined to a checkpointed table with one row per chart."""
    if charts.count() <= BROADCAST_CHARTS:
        charts = F.broadcast(charts)
    return points.join(charts, "chart_id")


def proposed_control_limits(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Per chart the mean and three standard deviations of its valid points without outliers.

    Points further than three deviations from the mean are dropped, and again from what is
    left, until none is. What is left is always a range of values, so only the bounds of that
    range are kept between passes, and points are never written again. Each pass is one
    aggregate over all charts that still change; it combines before the shuffle, so a chart
    with most of the points is summed by many tasks.

    points counts the valid points with a finite value, points_used those left, and out_now
    those outside the limits they have today. A single point is its own centerline and gets
    no limits.
    """
    zone = control_zone(F.col("value"), F.col("centerline"), F.col("lo_control_lmt"),
                        F.col("up_control_lmt"))
    valid = validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y"
    finite = F.abs("value") < float("inf")
    values = materialize(
        points.where(valid & finite)
        .join(limits, ["chart_id", "limit_id"], "left")
        .select("chart_id", "value", is_out_of_control(zone).alias("out_now"))
    )
    summary = [
        F.min("value").alias("low"), F.max("value").alias("high"),
        F.count(F.lit(1)).alias("points_used"),
        # Equal values have themselves as their mean, which a rounded sum might miss.
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value"))
        .alias("centerline"),
        F.stddev_samp("value").alias("deviation"),
    ]
    lower = F.col("centerline") - 3 * F.col("deviation")
    upper = F.col("centerline") + 3 * F.col("deviation")
    settled = (F.col("low") >= lower) & (F.col("high") <= upper)
    settled = F.coalesce(settled, F.lit(True)).alias("settled")

    totals = materialize(values.groupBy("chart_id").agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("out_now"), F.lit(1))).alias("out_now"),
    ))
    found = materialize(values.groupBy("chart_id").agg(*summary).select("*", settled))
    done = found.where("settled")
    changing = found.where("NOT settled")
    while not changing.isEmpty():
        bounds = changing.select("chart_id", lower.alias("lower"), upper.alias("upper"))
        left = _by_chart(values, bounds).where("value BETWEEN lower AND upper")
        found = materialize(left.groupBy("chart_id").agg(*summary).select("*", settled))
        done = done.union(found.where("settled"))
        changing = found.where("NOT settled")
    return totals.join(done, "chart_id").select(
        "chart_id", "centerline", lower.alias("lo_control_lmt"), upper.alias("up_control_lmt"),
        "points", "points_used", "out_now",
    )
