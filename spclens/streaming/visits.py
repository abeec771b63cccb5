"""Chamber visits per chamber and start hour, as visit rows stream in.

Rows re-delivered identically are dropped by streaming de-duplication on all
columns, whenever the copy arrives within the watermark; the watermark on the
start time (`late_tolerance`) bounds that state and admits rows loaded days
late. The aggregate keeps one state row per (chamber, hour, wafer) with its
visit count, so distinct wafers need no unbounded set: the serving view sums
the counts and counts the non-null wafers per (chamber, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spclens.streaming.sinks import UpdateSink, event_time, latest_per_key, wall_clock

LATE_TOLERANCE = "8 days"
STATE_SCHEMA = "chamber string, window_start timestamp_ntz, wafer string, visits bigint"


def visit_counts(visits: DataFrame, late_tolerance: str = LATE_TOLERANCE) -> DataFrame:
    """Streaming aggregate: distinct visit rows per (chamber, start hour, wafer)."""
    columns = visits.columns
    with_time = visits.withColumn("_event_time", event_time(F.col("start_time")))
    unique = with_time.withWatermark("_event_time", late_tolerance).dropDuplicates(
        [*columns, "_event_time"]
    )
    return unique.groupBy(
        "chamber", F.window("_event_time", "1 hour").alias("_window"), "wafer"
    ).agg(F.count(F.lit(1)).alias("visits")).select(
        "chamber", wall_clock(F.col("_window.start")).alias("window_start"), "wafer", "visits"
    )


def start_visit_counts(
    visits: DataFrame, sink_root: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming query; with `available_now` it stops once caught up."""
    writer = (
        visit_counts(visits)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateSink(sink_root))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_visit_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    """Visits and distinct wafers per (chamber, window_start) from the sink."""
    state = latest_per_key(
        spark, sink_root, ["chamber", "window_start", "wafer"], ["visits"], STATE_SCHEMA
    )
    return state.groupBy("chamber", "window_start").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.count("wafer").alias("wafers"),
    )
