"""Out-of-control chart points per tool and collection hour, as sessions stream in.

Sessions arrive as a stream (in load order); entity rows, measurement sets,
chart points and limits are static. Only valid out-of-control points can be
counted, so the static side is pre-joined once, when the query starts, into a
small checkpointed snapshot (tool, session, collection time, point) that each
micro-batch joins; the large point table is not rescanned per micro-batch, and
a restart takes a fresh snapshot. The
aggregate keeps one state row per (tool, hour window) and a watermark on the
collection time, so sessions loaded up to `late_tolerance` after later ones
still land in their own hour; state older than that is dropped. Updated
windows are written by an idempotent micro-batch sink, and the checkpoint
lets a restarted query resume without losing or re-counting sessions.

Points are counted once per tool and window: repeated entity rows would
repeat a point, so the stream drops duplicate (tool, point, collection time)
rows with state bounded by the same watermark, instead of de-duplicating the
static entity table in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spclens.functions.zones import control_zone, is_out_of_control, validity_flag
from spclens.session import materialize
from spclens.streaming.sinks import UpdateSink, event_time, latest_per_key, wall_clock

LATE_TOLERANCE = "14 days"
RESULT_SCHEMA = "entity string, window_start timestamp_ntz, points bigint"


def _valid_excursions(tables: Mapping[str, DataFrame]) -> DataFrame:
    points = tables["spc_chart_point"].join(tables["spc_chart_limit"], ["chart_id", "limit_id"],
                                            "left")
    zone = control_zone(F.col("value"), F.col("centerline"), F.col("lo_control_lmt"),
                        F.col("up_control_lmt"))
    valid = validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y"
    return points.where(valid & is_out_of_control(zone)).select(
        "spcs_id", "measurement_set_name", "chart_point_seq"
    )


def excursion_snapshot(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Static side of the stream: (spcs_id, collection time, entity, point) of every
    valid out-of-control point, one row per entity row, materialised once."""
    entities = tables["spc_entity"].select("spcs_id", "entity", "data_collection_time")
    sets = tables["spc_measurement_set"].select("spcs_id", "measurement_set_name")
    joined = entities.join(sets, "spcs_id", "inner").join(
        _valid_excursions(tables), ["spcs_id", "measurement_set_name"], "inner"
    )
    return materialize(
        joined.select("spcs_id", "data_collection_time", "entity", "chart_point_seq")
    )


def hourly_out_of_control(
    sessions: DataFrame, tables: Mapping[str, DataFrame], late_tolerance: str = LATE_TOLERANCE
) -> DataFrame:
    """Streaming aggregate: out-of-control valid points per (entity, collection hour)."""
    arriving = sessions.select(
        "spcs_id", "data_collection_time",
        event_time(F.col("data_collection_time")).alias("_event_time"),
    ).withWatermark("_event_time", late_tolerance)
    joined = arriving.join(
        excursion_snapshot(tables), ["spcs_id", "data_collection_time"], "inner"
    )
    unique = joined.dropDuplicates(["entity", "chart_point_seq", "_event_time"])
    return unique.groupBy("entity", F.window("_event_time", "1 hour").alias("_window")).agg(
        F.count(F.lit(1)).alias("points")
    ).select("entity", wall_clock(F.col("_window.start")).alias("window_start"), "points")


def start_hourly_out_of_control(
    sessions: DataFrame,
    tables: Mapping[str, DataFrame],
    sink_root: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming query; with `available_now` it stops once caught up."""
    writer = (
        hourly_out_of_control(sessions, tables)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateSink(sink_root))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_out_of_control(spark: SparkSession, sink_root: str) -> DataFrame:
    """Current counts per (entity, window_start) from the sink."""
    return latest_per_key(spark, sink_root, ["entity", "window_start"], ["points"], RESULT_SCHEMA)
