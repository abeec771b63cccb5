"""Idempotent micro-batch sink for streaming aggregates in update mode.

Each micro-batch writes the aggregate rows it updated to
`root/batch_id=<id>/attempt=<uuid>`. A batch re-run after a failure writes an
identical new attempt (Structured Streaming replays a batch with the same
input and state version), so readers may take any attempt; the current value
of a key is the one from its highest batch id. Nothing is deleted or
overwritten, so a crash at any point leaves the sink readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spclens.functions.text import micros_between

_EPOCH_NTZ = "1970-01-01 00:00:00"


def event_time(col: Column) -> Column:
    """A zone-less time as the zoned TIMESTAMP that watermarks and windows require.

    The wall-clock value is read as UTC without consulting the session time
    zone, so hourly windows align with wall-clock hours in every zone.
    """
    return F.timestamp_micros(micros_between(F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col))


def wall_clock(col: Column) -> Column:
    """Back from `event_time`'s TIMESTAMP to the zone-less wall-clock value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


class UpdateSink:
    """`foreachBatch` target writing each micro-batch's updated rows to its own folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("error").parquet(
            f"{self.root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        )


def latest_per_key(
    spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str], schema: str
) -> DataFrame:
    """Current value of every key: the row of its highest batch id."""
    try:
        updates = spark.read.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    order = F.struct(F.col("batch_id"), F.col("attempt"))
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_v")
    )
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
