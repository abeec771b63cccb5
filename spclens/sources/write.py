"""Writing result tables as plain folders that replace earlier output.

A table is first written in full to a hidden folder beside its target. Only then
does the earlier output move aside, to another hidden folder, and the new one take
its place, so any Parquet or CSV reader of the target sees exactly one output and
a failed build leaves the earlier one in place. Nothing is deleted: whoever
schedules the job decides how long the `_previous-...` folders are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spclens.session import file_system

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _write_data(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("error")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (
            writer.option("header", "true")
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def _beside(target: str, kind: str) -> str:
    """A new hidden path next to `target`; readers of the parent folder skip it."""
    parent, slash, name = target.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{kind}-{name}-{uuid.uuid4().hex}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, place = file_system(spark, source)
    if not files.rename(place, file_system(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _replace(spark: SparkSession, staged: str, target: str) -> None:
    """Put a complete staged folder in the target's place."""
    files, place = file_system(spark, target)
    previous = _beside(target, "previous") if files.exists(place) else None
    if previous:
        _move(spark, target, previous)
    try:
        _move(spark, staged, target)
    except Exception:
        if previous:
            _move(spark, previous, target)
        raise


def export_table(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write `df` to the folder `target` in place of any earlier output; return the folder.

    CSV output carries a header and keeps microseconds of zone-less times.
    """
    staged = _beside(target, "staging")
    _write_data(df, staged, fmt)
    _replace(df.sparkSession, staged, target)
    return target


def publish_tables(
    outputs: Mapping[str, DataFrame], root: str, fmt: str = "parquet"
) -> dict[str, int]:
    """Write every output to staging, then replace the folders `root/<name>`.

    Each output is computed, counted and written in one pass. Returns the row counts.
    """
    staged, counts = {}, {}
    for name, df in outputs.items():
        target = f"{root.rstrip('/')}/{name}"
        seen = Observation()
        staged[target] = _beside(target, "staging")
        _write_data(df.observe(seen, F.count(F.lit(1)).alias("rows")), staged[target], fmt)
        counts[name] = seen.get["rows"]
    for target, folder in staged.items():
        _replace(next(iter(outputs.values())).sparkSession, folder, target)
    return counts
