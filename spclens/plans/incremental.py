"""Incremental maintenance of the measurement and route tables.

Each run reads what arrived since the last committed load time, merges it into
a persistent target under a state folder, and appends a commit record last.
A run that stops before its commit leaves only unreferenced files behind; the
next run starts again from the last commit, so nothing is lost or counted
twice, and the final content does not depend on how arrivals were split into
runs.

State layout (all under `state_root`):

* `commits/` -- append-only Parquet log, one row per manifest entry:
  version, watermark (last processed load_time), as_of, key and data path.
* `parts/<run id>/...` -- data written by one run.

Measurement table: rows are partitioned by collection day (`_day`). A run
rewrites only the days touched by arriving or re-delivered sessions and the
day cut by the rolling window; other days keep pointing at the folders of
earlier runs, and days that left the window drop out of the manifest. A
re-delivered session replaces all rows of its `spcs_id`. Plot-time spreading
groups lie within one day, so rewriting a whole day recomputes them exactly.

Route table: rows are partitioned by intro day. A run recomputes the run keys
touched by arriving visits (late visits included) and by runs that left the
calendar look-back, from every visit loaded so far, and rewrites only the
intro days holding those keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spclens.config import (
    MEASUREMENT_COLUMNS,
    MEASUREMENT_SCHEMA,
    ROUTE_SCHEMA,
    RUN_KEY,
    MeasurementScope,
    RouteScope,
)
from spclens.functions.predicates import calendar_cutoff, ntz_literal, rolling_cutoff
from spclens.functions.text import format_timestamp, normalize_recipe, operation_text
from spclens.operators import measurements as m
from spclens.operators import routes as r
from spclens.session import materialize

_COMMIT_SCHEMA = (
    "version bigint, watermark timestamp_ntz, as_of timestamp_ntz, entry string, path string"
)


@dataclass
class Commit:
    version: int
    watermark: datetime | None
    as_of: datetime | None
    manifest: dict[str, str]


class CommitLog:
    """Append-only log of committed versions; the newest version wins."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.path = f"{state_root.rstrip('/')}/commits"

    def latest(self) -> Commit | None:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.path)
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        newest = log.agg(F.max("version")).first()[0]
        if newest is None:
            return None
        rows = log.where(F.col("version") == newest).collect()
        manifest = {row.entry: row.path for row in rows if row.entry is not None}
        return Commit(newest, rows[0].watermark, rows[0].as_of, manifest)

    def append(self, commit: Commit) -> None:
        entries = list(commit.manifest.items()) or [(None, None)]
        rows = [(commit.version, commit.watermark, commit.as_of, k, v) for k, v in entries]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def _new_rows(arrived: DataFrame, watermark: datetime | None,
              loaded_until: datetime | None) -> DataFrame:
    if watermark is not None:
        arrived = arrived.where(F.col("load_time") > ntz_literal(watermark))
    if loaded_until is not None:
        arrived = arrived.where(F.col("load_time") <= ntz_literal(loaded_until))
    return arrived


def _max_load_time(df: DataFrame, previous: datetime | None) -> datetime | None:
    newest = df.agg(F.max("load_time")).first()[0]
    if newest is None:
        return previous
    return newest if previous is None or newest > previous else previous


# --- measurement table ------------------------------------------------------

def _read_days(spark: SparkSession, manifest: Mapping[str, str], days) -> DataFrame | None:
    """Rows of the listed days, read from their (possibly different) run folders."""
    by_base: dict[str, list[str]] = {}
    for day in days:
        path = manifest[day]
        by_base.setdefault(path.rsplit("/", 1)[0], []).append(path)
    frames = [
        spark.read.option("basePath", base).parquet(*paths) for base, paths in by_base.items()
    ]
    if not frames:
        return None
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.withColumn("_day", F.col("_day").cast("date"))


def _written_days(spark: SparkSession, folder: str) -> list[str]:
    """Days that a run wrote; a folder that can't be read stops the run before its commit."""
    rows = spark.read.schema("_day date").parquet(folder).distinct().collect()
    return sorted(row[0].isoformat() for row in rows if row[0] is not None)


def merge_measurement_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    state_root: str,
    scope: MeasurementScope,
    loaded_until: datetime | None = None,
) -> Commit:
    """One incremental run of the measurement table; returns the new commit.

    Takes sessions with load_time after the last commit (and at most
    `loaded_until`, when given), replaces the rows of their spcs_ids, removes
    rows older than the rolling window of `scope.as_of`, recomputes plot times
    of the rewritten days, and commits the newest processed load_time.
    `scope.as_of` must not move backwards between runs.
    """
    log = CommitLog(spark, state_root)
    last = log.latest() or Commit(0, None, None, {})
    arrived = _new_rows(tables["spc_session"], last.watermark, loaded_until)
    # A session delivered twice in one run counts in its latest delivery.
    arrived = arrived.groupBy("spcs_id").agg(
        F.max_by(F.struct(*arrived.columns), F.col("load_time")).alias("_s")
    ).select("_s.*")
    watermark = _max_load_time(arrived, last.watermark)

    cutoff = rolling_cutoff(scope.as_of, scope.lookback_days)
    cutoff_day = cutoff.date().isoformat()
    # Read twice: to find the days touched and to write them.
    new_rows = materialize(
        m.measurement_rows({**tables, "spc_session": arrived}, scope, keep_time=True).withColumn(
            "_day", F.col("entity_data_collect_date").cast("date")
        )
    )
    ids = arrived.select("spcs_id").distinct()
    kept_days = [d for d in last.manifest if d >= cutoff_day]
    current = _read_days(spark, last.manifest, kept_days)

    touched = new_rows.select("_day")
    if current is not None:
        touched = touched.unionByName(current.join(ids, "spcs_id", "left_semi").select("_day"))
    # Bounded by the number of days in the window.
    days = {row[0].isoformat() for row in touched.distinct().collect() if row[0] is not None}
    if cutoff_day in last.manifest:
        days.add(cutoff_day)
    days = sorted(d for d in days if d >= cutoff_day)

    manifest = {d: p for d, p in last.manifest.items() if d >= cutoff_day and d not in days}
    if days:
        day_values = [date.fromisoformat(d) for d in days]
        rebuilt = new_rows.where(F.col("_day").isin(day_values)).drop("_day")
        if current is not None:
            old = current.where(F.col("_day").isin(day_values)).join(ids, "spcs_id", "left_anti")
            rebuilt = rebuilt.unionByName(old.select(*rebuilt.columns))
        # The window starts at a fraction of a second, as it does in the batch table.
        in_window = rebuilt.where(F.col("_collected") >= ntz_literal(cutoff))
        spread = m.spread_plot_time(in_window).select(*MEASUREMENT_COLUMNS, "_collected")
        folder = f"{state_root.rstrip('/')}/parts/{uuid.uuid4().hex}"
        spread.withColumn("_day", F.col("entity_data_collect_date").cast("date")).write.mode(
            "error"
        ).partitionBy("_day").parquet(folder)
        for day in _written_days(spark, folder):
            manifest[day] = f"{folder}/_day={day}"
    commit = Commit(last.version + 1, watermark, scope.as_of, manifest)
    log.append(commit)
    return commit


def read_measurement_target(spark: SparkSession, state_root: str) -> DataFrame:
    """The measurement table as of the last commit."""
    last = CommitLog(spark, state_root).latest()
    frame = None if last is None else _read_days(spark, last.manifest, sorted(last.manifest))
    if frame is None:
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    return frame.select(*MEASUREMENT_COLUMNS)


# --- route table --------------------------------------------------------------

def _key_match(left: DataFrame, right: DataFrame, cols, how: str) -> DataFrame:
    """Join on `cols` with null equal to null (opn may be null)."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        test = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = test if cond is None else cond & test
    return left.join(renamed, cond, how)


def _intro_day(col):
    return F.to_date(F.substring(col, 1, 10))


def merge_route_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    state_root: str,
    scope: RouteScope,
    loaded_until: datetime | None = None,
) -> Commit:
    """One incremental run of the route table; returns the new commit.

    Run keys touched by arriving visits, or by runs that left the look-back
    since the last commit, are recomputed from every visit loaded so far; only
    the intro days holding those keys are rewritten. `scope.as_of` must not move
    backwards between runs.
    """
    log = CommitLog(spark, state_root)
    last = log.latest() or Commit(0, None, None, {})
    visits = tables["chamber_visit"]
    if loaded_until is not None:
        visits = visits.where(F.col("load_time") <= ntz_literal(loaded_until))
    arrived = _new_rows(tables["chamber_visit"], last.watermark, loaded_until)
    watermark = _max_load_time(arrived, last.watermark)
    runs, recipes = tables["lot_run"], tables["recipe"]

    touched = r.keyed_visits(r.visits_in_scope(arrived, runs, recipes, scope)).select(*RUN_KEY)
    current = _read_days(spark, last.manifest, sorted(last.manifest))
    if current is not None and last.as_of is not None:
        # Runs that left the look-back since the last commit change their keys.
        prefix = ["entity", "lot", "opn", "intro_date", "rcp"]
        old_scope = replace(scope, as_of=last.as_of)
        left_window = (
            r.runs_in_scope(runs, old_scope)
            .where(F.col("run_txn_time") < ntz_literal(
                calendar_cutoff(scope.as_of, scope.lookback_days)))
            .join(recipes.select(F.col("recipe_id").alias("lot_recipe_id"), "recipe"),
                  "lot_recipe_id")
            .select("entity", "lot", operation_text(F.col("operation")).alias("opn"),
                    format_timestamp(F.col("introduce_txn_time")).alias("intro_date"),
                    normalize_recipe(F.col("recipe")).alias("rcp"))
        )
        stale = _key_match(current, left_window, prefix, "left_semi").select(*RUN_KEY)
        touched = touched.unionByName(stale)

    # Bounded by the number of intro days with arrivals or expiring runs.
    days = sorted({
        row[0].isoformat()
        for row in touched.select(_intro_day(F.col("intro_date"))).distinct().collect()
        if row[0] is not None
    })
    manifest = {d: p for d, p in last.manifest.items() if d not in days}
    if days:
        day_values = [date.fromisoformat(d) for d in days]
        rebuilt = r.fold_runs(
            _key_match(r.keyed_visits(r.visits_in_scope(visits, runs, recipes, scope)),
                       touched, RUN_KEY, "left_semi"),
            with_slots=True,
        ).select(*r.ROUTE_COLUMNS)
        if current is not None:
            kept = _key_match(current.where(F.col("_day").isin(day_values)), touched, RUN_KEY,
                              "left_anti")
            rebuilt = kept.select(*r.ROUTE_COLUMNS).unionByName(rebuilt)
        folder = f"{state_root.rstrip('/')}/parts/{uuid.uuid4().hex}"
        rebuilt.withColumn("_day", _intro_day(F.col("intro_date"))).write.mode(
            "error"
        ).partitionBy("_day").parquet(folder)
        for day in _written_days(spark, folder):
            manifest[day] = f"{folder}/_day={day}"
    commit = Commit(last.version + 1, watermark, scope.as_of, manifest)
    log.append(commit)
    return commit


def read_route_target(spark: SparkSession, state_root: str) -> DataFrame:
    """The route table as of the last commit."""
    last = CommitLog(spark, state_root).latest()
    frame = None if last is None else _read_days(spark, last.manifest, sorted(last.manifest))
    if frame is None:
        return spark.createDataFrame([], ROUTE_SCHEMA)
    return frame.select(*r.ROUTE_COLUMNS)
