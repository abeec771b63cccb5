"""Particle checks as events in a tool's life: what ran before, during and between them.

A check is everything one tool was measured for on one chart at one time. Runs lie between
checks, so every question here has two steps:

1. each check learns the time of the check before it (`ordered_earlier_max`, which splits a
   busy tool and chart over many tasks);
2. runs are matched with the intervals between checks. The intervals of one tool and chart
   don't overlap. They are cut at midnight, so the join has one key per tool and day and
   no task holds a tool's whole history.

Tool names match exactly, and a null name never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.functions.text import normalize_recipe
from spclens.functions.zones import is_out_of_control, validity_flag
from spclens.operators.measurements import points_with_tools
from spclens.operators.positions import ordered_earlier_max

_TIME = "data_collection_time"


def _before(left: Column, right: Column, or_equal: bool) -> Column:
    return left <= right if or_equal else left < right


def particle_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per tool, chart and time with a valid point that its limits can judge.

    `points_out` counts the check's distinct points outside their limits; the check failed
    if there is any.
    """
    tools = tables["spc_entity"].where(F.col("entity").isNotNull()).select(
        "spcs_id", "entity", _TIME
    )
    judged = points_with_tools(tables, tools).where(F.col("zone").between(-4, 4))
    out = F.when(is_out_of_control(F.col("zone")), F.col("chart_point_seq"))
    return judged.groupBy("entity", "chart_id", _TIME).agg(F.countDistinct(out).alias("points_out"))


def _with_earlier(checks: DataFrame) -> DataFrame:
    """Checks with the time of the check before and of the last clean one before."""
    clean = F.when(F.col("points_out") == 0, F.col(_TIME))
    return ordered_earlier_max(
        checks, [F.col(_TIME).asc()], {"previous_at": F.col(_TIME), "last_clean_at": clean},
        partition_by=("entity", "chart_id"),
    )


def runs_between(
    intervals: DataFrame, runs: DataFrame, keys: Sequence[str], after: bool, until: bool
) -> DataFrame:
    """Each interval with the runs that lie in it, one row per pair.

    An interval has the columns `since` and `till`; a null one has no bound on that side.
    `after` tells whether a run at `since` itself is left out, `until` whether one at `till`
    is included. `keys`, `entity` among them, are equal in both.
    """
    day = F.col("run_txn_time").cast("date")
    span = runs.groupBy("entity").agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    bounded = intervals.join(span, "entity").select(
        *intervals.columns,
        F.greatest(F.col("since").cast("date"), "_first").alias("_from"),
        F.least(F.col("till").cast("date"), "_last").alias("_to"),
    )
    days = bounded.where("_from <= _to").withColumn("_day", F.explode(F.sequence("_from", "_to")))
    joined = days.drop("_from", "_to").join(runs.withColumn("_day", day), [*keys, "_day"])
    inside = F.coalesce(_before(F.col("since"), F.col("run_txn_time"), not after), F.lit(True))
    inside &= F.coalesce(_before(F.col("run_txn_time"), F.col("till"), until), F.lit(True))
    return joined.where(inside).drop("_day")


def lots_at_risk(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Runs whose next check on a chart failed, with no clean check in between.

    One row per run and chart: when the check failed and with how many points, and the
    chart's last clean check on the tool before the run, null if there is none.
    """
    failed = _with_earlier(particle_checks(tables)).where("points_out > 0").select(
        "entity", "chart_id", F.col("previous_at").alias("since"), F.col(_TIME).alias("till"),
        "points_out", "last_clean_at",
    )
    runs = tables["lot_run"].select("runkey", "lot", "entity", "run_txn_time")
    at_risk = runs_between(failed, runs, ["entity"], after=True, until=True)
    return at_risk.select(
        "runkey", "chart_id", "lot", "entity", "run_txn_time", F.col("till").alias("failed_at"),
        "points_out", "last_clean_at",
    )


def excursion_episodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stretches of failed checks of one tool and chart, and what ran on the tool meanwhile.

    All checks of an episode, and the clean one that ends it, look back to the same last
    clean check, so the episode is one group. `recovered_at` is null while it lasts.
    """
    checks = _with_earlier(particle_checks(tables))
    failed = F.col("points_out") > 0
    episodes = checks.groupBy("entity", "chart_id", "last_clean_at").agg(
        F.min(F.when(failed, F.col(_TIME))).alias("since"),
        F.max(F.when(failed, F.col(_TIME))).alias("last_failed_at"),
        F.min(F.when(~failed, F.col(_TIME))).alias("till"),
        F.count(F.when(failed, F.lit(1))).alias("failed_checks"),
        F.sum("points_out").alias("points_out"),
    ).where("failed_checks > 0").drop("last_clean_at")
    runs = tables["lot_run"].select("lot", "entity", "run_txn_time")
    key = ["entity", "chart_id", "since"]
    used = runs_between(episodes.select(*key, "till"), runs, ["entity"], after=False, until=False)
    ran = used.groupBy(*key).agg(F.count(F.lit(1)).alias("runs"), F.countDistinct("lot").alias("lots"))
    return episodes.join(ran, key, "left").select(
        "entity", "chart_id", F.col("since").alias("started_at"), "last_failed_at",
        F.col("till").alias("recovered_at"), "failed_checks", "points_out",
        F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("lots", F.lit(0)).alias("lots"),
    )


def monitor_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Runs of a chart's recipes between two checks of that chart on the same tool.

    A chart counts as checked whenever it has a valid point, whatever its value. A gap
    without a check before or after has a null there; gaps without runs are left out.
    """
    valid = validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y"
    tools = tables["spc_entity"].where(F.col("entity").isNotNull()).join(
        tables["spc_session"].select("spcs_id", _TIME), ["spcs_id", _TIME]
    )
    points = tables["spc_chart_point"].where(valid & F.col("test_name").isNotNull())
    checks = (
        tools.select("spcs_id", "entity", F.col(_TIME).alias("_at"))
        .join(tables["spc_measurement_set"].select("spcs_id", "measurement_set_name"), "spcs_id")
        .join(points, ["spcs_id", "measurement_set_name"])
        .select("entity", F.col("test_name").alias("chart_test_name"), "_at")
        .distinct()
    )
    charts = tables["chart_config"].select(
        "chart_test_name", F.explode(F.array_distinct("recipes")).alias("rcp")
    )
    recipes = tables["recipe"].select(
        F.col("recipe_id").alias("lot_recipe_id"), normalize_recipe(F.col("recipe")).alias("rcp")
    )
    recipes = recipes.join(charts, "rcp").select("lot_recipe_id", "chart_test_name")
    runs = tables["lot_run"].join(recipes, "lot_recipe_id").select(
        "entity", "chart_test_name", "run_txn_time", "lot"
    )
    # Runs and checks in one order, a check at the time of a run after it. A gap's runs and
    # the check that ends it all look back to the same check, so the gap is one group.
    events = runs.withColumnRenamed("run_txn_time", "_at").withColumn("_check", F.lit(0)).unionByName(
        checks.withColumn("lot", F.lit(None).cast("string")).withColumn("_check", F.lit(1))
    )
    key = ("entity", "chart_test_name")
    seen = F.when(F.col("_check") == 1, F.col("_at"))
    events = ordered_earlier_max(
        events, [F.col("_at").asc(), F.col("_check").asc()], {"gap_start": seen}, partition_by=key
    )
    gaps = events.groupBy(*key, "gap_start").agg(
        F.min(seen).alias("gap_end"),
        F.count(F.when(F.col("_check") == 0, F.lit(1))).alias("runs"),
        F.countDistinct("lot").alias("lots"),
        F.min(F.when(F.col("_check") == 0, F.col("_at"))).alias("first_run_at"),
        F.max(F.when(F.col("_check") == 0, F.col("_at"))).alias("last_run_at"),
    )
    return gaps.where("runs > 0").select(*key, "gap_start", "gap_end", "runs", "lots",
                                         "first_run_at", "last_run_at")
