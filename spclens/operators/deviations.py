"""Wafer runs whose order of process stages departs from the usual one of their recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.config import STAGE_PREFIXES
from spclens.functions.stages import classify_chamber
from spclens.functions.text import normalize_recipe
from spclens.operators.routes import VISIT_ORDER_COLUMNS


def _letters(path: Column) -> Column:
    """A path as text with one letter per stage, so that edits of letters are edits of stages."""
    stages = F.array(*[F.lit(stage) for stage, _ in STAGE_PREFIXES])
    letter = F.transform(path, lambda stage: F.char(F.lit(64) + F.array_position(stages, stage)))
    return F.array_join(letter, "")


def stage_paths(visits: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per wafer run (run key and wafer) the stages it went through, in visit order.

    Visits delivered twice count once, those in chambers without a stage not at all; a run
    of only such visits has an empty path. Runs without a named recipe are left out.
    """
    named = recipes.where("recipe IS NOT NULL").select(
        F.col("recipe_id").alias("lot_recipe_id"), normalize_recipe(F.col("recipe")).alias("rcp")
    )
    runs = runs.select("runkey", "lot", "entity", "lot_recipe_id").join(named, "lot_recipe_id")
    # All columns tell visits apart; those of the visit order come first, to sort by.
    others = [c for c in visits.columns if c not in (*VISIT_ORDER_COLUMNS, "runkey", "wafer")]
    visit = F.struct(*VISIT_ORDER_COLUMNS, *others).alias("visit")
    # Visits are shuffled by run for the join; the groups then lie in the same partitions.
    rows = visits.select("runkey", "wafer", visit).join(runs.drop("lot_recipe_id"), "runkey")
    rows = rows.groupBy("runkey", "wafer", "lot", "entity", "rcp").agg(
        F.sort_array(F.collect_set("visit")).alias("visits")
    )
    stages = F.transform("visits", lambda v: classify_chamber(v["chamber"]))
    return rows.withColumn("path", F.filter(stages, lambda s: s.isNotNull())).drop("visits")


def route_deviations(visits: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Wafer runs whose path is not the one that most wafer runs of their recipe have.

    Of equally common paths, the first by stage names is the usual one. `edits` is the
    fewest stages to insert, remove or replace to turn `usual_path` into `path`;
    `usual_runs` and `all_runs` count the recipe's wafer runs with the usual path and all.
    """
    paths = stage_paths(visits, runs, recipes)
    counts = paths.groupBy("rcp", "path").agg(F.count("*").alias("n"))
    usual = counts.groupBy("rcp").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "path")).alias("first"), F.sum("n").alias("all_runs")
    )
    usual = usual.select(
        "rcp", F.col("first.path").alias("usual_path"), (-F.col("first.rank")).alias("usual_runs"), "all_runs"
    )
    edits = F.levenshtein(_letters(F.col("usual_path")), _letters(F.col("path")))
    return paths.join(usual, "rcp").where(F.col("path") != F.col("usual_path")).select(
        "runkey", "wafer", "lot", "entity", "rcp", "path", "usual_path",
        edits.alias("edits"), "usual_runs", "all_runs",
    )
