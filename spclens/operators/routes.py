"""The process-history side: chamber visits in scope and route folding.

A route row is one wafer run (run key: entity, intro_date, opn, lot, slot,
waf3, rcp) with the state of its first visit, the last chamber of each
single-valued stage (adh, cot, itc, bct, pct, dev), and the first three bake
and first four chill chambers in numbered slots. Visit order is start_time,
end_time, chamber, state ascending with nulls first; repeated visits count
each time.

The visits are shuffled once by run key. A window over that key counts each visit's
place among the bake or chill visits, and the fold that follows needs no shuffle of its
own. A fold without slots has no window: its functions combine map-side, so only one row
per run key and map task is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spclens.config import (
    BAKE_SLOTS,
    CHILL_SLOTS,
    ROUTE_COLUMNS,
    RUN_KEY,
    SINGLE_STAGES,
    RouteScope,
)
from spclens.functions.predicates import calendar_lookback, contains_any, in_list, like_any
from spclens.functions.stages import chamber_in_filter, classify_chamber
from spclens.functions.text import format_timestamp, normalize_recipe, operation_text
from spclens.operators.positions import ordered_positions

VISIT_ORDER_COLUMNS: tuple[str, ...] = ("start_time", "end_time", "chamber", "state")
VISITS_IN_SCOPE_COLUMNS: tuple[str, ...] = (
    "runkey", "entity", "lot", "opn", "rcp", "intro_date", "wafer", "waf3", "slot", "chamber",
    "state", "start_time", "end_time", "stage",
)


def visit_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in VISIT_ORDER_COLUMNS]


def visit_struct() -> Column:
    """The visit order as one struct; struct comparison puts nulls first."""
    return F.struct(*[F.col(c) for c in VISIT_ORDER_COLUMNS])


def runs_in_scope(runs: DataFrame, scope: RouteScope) -> DataFrame:
    """Runs of the listed tools and lot patterns in the calendar look-back."""
    return runs.where(
        in_list(F.col("entity"), scope.tools)
        & calendar_lookback(F.col("run_txn_time"), scope.as_of, scope.lookback_days)
        & like_any(F.col("lot"), scope.lot_patterns)
    )


def visits_in_scope(
    visits: DataFrame, runs: DataFrame, recipes: DataFrame, scope: RouteScope,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Chamber visits of in-scope runs with run, normalised recipe and stage attached.

    Visits join runs on runkey and runs join recipes on recipe id (both
    inner). The chamber must contain one of the scope's substrings and the raw
    recipe must match a recipe pattern; all matching is case-sensitive.
    `keep` names extra visit columns to carry along.
    """
    # Run and recipe attributes are derived on the small sides, before the
    # join, so each run's text is formatted once rather than once per visit.
    run_cols = runs_in_scope(runs, scope).select(
        "runkey", "entity", "lot", "lot_recipe_id",
        operation_text(F.col("operation")).alias("opn"),
        format_timestamp(F.col("introduce_txn_time")).alias("intro_date"),
    )
    recipe_cols = recipes.where(like_any(F.col("recipe"), scope.recipe_patterns)).select(
        F.col("recipe_id").alias("lot_recipe_id"),
        normalize_recipe(F.col("recipe")).alias("rcp"),
    )
    kept = visits.where(contains_any(F.col("chamber"), scope.chamber_substrings)).select(
        "runkey", "wafer", "waf3", "slot", "chamber", "state", "start_time", "end_time", *keep
    )
    # Runs meet their recipes first, so the visits are shuffled once, by run.
    run_cols = run_cols.join(recipe_cols, "lot_recipe_id", "inner")
    joined = kept.join(run_cols, "runkey", "inner")
    return joined.select(
        "runkey", "entity", "lot", "opn", "rcp", "intro_date",
        "wafer", "waf3", "slot", "chamber", "state", "start_time", "end_time",
        classify_chamber(F.col("chamber")).alias("stage"), *keep,
    )


def keyed_visits(visits: DataFrame) -> DataFrame:
    """Visits whose run key is complete; a null opn is a value of its own."""
    required = [c for c in RUN_KEY if c != "opn"]
    cond = None
    for c in required:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return visits.where(cond)


def fold_runs(
    visits: DataFrame, with_slots: bool = True, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """One row per run key from `visits_in_scope` rows.

    Columns: run key, state (of the first visit), visit_count, the six single
    stages (last visit of each), bake_visits and chill_visits, and, when
    `with_slots`, bake1..bake3 and chill1..chill4 (first visits, repeats kept,
    missing slots null, overflow dropped). `extra_keys` fold several versions
    of the visits (e.g. with and without late loads) in the same pass.
    """
    keys = (*extra_keys, *RUN_KEY)
    keyed = keyed_visits(visits)
    # Slots take the first visits of a stage. Their rank counts over the run key alone, the
    # key of the fold, so both work on the same partitions.
    rank = F.lit(None).cast("long")
    if with_slots:
        so_far = Window.partitionBy(*keys).orderBy(*visit_order()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for stage in ("bake", "chill"):
            is_stage = F.col("stage") == stage
            rank = F.when(is_stage, F.count(F.when(is_stage, F.lit(1))).over(so_far)).otherwise(rank)
    rows = keyed.withColumn("_slot_rank", rank)
    rows = rows.select(*keys, visit_struct().alias("_visit"), "stage", "_slot_rank")

    aggs = [F.min("_visit").alias("_first"), F.count(F.lit(1)).alias("visit_count")]
    for stage in SINGLE_STAGES:
        aggs.append(F.max(F.when(F.col("stage") == stage, F.col("_visit"))).alias(f"_last_{stage}"))
    for stage in ("bake", "chill"):
        aggs.append(F.count(F.when(F.col("stage") == stage, F.lit(1))).alias(f"{stage}_visits"))
    if with_slots:
        for stage, n in (("bake", BAKE_SLOTS), ("chill", CHILL_SLOTS)):
            for i in range(1, n + 1):
                pick = (F.col("stage") == stage) & (F.col("_slot_rank") == i)
                aggs.append(F.max(F.when(pick, F.col("_visit.chamber"))).alias(f"{stage}{i}"))

    folded = rows.groupBy(*keys).agg(*aggs)
    out = folded.withColumn("state", F.col("_first.state"))
    for stage in SINGLE_STAGES:
        out = out.withColumn(stage, F.col(f"_last_{stage}.chamber"))
    return out.drop("_first", *[f"_last_{s}" for s in SINGLE_STAGES])


def route_table(visits: DataFrame) -> DataFrame:
    """The route table from `visits_in_scope` rows, in route column order."""
    return fold_runs(visits, with_slots=True).select(*ROUTE_COLUMNS)


def number_visits(visits: DataFrame, skew_safe: bool = False) -> DataFrame:
    """Each visit's 1-based position within its run key, in visit order.

    A run key is one wafer's pass through one track, so each window partition
    holds a bounded number of visits. With `skew_safe`, positions come from
    `ordered_positions` instead, which splits any run key across tasks.
    """
    keyed = keyed_visits(visits).select(*RUN_KEY, "chamber", "state", "start_time", "end_time")
    if skew_safe:
        numbered = ordered_positions(keyed, visit_order(), partition_by=RUN_KEY,
                                     name="visit_pos")
        return numbered.withColumn("visit_pos", F.col("visit_pos").cast("int"))
    per_run = Window.partitionBy(*RUN_KEY).orderBy(*visit_order())
    return keyed.withColumn("visit_pos", F.row_number().over(per_run).cast("int"))


def slot_overflow_runs(visits: DataFrame) -> DataFrame:
    """Run keys with more bake visits than bake slots or more chill visits than chill slots."""
    folded = fold_runs(visits, with_slots=False)
    return (
        folded.select(
            *RUN_KEY, "bake_visits", "chill_visits",
            F.greatest(F.col("bake_visits") - BAKE_SLOTS, F.lit(0)).cast("long").alias(
                "bake_overflow"
            ),
            F.greatest(F.col("chill_visits") - CHILL_SLOTS, F.lit(0)).cast("long").alias(
                "chill_overflow"
            ),
        )
        .where((F.col("bake_overflow") > 0) | (F.col("chill_overflow") > 0))
    )


def route_order() -> list[Column]:
    """Display order of routes: newest intro first, highest slot, then the rest of the key."""
    return [
        F.col("intro_date").desc_nulls_last(),
        F.col("slot").desc_nulls_last(),
        F.col("entity").asc_nulls_first(),
        F.col("opn").asc_nulls_first(),
        F.col("lot").asc_nulls_first(),
        F.col("waf3").asc_nulls_first(),
        F.col("rcp").asc_nulls_first(),
    ]


def recipe_normalize(recipes: DataFrame) -> DataFrame:
    """Each recipe row with its normalised name."""
    return recipes.select("recipe_id", "recipe", normalize_recipe(F.col("recipe")).alias("rcp"))


def recipe_variant_merge(recipes: DataFrame) -> DataFrame:
    """Per normalised recipe: distinct ids, distinct raw names and the sorted raw names.

    Recipes are a naming dimension; the variants of one name are a handful,
    so collecting them per name is bounded.
    """
    named = recipe_normalize(recipes).where(F.col("recipe").isNotNull())
    return named.groupBy("rcp").agg(
        F.countDistinct("recipe_id").alias("recipe_ids"),
        F.countDistinct("recipe").alias("raw_names"),
        F.array_sort(F.collect_set("recipe")).alias("variants"),
    )


def chamber_stages(visits: DataFrame) -> DataFrame:
    """Each distinct chamber name (null once) with its stage and the route-filter verdict."""
    return visits.select("chamber").distinct().select(
        "chamber",
        classify_chamber(F.col("chamber")).alias("stage"),
        chamber_in_filter(F.col("chamber")).alias("in_filter"),
    )


def compare_route_tables(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Run keys whose route rows differ between two route tables.

    change: 'added' (only in `current`), 'removed' (only in `baseline`) or
    'changed'; changed_columns lists, in route column order, the columns whose
    values differ with null equal to null (a missing row counts as all null).
    The outer join matches run keys null-safely, since opn may be null.
    """
    a = current.select(*[F.col(c).alias(f"a_{c}") for c in ROUTE_COLUMNS],
                       F.lit(True).alias("_in_a"))
    b = baseline.select(*[F.col(c).alias(f"b_{c}") for c in ROUTE_COLUMNS],
                        F.lit(True).alias("_in_b"))
    cond = None
    for k in RUN_KEY:
        test = F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = test if cond is None else cond & test
    joined = a.join(b, cond, "full")
    differs = [
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in ROUTE_COLUMNS
    ]
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = joined.select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in RUN_KEY],
        change.alias("change"),
        F.array_compact(F.array(*differs)).alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)
