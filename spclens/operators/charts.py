"""Chart configuration: recipe lists, route assignment, per-chart route tables.

`chart_config` holds one row per chart (its recipes and the route columns it
hides). It is a configuration table, one row per chart, so joining it is
cheap; Spark broadcasts it when its measured size is under the broadcast
threshold. Every chart is handled in the same plan: there is no loop over
charts on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.config import ROUTE_COLUMNS, RUN_KEY, RouteFilter
from spclens.operators.positions import ordered_positions
from spclens.operators.routes import route_order


def measured_charts(measurements: DataFrame) -> DataFrame:
    """Distinct non-null chart names of the measurement table, valid or not."""
    return (
        measurements.where(F.col("chart_test_name").isNotNull())
        .select("chart_test_name")
        .distinct()
    )


def chart_recipe_lists(measurements: DataFrame, config: DataFrame) -> DataFrame:
    """Each measured chart's recipe list as stored; empty when it has no configuration."""
    cfg = config.select("chart_test_name", "recipes", F.lit(True).alias("configured"))
    joined = measured_charts(measurements).join(cfg, "chart_test_name", "left")
    return joined.select(
        "chart_test_name",
        F.coalesce(F.col("recipes"), F.array().cast("array<string>")).alias("recipes"),
        F.coalesce(F.col("configured"), F.lit(False)).alias("configured"),
    )


def chart_recipe_pairs(config: DataFrame) -> DataFrame:
    """(chart, recipe) pairs; a recipe listed twice for a chart appears once."""
    return config.select(
        "chart_test_name", "hidden_columns",
        F.explode(F.array_distinct(F.col("recipes"))).alias("rcp"),
    ).where(F.col("rcp").isNotNull())


def route_chart_assignment(routes: DataFrame, config: DataFrame) -> DataFrame:
    """Route rows under every configured chart whose recipes contain the row's rcp."""
    pairs = chart_recipe_pairs(config).select("chart_test_name", "rcp")
    return pairs.join(routes, "rcp", "inner").select("chart_test_name", *RUN_KEY)


def configured_measured(config: DataFrame, measurements: DataFrame) -> DataFrame:
    """Configuration rows of charts that also appear in the measurement table."""
    return config.join(measured_charts(measurements), "chart_test_name", "left_semi")


def measured_chart_routes(
    routes: DataFrame, measurements: DataFrame, config: DataFrame
) -> DataFrame:
    """Route-row count per chart that is both configured and measured (0 when none)."""
    qualifying = configured_measured(config, measurements).select("chart_test_name")
    counts = route_chart_assignment(routes, config).groupBy("chart_test_name").agg(
        F.count(F.lit(1)).alias("route_rows")
    )
    return qualifying.join(counts, "chart_test_name", "left").select(
        "chart_test_name", F.coalesce(F.col("route_rows"), F.lit(0)).cast("long").alias(
            "route_rows"
        )
    )


def hide_columns(columns: Iterable[str], hidden: Column) -> list[Column]:
    """Each column, or null when its name is in the `hidden` array."""
    return [
        F.when(F.array_contains(hidden, F.lit(c)), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in columns
    ]


CHART_ROUTE_COLUMNS: tuple[str, ...] = ("chart_test_name", "row_pos") + ROUTE_COLUMNS


def chart_routes(routes: DataFrame, measurements: DataFrame, config: DataFrame) -> DataFrame:
    """Per configured and measured chart, its route rows in display order.

    row_pos follows the route display order within the chart (computed on the
    full values); the chart's hidden columns are then blanked. Positions use
    `ordered_positions`, so a chart owning most routes is split across tasks.
    """
    pairs = chart_recipe_pairs(configured_measured(config, measurements))
    joined = pairs.join(routes, "rcp", "inner")
    numbered = ordered_positions(
        joined, route_order(), partition_by=("chart_test_name",), name="row_pos"
    )
    return numbered.select(
        "chart_test_name",
        F.col("row_pos").cast("int").alias("row_pos"),
        *hide_columns(ROUTE_COLUMNS, F.col("hidden_columns")),
    )


COMPARISONS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "contains": lambda c, v: c.contains(v),
    "startswith": lambda c, v: c.startswith(v),
    "is_null": lambda c, v: c.isNull(),
    "not_null": lambda c, v: c.isNotNull(),
}


def filter_routes(routes: DataFrame, conditions: Iterable[RouteFilter]) -> DataFrame:
    """Rows passing every (column, op, value) condition; a null fails all but 'is_null'.

    ops: '=', '!=', '<', '<=', '>', '>=', 'contains', 'startswith' (e.g. a date
    prefix), 'is_null', 'not_null'. Comparisons are case-sensitive.
    """
    out = routes
    for cond in conditions:
        if cond.op not in COMPARISONS:
            raise ValueError(f"unknown operator {cond.op!r}")
        out = out.where(COMPARISONS[cond.op](F.col(cond.column), cond.value))
    return out
