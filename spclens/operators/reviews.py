"""Chart reviews beyond the control zones: run rules, limit versions, tool matching.

* `chart_run_rules` finds runs of consecutive valid points on one side of the
  centerline (a run of 8 or more signals a shift even inside the limits). The
  runs are islands in each chart's time order: position within the chart
  minus position within the chart and side is constant along a run. Both
  positions come from `ordered_positions`, so a chart with a large share of
  the points is numbered across many tasks.
* `chart_trend_rules` flags steady trends and points far out on one side. Each rule looks
  back a few points, so a chart's series is cut into blocks that carry the last points of
  the block before; no task holds a whole chart.
* `limit_version_history` shows, per limit version, how many points use it and
  over what time, including versions no point uses and versions without a row.
* `chamber_excursion_commonality` ranks chambers by how much more often they
  appear in the runs behind out-of-control readings than in all runs.
* `tool_matching_by_chart` compares each tool with the other tools of the same
  panel from per-tool sums (count, sum, sum of squares) combined map-side, so
  "the other tools" is panel totals minus the tool's own, with no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spclens.config import RUN_KEY, STAGE_COLUMNS

from spclens.functions.zones import control_zone, is_out_of_control, validity_flag
from spclens.operators.panels import PANEL_KEY, panel_rows
from spclens.operators.positions import ordered_positions

LONG_RUN = 8
TREND = 6
TREND_BLOCK = 50_000


def chart_run_rules(
    points: DataFrame, limits: DataFrame, sessions: DataFrame, long_run: int = LONG_RUN
) -> DataFrame:
    """Each valid point with a value and centerline, its side and the length of its run.

    Points are ordered per chart by their session's collection time, then
    chart_point_seq. side is the sign of value - centerline (0 on the line, which
    ends a run); long_run is true for points of a run of `long_run` or more on
    one side.
    """
    valid = points.where(validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y")
    joined = (
        valid.join(limits, ["chart_id", "limit_id"], "left")
        .join(sessions.select("spcs_id", "data_collection_time"), "spcs_id", "inner")
        .where(F.col("value").isNotNull() & F.col("centerline").isNotNull())
        .select(
            "chart_id", "chart_point_seq", "data_collection_time", "value", "centerline",
            F.signum(F.col("value") - F.col("centerline")).cast("int").alias("side"),
        )
    )
    order = [F.col("data_collection_time").asc(), F.col("chart_point_seq").asc()]
    in_chart = ordered_positions(joined, order, partition_by=("chart_id",), name="_in_chart")
    in_side = ordered_positions(in_chart, order, partition_by=("chart_id", "side"),
                                name="_in_side")
    islands = in_side.withColumn("_island", F.col("_in_chart") - F.col("_in_side"))
    lengths = islands.groupBy("chart_id", "side", "_island").agg(
        F.count(F.lit(1)).alias("run_length")
    )
    out = islands.join(lengths, ["chart_id", "side", "_island"], "inner")
    return out.select(
        "chart_id", "chart_point_seq", "data_collection_time", "value", "centerline", "side",
        "run_length",
        ((F.col("side") != 0) & (F.col("run_length") >= long_run)).alias("long_run"),
    )


def chart_trend_rules(
    points: DataFrame, limits: DataFrame, sessions: DataFrame, block: int = TREND_BLOCK
) -> DataFrame:
    """Each valid point with a value, its place in its chart's time order, and four flags.

    rising, falling: the point is the last of six that each exceed (or fall below) the one
    before. far_above, far_below: the point and one of the two before it are in zone 3 or 4
    (or -3 or -4).
    """
    valid = points.where(validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y")
    zone = control_zone(F.col("value"), F.col("centerline"), F.col("lo_control_lmt"),
                        F.col("up_control_lmt"))
    joined = (
        valid.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .join(limits, ["chart_id", "limit_id"], "left")
        .join(sessions.select("spcs_id", "data_collection_time"), "spcs_id", "inner")
        .select("chart_point_seq", "chart_id", "data_collection_time", "value",
                zone.alias("zone"))
    )
    order = [F.col("data_collection_time").asc(), F.col("chart_point_seq").asc()]
    placed = ordered_positions(joined, order, partition_by=("chart_id",), name="position")
    own = F.floor((F.col("position") - 1) / block)
    carried = (F.col("position") - 1) % block >= block - (TREND - 1)
    blocks = F.when(carried, F.array(own, own + 1)).otherwise(F.array(own))
    series = Window.partitionBy("chart_id", "_block").orderBy("position")
    before = F.lag("value").over(series)
    trend, three = series.rowsBetween(2 - TREND, 0), series.rowsBetween(-2, 0)

    def far_out(*zones: int) -> Column:
        out = F.col("zone").isin(*zones)
        return F.coalesce(out & (F.count(F.when(out, F.lit(1))).over(three) >= 2), F.lit(False))

    return (
        placed.withColumn("_block", F.explode(blocks))
        .withColumn("_up", F.col("value") > before)
        .withColumn("_down", F.col("value") < before)
        .withColumn("rising", F.count(F.when(F.col("_up"), F.lit(1))).over(trend) == TREND - 1)
        .withColumn("falling", F.count(F.when(F.col("_down"), F.lit(1))).over(trend) == TREND - 1)
        .withColumn("far_above", far_out(3, 4))
        .withColumn("far_below", far_out(-3, -4))
        .where(F.col("_block") == own)
        .select("chart_point_seq", "chart_id", "data_collection_time", "position", "value",
                "zone", "rising", "falling", "far_above", "far_below")
    )


def limit_version_history(
    points: DataFrame, limits: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Per (chart_id, limit_id) named by a point or a limit row: use and time span.

    has_limit_row tells whether the version exists; points, valid_points and
    out_of_control count the points naming it; first_used and last_used are
    the earliest and latest collection time of their sessions.
    """
    zone = control_zone(F.col("value"), F.col("centerline"), F.col("lo_control_lmt"),
                        F.col("up_control_lmt"))
    valid = validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y"
    used = (
        points.where(F.col("limit_id").isNotNull())
        .join(limits, ["chart_id", "limit_id"], "left")
        .join(sessions.select("spcs_id", "data_collection_time"), "spcs_id", "left")
        .groupBy("chart_id", "limit_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count(F.when(valid, F.lit(1))).alias("valid_points"),
            F.count(F.when(valid & is_out_of_control(zone), F.lit(1))).alias("out_of_control"),
            F.min("data_collection_time").alias("first_used"),
            F.max("data_collection_time").alias("last_used"),
        )
    )
    versions = limits.select("chart_id", "limit_id", F.lit(True).alias("_row")).distinct()
    out = used.join(versions, ["chart_id", "limit_id"], "full")
    return out.select(
        "chart_id", "limit_id",
        F.coalesce(F.col("_row"), F.lit(False)).alias("has_limit_row"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("points", "valid_points", "out_of_control")],
        "first_used", "last_used",
    )


def tool_matching_by_chart(measurements: DataFrame) -> DataFrame:
    """Per panel and tool: the tool's raw-value mean and spread against the other tools'.

    Means are taken relative to the panel's and squares relative to each tool's, so large
    values with a small spread keep their precision.
    """
    rows = panel_rows(measurements, only_valid=True).where(F.col("raw_value").isNotNull())
    per_tool = rows.groupBy(*PANEL_KEY, "entity").agg(
        F.count(F.lit(1)).alias("n"), F.avg("raw_value").alias("mean"),
        (F.var_pop("raw_value") * F.count(F.lit(1))).alias("_squares"),
    )
    centers = per_tool.groupBy(*PANEL_KEY).agg(
        F.sum("n").alias("_all"), (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("_center")
    )
    shift = F.col("mean") - F.col("_center")
    shifted = per_tool.join(centers, list(PANEL_KEY)).withColumn("_shift", shift)
    shifted = shifted.withColumn("_spread", F.col("_squares") + F.col("n") * shift * shift)
    totals = shifted.groupBy(*PANEL_KEY).agg(
        F.sum(F.col("n") * F.col("_shift")).alias("_shifts"), F.sum("_spread").alias("_spreads")
    )
    n, others = F.col("n"), F.col("_all") - F.col("n")
    off = (F.col("_shifts") - n * F.col("_shift")) / F.nullif(others, F.lit(0))
    squares = F.col("_spreads") - F.col("_spread") - others * off * off
    return shifted.join(totals, list(PANEL_KEY)).select(
        *PANEL_KEY, "entity", n.cast("long").alias("n"), "mean",
        F.when(n > 1, F.sqrt(F.col("_squares") / F.nullif(n - 1, F.lit(0)))).alias("stddev"),
        others.cast("long").alias("others_n"),
        (F.col("_center") + off).alias("others_mean"),
        F.when(others > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / F.nullif(others - 1, F.lit(0))))
        .alias("others_stddev"),
        (F.col("_shift") - off).alias("mean_diff"),
    )


def chamber_excursion_commonality(links: DataFrame, routes: DataFrame) -> DataFrame:
    """Per chamber: route rows using it, excursion runs among them, and the lift.

    Excursion runs are the distinct route rows that `excursion_route_links`
    traced an out-of-control reading back to. A route row uses a chamber when
    any of its 13 stage columns names it (counted once per row). lift is the
    chamber's share of excursion runs over its share of all route rows; a value
    well above 1 points at a chamber common to the excursions. Totals are
    attached with a window over the per-chamber result, which has one row per
    chamber.
    """
    linked = (
        links.where(F.col("intro_date").isNotNull())
        .select(F.col("run_entity").alias("entity"), "intro_date", "opn", "lot", "slot",
                F.col("raw_wafer3").alias("waf3"), "rcp")
        .distinct()
        .withColumn("_excursion", F.lit(True))
    )
    cond = None
    for k in RUN_KEY:
        test = routes[k].eqNullSafe(linked[k])
        cond = test if cond is None else cond & test
    flagged = routes.join(linked, cond, "left").select(
        *[routes[c] for c in STAGE_COLUMNS],
        F.coalesce(linked["_excursion"], F.lit(False)).alias("_excursion"),
    )
    used = flagged.select(
        F.explode(F.array_distinct(F.array_compact(F.array(*STAGE_COLUMNS)))).alias("chamber"),
        "_excursion",
    )
    per_chamber = used.groupBy("chamber").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("_excursion"), F.lit(1))).alias("excursion_runs"),
    )
    totals = flagged.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("_excursion"), F.lit(1))).alias("excursion_runs"),
    ).select(F.lit(None).cast("string").alias("chamber"), "runs", "excursion_runs",
             F.lit(True).alias("_total"))
    rows = per_chamber.withColumn("_total", F.lit(False)).unionByName(totals)
    everything = Window.partitionBy()
    with_totals = rows.select(
        "*",
        F.max(F.when(F.col("_total"), F.col("runs"))).over(everything).alias("_all_runs"),
        F.max(F.when(F.col("_total"), F.col("excursion_runs"))).over(everything).alias(
            "_all_excursion_runs"),
    ).where(~F.col("_total"))
    share = F.col("excursion_runs") / F.col("_all_excursion_runs")
    base = F.col("runs") / F.col("_all_runs")
    return with_totals.select(
        "chamber", "runs", "excursion_runs",
        (F.col("excursion_runs") / F.col("runs")).alias("excursion_share"),
        F.when(F.col("_all_excursion_runs") > 0, share / base).alias("lift"),
    )
