"""Summaries over chart points, panels, chambers and routes.

All are hash aggregates whose functions combine map-side (counts, sums,
min/max, HyperLogLog and quantile sketches; distinct counts are planned as a
two-level aggregate), so hot keys such as a busy chamber or chart are reduced
before the shuffle. Top-k reports sort only the aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spclens.config import RUN_KEY, STAGE_COLUMNS
from spclens.functions.text import parse_timestamp, seconds_between
from spclens.functions.zones import control_zone, is_out_of_control, validity_flag
from spclens.operators.panels import PANEL_KEY, panel_rows
from spclens.operators.positions import ordered_positions, ordered_running_sum


def zone_counts_by_chart(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Chart points per (chart_id, zone, valid); the sentinel zones count like others."""
    joined = points.join(limits, ["chart_id", "limit_id"], "left")
    return (
        joined.select(
            "chart_id",
            control_zone(
                F.col("value"), F.col("centerline"), F.col("lo_control_lmt"),
                F.col("up_control_lmt"),
            ).alias("zone"),
            validity_flag(F.col("valid_flag"), F.col("standard_flag")).alias("valid"),
        )
        .groupBy("chart_id", "zone", "valid")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def invalid_share_by_chart(points: DataFrame) -> DataFrame:
    """Per chart_id: points, invalid points and their share."""
    invalid = validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "N"
    agg = points.groupBy("chart_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(invalid, F.lit(1))).alias("invalid_points"),
    )
    return agg.withColumn(
        "invalid_share", F.col("invalid_points").cast("double") / F.col("points")
    )


def chart_limit_usage(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Per chart: latest limit version, and how its points spread over versions.

    on_latest: points on the chart's largest limit_id; on_older: on a smaller
    limit_id that has a limit row; no_limit: null limit_id or no limit row.
    """
    latest = limits.groupBy("chart_id").agg(F.max("limit_id").alias("latest_limit_id"))
    rows = limits.select("chart_id", "limit_id", F.lit(True).alias("_has_row"))
    # Counted per version first, so that only the few counts are joined.
    used = (
        points.groupBy("chart_id", "limit_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(rows, ["chart_id", "limit_id"], "left")
        .join(latest, "chart_id", "left")
    )
    has_row = F.coalesce(F.col("_has_row"), F.lit(False))
    newest = F.col("limit_id") == F.col("latest_limit_id")
    older = has_row & (F.col("limit_id") < F.col("latest_limit_id"))
    per_chart = used.groupBy("chart_id").agg(
        F.sum("_n").alias("points"),
        F.sum(F.when(newest, F.col("_n"))).alias("on_latest"),
        F.sum(F.when(older, F.col("_n"))).alias("on_older"),
        F.sum(F.when(~has_row, F.col("_n"))).alias("no_limit"),
        F.count("limit_id").alias("versions_used"),
    )
    out = per_chart.join(latest, "chart_id", "full")
    return out.select(
        "chart_id", "latest_limit_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("points", "on_latest", "on_older", "no_limit", "versions_used")
        ],
    )


def raw_value_stats_by_panel(measurements: DataFrame) -> DataFrame:
    """Per panel of valid rows: rows, non-null values, mean, sample stddev, min, max."""
    return panel_rows(measurements, only_valid=True).groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("raw_value").alias("n"),
        F.avg("raw_value").alias("mean"),
        F.stddev_samp("raw_value").alias("stddev"),
        F.min("raw_value").alias("min_value"),
        F.max("raw_value").alias("max_value"),
    )


# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def raw_value_quantiles_by_panel(measurements: DataFrame) -> DataFrame:
    """Per panel of valid rows: median, 90th and 99th percentile of raw values.

    Each percentile is a value of the panel whose rank is within n/10000 of
    the exact rank; the sketch merges map-side, so a huge panel never sits in
    one task.
    """
    rows = panel_rows(measurements, only_valid=True).where(F.col("raw_value").isNotNull())
    agg = rows.groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("raw_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        *PANEL_KEY, "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def rank_top(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first `k` rows by `order`, numbered 1..k.

    The sort is a per-partition top-k followed by a merge of k rows per
    partition; only those k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_excursion_lots(measurements: DataFrame, k: int = 20) -> DataFrame:
    """The k lots with most distinct out-of-control valid points, with tools touched."""
    rows = measurements.where(
        (F.col("valid") == "Y") & is_out_of_control(F.col("zone")) & F.col("lot").isNotNull()
    )
    agg = rows.groupBy("lot").agg(
        F.countDistinct("chart_point_seq").alias("points"),
        F.countDistinct("entity").alias("tools"),
    )
    ranked = rank_top(agg, k, [F.col("points").desc(), F.col("lot").asc()])
    return ranked.select("rank", "lot", "points", "tools")


def chamber_usage_by_day(visits: DataFrame) -> DataFrame:
    """Per chamber and start day: distinct visit rows, distinct wafers, distinct runs."""
    distinct_rows = visits.distinct()
    return distinct_rows.groupBy(
        "chamber", F.col("start_time").cast("date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("wafer").alias("wafers"),
        F.countDistinct("runkey").alias("runs"),
    )


def chamber_dwell_stats(visits: DataFrame) -> DataFrame:
    """Per chamber: distinct complete visits and their mean, min and max dwell in seconds."""
    complete = visits.where(
        F.col("chamber").isNotNull() & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
    ).distinct()
    dwell = seconds_between(F.col("start_time"), F.col("end_time"))
    return complete.withColumn("_dwell", dwell).groupBy("chamber").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("_dwell").alias("mean_dwell"),
        F.min("_dwell").alias("min_dwell"),
        F.max("_dwell").alias("max_dwell"),
    )


def chamber_top_visits(visits: DataFrame, k: int = 10) -> DataFrame:
    """The k chambers with most visit rows (repeats included), ties by name."""
    counts = visits.where(F.col("chamber").isNotNull()).groupBy("chamber").agg(
        F.count(F.lit(1)).alias("visits")
    )
    ranked = rank_top(counts, k, [F.col("visits").desc(), F.col("chamber").asc()])
    return ranked.select("rank", "chamber", "visits")


# Relative standard error of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01


def distinct_wafers_by_chamber(visits: DataFrame) -> DataFrame:
    """Per chamber: estimated distinct wafers (HyperLogLog++) and exact visit rows."""
    rows = visits.where(F.col("chamber").isNotNull() & F.col("wafer").isNotNull())
    return rows.groupBy("chamber").agg(
        F.approx_count_distinct("wafer", rsd=DISTINCT_RSD).alias("wafers"),
        F.count(F.lit(1)).alias("visits"),
    )


def route_signature_counts(routes: DataFrame) -> DataFrame:
    """Route rows and distinct tools per combination of recipe and the 13 stage columns."""
    return routes.groupBy("rcp", *STAGE_COLUMNS).agg(
        F.count(F.lit(1)).alias("route_rows"),
        F.countDistinct("entity").alias("tools"),
    )


def wafer_run_history(routes: DataFrame) -> DataFrame:
    """Each wafer's runs in order, with what the previous run used.

    A wafer is (lot, waf3). run_seq comes from `ordered_positions`, so a
    much-reused monitor wafer is numbered across several tasks; the previous
    run is then an equi-join on (lot, waf3, run_seq - 1), whose keys are unique.
    """
    order = [
        F.col("intro_date").asc_nulls_first(), F.col("entity").asc_nulls_first(),
        F.col("opn").asc_nulls_first(), F.col("slot").asc_nulls_first(),
        F.col("rcp").asc_nulls_first(),
    ]
    numbered = ordered_positions(
        routes.select(*RUN_KEY, "cot", "adh"), order, partition_by=("lot", "waf3"),
        name="run_seq",
    )
    previous = numbered.select(
        "lot", "waf3", (F.col("run_seq") + 1).alias("run_seq"),
        F.col("intro_date").alias("prev_intro_date"), F.col("entity").alias("prev_entity"),
        F.col("cot").alias("prev_cot"), F.col("adh").alias("prev_adh"),
    )
    joined = numbered.join(previous, ["lot", "waf3", "run_seq"], "left")
    return joined.select(
        *RUN_KEY, F.col("run_seq").cast("int").alias("run_seq"),
        "prev_intro_date", "prev_entity", "prev_cot", "prev_adh",
    )


def out_of_control_by_tool_day(points: DataFrame) -> DataFrame:
    """Per measured tool and collection day: distinct points, rows, above and below."""
    seq = F.col("chart_point_seq")
    return points.groupBy(
        "entity", F.col("data_collection_time").cast("date").alias("day")
    ).agg(
        F.countDistinct(seq).alias("points"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(F.col("zone") == 4, seq)).alias("above"),
        F.countDistinct(F.when(F.col("zone") == -4, seq)).alias("below"),
    )


def with_latest_run(readings: DataFrame, routes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each reading row with the latest earlier run of its wafer, as a struct `run` of `fields`.

    A reading names its wafer by `lot` and `raw_wafer3` and has the time
    `entity_data_collect_date`; its other columns are carried along. `run` is null where
    the wafer has no run by then, or is not named in full.

    An as-of join by rank arithmetic, without pairing readings with runs:
    readings and runs of a wafer (lot, waf3) are merged into one order (time;
    runs before readings at equal times; runs among themselves by entity, opn
    nulls first, slot, rcp), and a skew-safe running count of runs is taken
    over it. A run's count is its rank among the wafer's runs; a reading's
    count k is the number of runs not later than it, so its run is the one of
    rank k, found by an equi-join on (lot, waf3, k) with unique keys.
    """
    reading, run = F.struct(*readings.columns), F.struct(*fields)
    reading_type = readings.select(reading.alias("x")).schema["x"].dataType
    run_type = routes.select(run.alias("x")).schema["x"].dataType
    tie_break = ("entity", "opn", "slot", "rcp")
    runs = routes.where(F.col("lot").isNotNull() & F.col("waf3").isNotNull()).select(
        F.col("lot").alias("_lot"), F.col("waf3").alias("_wafer"),
        parse_timestamp(F.col("intro_date")).alias("_t"), F.struct(*tie_break).alias("_tie"),
        run.alias("run"), F.lit(None).cast(reading_type).alias("_reading"),
    )
    named = F.col("lot").isNotNull() & F.col("raw_wafer3").isNotNull()
    arriving = readings.where(named).select(
        F.col("lot").alias("_lot"), F.col("raw_wafer3").alias("_wafer"),
        F.col("entity_data_collect_date").alias("_t"),
        F.lit(None).cast(runs.schema["_tie"].dataType).alias("_tie"),
        F.lit(None).cast(run_type).alias("run"), reading.alias("_reading"),
    )
    is_run = F.col("_reading").isNull()
    order = [
        F.col("_t").asc_nulls_first(), is_run.desc(),
        *[F.col(f"_tie.{c}").asc_nulls_first() for c in tie_break],
    ]
    counted = ordered_running_sum(
        runs.unionByName(arriving), order, F.when(is_run, 1).otherwise(0),
        partition_by=("_lot", "_wafer"), name="_k",
    )
    ranked_runs = counted.where(is_run).select("_lot", "_wafer", "_k", "run")
    waiting = counted.where(~is_run).select("_lot", "_wafer", "_k", "_reading")
    matched = waiting.join(ranked_runs, ["_lot", "_wafer", "_k"], "left")
    unnamed = readings.where(~named).withColumn("run", F.lit(None).cast(run_type))
    return matched.select("_reading.*", "run").unionByName(unnamed)


def excursion_route_links(measurements: DataFrame, routes: DataFrame) -> DataFrame:
    """Each out-of-control valid reading with the latest earlier run of the same wafer.

    Readings without lot or short wafer id, or without an earlier run, keep null run columns.
    """
    readings = measurements.where(
        (F.col("valid") == "Y") & is_out_of_control(F.col("zone"))
    ).select(
        "spcs_id", "chart_point_seq", "measurement_id", "lot", "raw_wafer3",
        F.col("entity").alias("measured_entity"), "entity_data_collect_date", "zone",
    )
    fields = ("entity", "intro_date", "opn", "slot", "rcp", "cot", "adh", "bake1", "chill1")
    linked = with_latest_run(readings, routes, fields)
    return linked.select(
        *readings.columns, F.col("run.entity").alias("run_entity"),
        *[F.col(f"run.{c}").alias(c) for c in fields[1:]],
    )
