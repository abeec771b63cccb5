"""Jobs: read the sources under a folder and return one result DataFrame each.

Each job takes `(spark, source_dir)`, reads only the sources it needs with
their declared schemas, applies the deployment's scope from
`spclens.config` unless given another, and returns a DataFrame. Jobs that
checkpoint do that part of their work when called; no rows are collected to the
driver. The building blocks live in `spclens.operators` and take DataFrames,
so other pipelines can call them with their own sources and scopes.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spclens.config import (
    BAKE_COLUMNS,
    CHILL_COLUMNS,
    ROUTE_COLUMNS,
    RUN_KEY,
    SINGLE_STAGES,
    SITE_MEASUREMENT_SCOPE,
    SITE_ROUTE_SCOPE,
    DashboardSettings,
    MeasurementScope,
    PageRequest,
    RouteFilter,
    RouteScope,
)
from spclens.functions.text import extract_tag, strip_label
from spclens.operators import charts as c
from spclens.operators import checks as ck
from spclens.operators import measurements as m
from spclens.operators import pages as pg
from spclens.operators import panels as p
from spclens.operators import quality as q
from spclens.operators import reviews as rv
from spclens.operators import routes as r
from spclens.operators import stats as st
from spclens.operators.deviations import route_deviations as find_route_deviations
from spclens.operators.effects import chamber_effects as fit_chamber_effects
from spclens.operators.limits import proposed_control_limits as propose_control_limits
from spclens.operators.positions import ordered_positions
from spclens.operators.replay import dashboard_replay as replay_dashboard
from spclens.plans.refresh import refresh_dashboard
from spclens.session import materialize, new_work_folder
from spclens.sources.read import read_source, read_sources
from spclens.sources.schemas import ALL_SOURCES, HISTORY_SOURCES, MEASUREMENT_SOURCES

# A route list narrowed to one tool's lower slots in ten days of December.
SAMPLE_ROUTE_FILTER = (
    RouteFilter("entity", "=", "TCA401"),
    RouteFilter("intro_date", "startswith", "2026-12-1"),
    RouteFilter("chill1", "contains", "CPL"),
    RouteFilter("bake3", "is_null"),
    RouteFilter("slot", ">=", 5),
)

# A page as asked for on 20 December: all rows, and the routes of one tool's lower slots.
SAMPLE_PAGE = PageRequest(
    as_of=datetime(2026, 12, 20, 6),
    settings=DashboardSettings(only_valid=False),
    conditions=(RouteFilter("entity", "=", "TCA401"), RouteFilter("slot", ">=", 5)),
)


def _measurement_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, MEASUREMENT_SOURCES)


def _visits(
    spark: SparkSession, source_dir: str, scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    t = read_sources(spark, source_dir, HISTORY_SOURCES)
    return r.visits_in_scope(t["chamber_visit"], t["lot_run"], t["recipe"], scope)


def measurement_table(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Readings joined to chart points, limits and lots, with zone, validity, plot time."""
    return m.measurement_table(_measurement_sources(spark, source_dir), scope)


def out_of_control_points(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Valid points of the last 30 days outside their control limits, with the tool."""
    names = ("spc_entity", "spc_session", "spc_measurement_set", "spc_chart_point",
             "spc_chart_limit")
    return m.out_of_control_points(read_sources(spark, source_dir, names), scope)


def route_table(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Each wafer run's chamber visits folded into one wide route row."""
    return r.route_table(_visits(spark, source_dir, route_scope))


# --- measurement side -------------------------------------------------------

def _point_sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, names)


def session_scope(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Entity x lot rows of the monitor sessions in scope."""
    t = _point_sources(spark, source_dir, "spc_entity", "spc_lot", "spc_session")
    return m.session_scope(t["spc_entity"], t["spc_lot"], t["spc_session"], scope)


def chart_point_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chart point's control zone against the limit version it names."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit")
    return m.chart_point_zones(t["spc_chart_point"], t["spc_chart_limit"])


def point_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chart point's validity from its two flags."""
    return m.point_validity(read_source(spark, source_dir, "spc_chart_point"))


def chart_point_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points with the raw readings behind them, points without readings kept."""
    t = _point_sources(spark, source_dir, "spc_measurement_set", "spc_chart_point",
                       "spc_point_measurement", "spc_measurement")
    return m.chart_point_readings(t["spc_measurement_set"], t["spc_chart_point"],
                                  t["spc_point_measurement"], t["spc_measurement"])


def resist_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resist name of each distinct chart category."""
    points = read_source(spark, source_dir, "spc_chart_point")
    return points.select("spc_chart_category").distinct().select(
        "spc_chart_category", extract_tag(F.col("spc_chart_category")).alias("resist")
    )


def subset_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct chart subset with the particle-size label removed."""
    points = read_source(spark, source_dir, "spc_chart_point")
    return points.select("spc_chart_subset").distinct().select(
        "spc_chart_subset", strip_label(F.col("spc_chart_subset")).alias("subset")
    )


def plot_time_spread(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Spread index and plot time of every measurement row."""
    rows = m.measurement_rows(_measurement_sources(spark, source_dir), scope)
    return m.spread_plot_time(rows, index_name="spread_index").select(
        "spcs_id", "measurement_set_name", "chart_id", "chart_point_seq", "measurement_id",
        "lot", "entity", "entity_data_collect_date", "spc_chart_subset", "foup_slot",
        "spread_index", "plot_time",
    )


def measurement_order(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Global 1-based position of every measurement row in row order."""
    table = measurement_table(spark, source_dir, scope)
    numbered = ordered_positions(table, m.row_order(), name="row_pos")
    return numbered.select(
        "row_pos", "entity", "entity_data_collect_date", "foup_slot", "spcs_id",
        "measurement_set_name", "chart_id", "chart_point_seq", "measurement_id", "lot",
    )


def chart_first_seen(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Distinct charts in the order they first appear."""
    return p.chart_order(measurement_table(spark, source_dir, scope))


def subset_first_seen(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Distinct cleaned subsets in the order they first appear."""
    return p.subset_order(measurement_table(spark, source_dir, scope))


def _valid_panel_rows(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    return p.panel_rows(measurement_table(spark, source_dir, scope), only_valid=True)


def panel_summary(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Per panel, the summary fields of its last row (last tool's newest row)."""
    return p.panel_summary(_valid_panel_rows(spark, source_dir, scope), pick="last_row")


def panel_summary_latest(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Per panel, the summary fields of its newest row in time."""
    return p.panel_summary(_valid_panel_rows(spark, source_dir, scope), pick="latest")


def panel_titles(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Three-line title of each panel."""
    return p.panel_titles(panel_summary(spark, source_dir, scope))


def panel_guides(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Limit lines and y range of each panel under both scaling modes."""
    return p.panel_guides(panel_summary(spark, source_dir, scope))


def tool_series(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Each panel split into ordered (plot time, raw value) series per tool."""
    return p.tool_series(_valid_panel_rows(spark, source_dir, scope))


def tool_series_stats(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Points, mean, range and latest value per tool series."""
    return p.tool_series_stats(_valid_panel_rows(spark, source_dir, scope))


def point_labels(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Hover label and marker of every measurement row."""
    return p.point_labels(measurement_table(spark, source_dir, scope))


def _materialized_measurements(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """The measurement table, checkpointed once for jobs that read it several times."""
    return materialize(measurement_table(spark, source_dir, scope))


def chart_points(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    settings: DashboardSettings = DashboardSettings(),
) -> DataFrame:
    """Plotted points with panel data, by default the valid ones with the range left open."""
    return p.chart_points(_materialized_measurements(spark, source_dir, scope), settings)


def chart_points_all_upper(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Plotted points with panel data, all rows and y range from the upper limit."""
    settings = DashboardSettings(only_valid=False, scale="upper_limit")
    return p.chart_points(_materialized_measurements(spark, source_dir, scope), settings)


def panel_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """One panel as it stood on 15 December, for the coating tools, range from the limit."""
    return p.panel_slice(
        _measurement_sources(spark, source_dir),
        chart="7340B31A820DFX",
        subset="0.045UM",
        scope=replace(SITE_MEASUREMENT_SCOPE, tool_patterns=("TC%",)),
        settings=DashboardSettings(scale="upper_limit"),
        as_of=datetime(2026, 12, 15, 6),
    )


def raw_value_stats_by_panel(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Count, mean, spread and range of plotted raw values per panel."""
    return st.raw_value_stats_by_panel(measurement_table(spark, source_dir, scope))


def raw_value_quantiles_by_panel(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Median, 90th and 99th percentile of plotted raw values per panel."""
    return st.raw_value_quantiles_by_panel(measurement_table(spark, source_dir, scope))


def top_excursion_lots(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """The twenty lots with most out-of-control valid points."""
    return st.top_excursion_lots(measurement_table(spark, source_dir, scope))


def zone_counts_by_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points per chart, zone and validity over the whole history."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit")
    return st.zone_counts_by_chart(t["spc_chart_point"], t["spc_chart_limit"])


def invalid_share_by_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of invalid points per chart."""
    return st.invalid_share_by_chart(read_source(spark, source_dir, "spc_chart_point"))


def chart_limit_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Limit versions used per chart and points without a limit."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit")
    return st.chart_limit_usage(t["spc_chart_point"], t["spc_chart_limit"])


def out_of_control_by_tool_day(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Out-of-control points per measured tool and day."""
    return st.out_of_control_by_tool_day(out_of_control_points(spark, source_dir, scope))


def session_time_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity rows whose time misses their session's exactly."""
    t = _point_sources(spark, source_dir, "spc_entity", "spc_session")
    return q.session_time_mismatch(t["spc_entity"], t["spc_session"])


def unlinked_chart_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points that reach no existing raw reading."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_point_measurement",
                       "spc_measurement")
    return q.unlinked_chart_points(t["spc_chart_point"], t["spc_point_measurement"],
                                   t["spc_measurement"])


def orphan_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings no chart point links to."""
    t = _point_sources(spark, source_dir, "spc_point_measurement", "spc_measurement")
    return q.orphan_readings(t["spc_point_measurement"], t["spc_measurement"])


def missing_limit_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points whose limit version does not exist."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit")
    return q.missing_limit_points(t["spc_chart_point"], t["spc_chart_limit"])


def lots_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions by number of lot rows."""
    t = _point_sources(spark, source_dir, "spc_session", "spc_lot")
    return q.lots_per_session(t["spc_session"], t["spc_lot"])


def late_session_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions loaded more than a day after collection."""
    return q.late_session_loads(read_source(spark, source_dir, "spc_session"))


# --- process-history side ---------------------------------------------------

def visits_in_scope(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """In-scope chamber visits with run, recipe and stage attached."""
    return _visits(spark, source_dir, route_scope).select(*r.VISITS_IN_SCOPE_COLUMNS)


def recipe_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recipe with its normalised name."""
    return r.recipe_normalize(read_source(spark, source_dir, "recipe"))


def recipe_variant_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw recipe names merging into each normalised name."""
    return r.recipe_variant_merge(read_source(spark, source_dir, "recipe"))


def chamber_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and route-filter verdict of each distinct chamber name."""
    return r.chamber_stages(read_source(spark, source_dir, "chamber_visit"))


def run_last_stage(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Last chamber of each single-valued stage per wafer run."""
    folded = r.fold_runs(_visits(spark, source_dir, route_scope), with_slots=False)
    return folded.select(*RUN_KEY, *SINGLE_STAGES)


def run_bake_chill_slots(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """First three bake and four chill chambers per wafer run."""
    folded = r.fold_runs(_visits(spark, source_dir, route_scope), with_slots=True)
    return folded.select(*RUN_KEY, *BAKE_COLUMNS, *CHILL_COLUMNS)


def run_key_collapse(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """One row per run key: first visit's state and visit count."""
    folded = r.fold_runs(_visits(spark, source_dir, route_scope), with_slots=False)
    return folded.select(*RUN_KEY, "state", "visit_count")


def visit_order(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Position of each visit within its run key."""
    return r.number_visits(_visits(spark, source_dir, route_scope))


def route_order(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Global display position of every route row, newest first."""
    routes = route_table(spark, source_dir, route_scope)
    numbered = ordered_positions(routes, r.route_order(), name="row_pos")
    return numbered.select(*RUN_KEY, "row_pos")


def slot_overflow_runs(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Wafer runs with more bake or chill visits than numbered slots."""
    return r.slot_overflow_runs(_visits(spark, source_dir, route_scope))


def route_signature_counts(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Route rows per recipe and chamber combination."""
    return st.route_signature_counts(route_table(spark, source_dir, route_scope))


def wafer_run_history(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Each wafer's runs in order with the previous run's tool and chambers."""
    return st.wafer_run_history(route_table(spark, source_dir, route_scope))


def route_table_filter(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE,
    conditions: tuple[RouteFilter, ...] = SAMPLE_ROUTE_FILTER,
) -> DataFrame:
    """Route rows passing a user's column conditions."""
    return c.filter_routes(route_table(spark, source_dir, route_scope), conditions)


def late_visit_route_impact(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Route rows that change once late-loaded visits are taken into account."""
    t = read_sources(spark, source_dir, HISTORY_SOURCES)
    late = q.visit_is_late(F.col("load_time"), F.col("start_time"), F.col("end_time"))
    flagged = t["chamber_visit"].withColumn("_on_time", ~late)
    visits = r.visits_in_scope(flagged, t["lot_run"], t["recipe"], route_scope,
                               keep=("_on_time",))
    # Both versions fold in one aggregate: every visit counts in 'all', on-time
    # visits also in 'on_time'.
    versions = F.when(F.col("_on_time"), F.array(F.lit("all"), F.lit("on_time"))).otherwise(
        F.array(F.lit("all")))
    tagged = visits.withColumn("_version", F.explode(versions))
    folded = r.fold_runs(tagged, extra_keys=("_version",))
    full = folded.where(F.col("_version") == "all").select(*ROUTE_COLUMNS)
    baseline = folded.where(F.col("_version") == "on_time").select(*ROUTE_COLUMNS)
    return r.compare_route_tables(full, baseline)


def chamber_usage_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, wafers and runs per chamber and day."""
    return st.chamber_usage_by_day(read_source(spark, source_dir, "chamber_visit"))


def chamber_dwell_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dwell-time summary per chamber."""
    return st.chamber_dwell_stats(read_source(spark, source_dir, "chamber_visit"))


def chamber_top_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest chambers."""
    return st.chamber_top_visits(read_source(spark, source_dir, "chamber_visit"))


def distinct_wafers_by_chamber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct wafers per chamber."""
    return st.distinct_wafers_by_chamber(read_source(spark, source_dir, "chamber_visit"))


def duplicate_visit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chamber visit rows delivered more than once."""
    return q.duplicate_visit_rows(read_source(spark, source_dir, "chamber_visit"))


def orphan_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chamber visits whose run key has no run."""
    t = _point_sources(spark, source_dir, "chamber_visit", "lot_run")
    return q.orphan_visits(t["chamber_visit"], t["lot_run"])


def route_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wafer runs whose order of stages departs from the usual one of their recipe."""
    t = read_sources(spark, source_dir, HISTORY_SOURCES)
    return find_route_deviations(t["chamber_visit"], t["lot_run"], t["recipe"])


def late_visit_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits loaded per day and how many arrived late."""
    return q.late_visit_loads(read_source(spark, source_dir, "chamber_visit"))


def unknown_recipe_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose recipe is missing or unnamed."""
    t = _point_sources(spark, source_dir, "lot_run", "recipe")
    return q.unknown_recipe_runs(t["lot_run"], t["recipe"])


# --- charts and routes together -----------------------------------------------

def chart_recipe_lists(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Each measured chart's recipe list."""
    config = read_source(spark, source_dir, "chart_config")
    return c.chart_recipe_lists(measurement_table(spark, source_dir, scope), config)


def route_chart_assignment(
    spark: SparkSession, source_dir: str, route_scope: RouteScope = SITE_ROUTE_SCOPE
) -> DataFrame:
    """Route rows under every chart whose recipes contain them."""
    config = read_source(spark, source_dir, "chart_config")
    return c.route_chart_assignment(route_table(spark, source_dir, route_scope), config)


def measured_chart_routes(
    spark: SparkSession, source_dir: str,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """Route-row count per configured and measured chart."""
    config = read_source(spark, source_dir, "chart_config")
    return c.measured_chart_routes(route_table(spark, source_dir, route_scope),
                                   measurement_table(spark, source_dir, scope), config)


def chart_routes(
    spark: SparkSession, source_dir: str,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """Per configured and measured chart, its routes in display order."""
    config = read_source(spark, source_dir, "chart_config")
    return c.chart_routes(route_table(spark, source_dir, route_scope),
                          measurement_table(spark, source_dir, scope), config)


def excursion_route_links(
    spark: SparkSession, source_dir: str,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """Out-of-control readings with the latest earlier run of the same wafer."""
    return st.excursion_route_links(measurement_table(spark, source_dir, scope),
                                    route_table(spark, source_dir, route_scope))


def source_audit(
    spark: SparkSession, source_dir: str, output_root: str | None = None
) -> DataFrame:
    """Schema-checked audit of every source, failing rows quarantined.

    Quarantined rows go under `output_root` (a fresh folder under the
    checkpoint root when not given).
    """
    tables = read_sources(spark, source_dir, ALL_SOURCES, nan_to_null=False)
    return q.source_audit(tables, output_root or new_work_folder(spark, "quarantine"))


# --- scheduled jobs -----------------------------------------------------------

def spc_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """Rebuild and publish all dashboard tables; report their row counts.

    Tables are published under `output_root` (a fresh folder under the
    checkpoint root when not given).
    """
    tables = read_sources(spark, source_dir, ALL_SOURCES)
    return refresh_dashboard(spark, tables, output_root or new_work_folder(spark, "dashboard"),
                             scope, route_scope)


# --- chart reviews ----------------------------------------------------------

def chart_run_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive valid points on one side of the centerline, per chart."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit", "spc_session")
    return rv.chart_run_rules(t["spc_chart_point"], t["spc_chart_limit"], t["spc_session"])


def chart_trend_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points that end a steady trend of six, or lie far out with another just before."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit", "spc_session")
    return rv.chart_trend_rules(t["spc_chart_point"], t["spc_chart_limit"], t["spc_session"])


def limit_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use and time span of every control-limit version."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit", "spc_session")
    return rv.limit_version_history(t["spc_chart_point"], t["spc_chart_limit"],
                                    t["spc_session"])


def tool_matching_by_chart(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE
) -> DataFrame:
    """Each tool's raw values against the other tools of the same panel."""
    return rv.tool_matching_by_chart(measurement_table(spark, source_dir, scope))


def chamber_excursion_commonality(
    spark: SparkSession, source_dir: str,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """Chambers common to the runs behind out-of-control readings, with their lift."""
    routes = materialize(route_table(spark, source_dir, route_scope))
    links = st.excursion_route_links(measurement_table(spark, source_dir, scope), routes)
    return rv.chamber_excursion_commonality(links, routes)


def proposed_control_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """New control limits for each chart from its valid history without outliers."""
    t = _point_sources(spark, source_dir, "spc_chart_point", "spc_chart_limit")
    return propose_control_limits(t["spc_chart_point"], t["spc_chart_limit"])


def chamber_effects(
    spark: SparkSession, source_dir: str,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
) -> DataFrame:
    """What each chamber adds to particle readings, the others on the route accounted for."""
    rows = m.measurement_rows(_measurement_sources(spark, source_dir), scope)
    return fit_chamber_effects(rows, route_table(spark, source_dir, route_scope))


# --- particle checks over the whole history ------------------------------------

_CHECK_SOURCES = ("spc_entity", "spc_session", "spc_measurement_set", "spc_chart_point", "lot_run")


def lots_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose next particle check failed with no clean one in between, to be held."""
    return ck.lots_at_risk(_point_sources(spark, source_dir, *_CHECK_SOURCES, "spc_chart_limit"))


def excursion_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each tool stayed out of control on each chart, and what ran meanwhile."""
    return ck.excursion_episodes(
        _point_sources(spark, source_dir, *_CHECK_SOURCES, "spc_chart_limit")
    )


def monitor_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of each chart's recipes between two checks of that chart on a tool."""
    return ck.monitor_gaps(
        _point_sources(spark, source_dir, *_CHECK_SOURCES, "recipe", "chart_config")
    )


# --- the dashboard page ----------------------------------------------------------

def dashboard_on_request(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    route_scope: RouteScope = SITE_ROUTE_SCOPE,
    request: PageRequest = SAMPLE_PAGE,
) -> DataFrame:
    """One row per element of the dashboard page asked for; its data is published as tables.

    The tables `chart_points` and `chart_routes` go under `output_root` (a fresh folder
    under the checkpoint root when not given).
    """
    tables = read_sources(spark, source_dir, ALL_SOURCES)
    root = output_root or new_work_folder(spark, "page")
    return pg.dashboard_page(tables, root, scope, route_scope, request)


def dashboard_replay(
    spark: SparkSession, source_dir: str, scope: MeasurementScope = SITE_MEASUREMENT_SCOPE,
    first: datetime = datetime(2026, 11, 1, 6), days: int = 62,
) -> DataFrame:
    """What the dashboard showed on each of two months of mornings."""
    return replay_dashboard(_measurement_sources(spark, source_dir), scope, first, days)
