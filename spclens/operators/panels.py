"""Chart panels: summaries, titles, guide lines, tool series and plotted points.

A panel is one (chart_test_name, spc_chart_subset) pair with at least one
row after the validity setting. The dashboard takes a panel's monitor name,
measurement set, resist and limits from its *last* row in measurement row
order (the newest row of the alphabetically last tool); `pick="latest"` puts
the collection time first instead. Both are `max_by` aggregates, combined
map-side, so a panel holding most of the rows is pre-aggregated before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.config import DashboardSettings, MeasurementScope
from spclens.functions.labels import marker_symbol, panel_title, point_label
from spclens.operators.measurements import measurement_table, row_order, row_order_struct
from spclens.operators.positions import first_seen_order, ordered_positions
from spclens.session import materialize

PANEL_KEY: tuple[str, ...] = ("chart_test_name", "spc_chart_subset")
SUMMARY_FIELDS: tuple[str, ...] = (
    "monitor_set_name", "measurement_set_name", "resist", "up_control_lmt", "centerline",
)
SCALES: tuple[str, ...] = ("auto", "upper_limit")


def panel_rows(measurements: DataFrame, only_valid: bool = True) -> DataFrame:
    """Rows that belong to a panel under the validity setting."""
    rows = measurements.where(
        F.col("chart_test_name").isNotNull() & F.col("spc_chart_subset").isNotNull()
    )
    if only_valid:
        rows = rows.where(F.col("valid") == "Y")
    return rows


def _pick_order(pick: str) -> Column:
    if pick == "last_row":
        return row_order_struct()
    if pick == "latest":
        return F.struct(F.col("entity_data_collect_date"), row_order_struct())
    raise ValueError(f"unknown pick {pick!r}; use 'last_row' or 'latest'")


def panel_summary(rows: DataFrame, pick: str = "last_row") -> DataFrame:
    """One row per panel with the summary fields of the panel's picked row.

    A null in the picked row stays null; no earlier value is substituted.
    """
    picked = rows.groupBy(*PANEL_KEY).agg(
        F.max_by(F.struct(*SUMMARY_FIELDS), _pick_order(pick)).alias("_picked")
    )
    return picked.select(*PANEL_KEY, *[F.col(f"_picked.{f}").alias(f) for f in SUMMARY_FIELDS])


def _title() -> Column:
    return panel_title(
        F.col("resist"), F.col("spc_chart_subset"), F.col("monitor_set_name"),
        F.col("chart_test_name"), F.col("measurement_set_name"),
    )


def panel_titles(summary: DataFrame) -> DataFrame:
    """Three-line title per panel: resist - subset / monitor chart / measurement set."""
    return summary.select(
        *PANEL_KEY,
        _title().alias("title"),
    )


def _y_max(scale: Column) -> Column:
    return F.when(scale == "upper_limit", F.col("up_control_lmt") * 2)


def panel_guides(summary: DataFrame, scales: tuple[str, ...] = SCALES) -> DataFrame:
    """Upper-limit line, center line and y range per panel and scaling mode.

    'auto' leaves the range to the plot (null); 'upper_limit' spans 0 to twice
    the upper control limit.
    """
    with_scale = summary.withColumn("scale", F.explode(F.array(*[F.lit(s) for s in scales])))
    return with_scale.select(
        *PANEL_KEY,
        "scale",
        F.col("up_control_lmt").alias("upper_line"),
        F.col("centerline").alias("center_line"),
        F.when(F.col("scale") == "upper_limit", F.lit(0.0)).alias("y_min"),
        _y_max(F.col("scale")).alias("y_max"),
    )


def tool_series(rows: DataFrame) -> DataFrame:
    """Each panel row with its 1-based position in its tool's series, in row order.

    Rows tied in row order are identical measurement rows; their plot times
    were spread in row order, so plot_time breaks the tie consistently.

    Positions come from `ordered_positions`, so a tool that produced most of
    a panel's points is split across several tasks.
    """
    order = row_order() + [F.col("plot_time").asc_nulls_first()]
    numbered = ordered_positions(
        rows, order, partition_by=(*PANEL_KEY, "entity"), name="series_pos"
    )
    return numbered.select(*PANEL_KEY, "entity", "series_pos", "plot_time", "raw_value")


def tool_series_stats(rows: DataFrame) -> DataFrame:
    """Per tool series: points, non-null values, mean, range and the last value."""
    return rows.groupBy(*PANEL_KEY, "entity").agg(
        F.count(F.lit(1)).alias("points"),
        F.count("raw_value").alias("n"),
        F.avg("raw_value").alias("mean"),
        F.min("raw_value").alias("min_value"),
        F.max("raw_value").alias("max_value"),
        F.max_by(F.col("raw_value"), row_order_struct()).alias("last_value"),
    )


def label_column() -> Column:
    return point_label(
        F.col("plot_time"), F.col("lot"), F.col("route"), F.col("raw_value"), F.col("fail"),
        F.col("valid"), F.col("foup_slot"), F.col("raw_wafer3"),
    )


def point_labels(measurements: DataFrame) -> DataFrame:
    """Each measurement row's own hover label and marker."""
    return measurements.select(
        "spcs_id", "chart_point_seq", "measurement_id", "lot", "entity",
        label_column().alias("label"), marker_symbol(F.col("valid")).alias("marker"),
    )


def chart_order(measurements: DataFrame) -> DataFrame:
    """Charts in the order they first appear in the measurement table."""
    return first_seen_order(measurements, "chart_test_name", row_order_struct(), "chart_order")


def subset_order(measurements: DataFrame) -> DataFrame:
    """Cleaned subsets in the order they first appear in the measurement table."""
    return first_seen_order(measurements, "spc_chart_subset", row_order_struct(), "subset_order")


CHART_POINT_COLUMNS: tuple[str, ...] = (
    "chart_test_name", "spc_chart_subset", "chart_order", "subset_order", "entity", "spcs_id",
    "lot", "chart_point_seq", "measurement_id", "plot_time", "raw_value", "valid", "label",
    "marker", "title", "upper_line", "center_line", "y_max",
)


# A table with a row per panel is sent to every task up to this many rows; a larger one is
# joined by shuffle.
BROADCAST_PANELS = 10_000


def panel_layout(measurements: DataFrame, settings: DashboardSettings) -> DataFrame:
    """Per panel its place, title and guides, from one aggregate over all rows.

    Rows without a chart or subset, or hidden by the validity setting, still count for
    the order in which charts and subsets first appear.
    """
    shown = F.lit(True) if not settings.only_valid else F.col("valid") == "Y"
    groups = materialize(measurements.groupBy(*PANEL_KEY).agg(
        F.min(row_order_struct()).alias("_first"),
        F.max_by(F.struct(*SUMMARY_FIELDS), F.when(shown, _pick_order(settings.pick)))
        .alias("_picked"),
    ))
    first = F.col("_first")
    summary = groups.where("_picked IS NOT NULL").select(*PANEL_KEY, "_picked.*")
    return (
        summary.join(first_seen_order(groups, "chart_test_name", first, "chart_order"),
                     "chart_test_name")
        .join(first_seen_order(groups, "spc_chart_subset", first, "subset_order"),
              "spc_chart_subset")
        .select(
            *PANEL_KEY, "chart_order", "subset_order", _title().alias("title"),
            F.col("up_control_lmt").alias("upper_line"),
            F.col("centerline").alias("center_line"),
            _y_max(F.lit(settings.scale)).cast("double").alias("y_max"),
        )
    )


def chart_points(
    measurements: DataFrame, settings: DashboardSettings = DashboardSettings()
) -> DataFrame:
    """Every plotted point with label, marker, panel position, title and guides.

    The points are joined once, to a table with one row per panel. That table is built
    when this is called, so that its size is known.
    """
    panels = materialize(panel_layout(measurements, settings))
    if panels.count() <= BROADCAST_PANELS:
        panels = F.broadcast(panels)
    return (
        panel_rows(measurements, settings.only_valid)
        .join(panels, list(PANEL_KEY), "inner")
        .withColumn("label", label_column())
        .withColumn("marker", marker_symbol(F.col("valid")))
        .select(*CHART_POINT_COLUMNS)
    )


def panel_slice(
    tables: Mapping[str, DataFrame],
    chart: str,
    subset: str,
    scope: MeasurementScope,
    settings: DashboardSettings = DashboardSettings(),
    as_of: datetime | None = None,
) -> DataFrame:
    """The plotted points of one panel, with its title and guides on each row.

    The look-back ends at `as_of`, or now when that is not given. Plot times are spread
    over the whole measurement table before the panel is cut out. A panel without rows
    gives an empty result.
    """
    table = measurement_table(tables, replace(scope, as_of=as_of or datetime.now()))
    rows = panel_rows(table, settings.only_valid)
    rows = materialize(
        rows.where((F.col("chart_test_name") == chart) & (F.col("spc_chart_subset") == subset))
    )
    summary = panel_summary(rows, settings.pick)
    guides = panel_guides(summary, (settings.scale,)).join(panel_titles(summary), list(PANEL_KEY))
    return (
        # One panel has one row of guides.
        rows.join(F.broadcast(guides), list(PANEL_KEY))
        .withColumn("label", label_column())
        .withColumn("marker", marker_symbol(F.col("valid")))
        .select(
            "entity", "spcs_id", "lot", "chart_point_seq", "measurement_id", "plot_time",
            "raw_value", "valid", "label", "marker", "title", "upper_line", "center_line",
            "y_min", "y_max",
        )
    )
