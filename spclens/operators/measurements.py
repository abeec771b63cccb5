"""The measurement side: sessions in scope, chart points, zones, readings.

The measurement table has one row per (entity row, lot row, chart point,
link to a raw reading): monitor sessions in scope joined exactly on session
and collection time, their measurement sets and chart points, the raw
readings behind each point (kept even when missing), the limit version each
point names, and derived columns (control zone, resist, cleaned subset,
validity, and a plot time spread so coincident rows show separately).

Every measurement-side join key starts with `spcs_id`; with
`spark.sql.requireAllClusterKeysForCoPartition=false` the joins share one hash
partitioning by session id instead of re-shuffling per key set. Filters on
tool, time, monitor name and operation are pushed into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spclens.config import MEASUREMENT_COLUMNS, MeasurementScope
from spclens.functions.predicates import in_list, like_any, rolling_lookback
from spclens.functions.text import (
    extract_tag,
    format_timestamp,
    spread_timestamp,
    strip_label,
    truncate_to_second,
)
from spclens.functions.zones import control_zone, is_out_of_control, validity_flag
from spclens.operators.positions import ordered_positions

# Row order of the measurement table: tool, collection second, slot (nulls
# last), then the identity columns; every other null sorts first.
ROW_ORDER_COLUMNS: tuple[str, ...] = (
    "entity", "entity_data_collect_date", "foup_slot", "spcs_id", "measurement_set_name",
    "chart_id", "chart_point_seq", "measurement_id", "lot", "spc_operation", "route",
    "lot_data_collect_date",
)


def row_order() -> list[Column]:
    """Sort expressions of the measurement row order."""
    return [
        F.col(c).asc_nulls_last() if c == "foup_slot" else F.col(c).asc_nulls_first()
        for c in ROW_ORDER_COLUMNS
    ]


def row_order_struct() -> Column:
    """The row order as one comparable struct (struct comparison puts nulls first)."""
    fields = []
    for c in ROW_ORDER_COLUMNS:
        if c == "foup_slot":
            fields.append(F.col(c).isNull().alias("foup_slot_missing"))
        fields.append(F.col(c))
    return F.struct(*fields)


def session_scope(
    entity: DataFrame, lot: DataFrame, session: DataFrame, scope: MeasurementScope,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Entity rows x lot rows of the monitor sessions in scope.

    The session must match the entity's spcs_id and its exact collection time.
    Filters: tool pattern, rolling look-back on the entity time, monitor-name
    patterns, operation list. Nulls fail every filter. `keep` names extra session
    columns to carry along.
    """
    tools = entity.where(
        like_any(F.col("entity"), scope.tool_patterns)
        & rolling_lookback(F.col("data_collection_time"), scope.as_of, scope.lookback_days)
    ).select("spcs_id", "entity", "data_collection_time")
    sessions = session.where(like_any(F.col("monitor_set_name"), scope.monitor_patterns)).select(
        "spcs_id", "data_collection_time", "monitor_set_name", "violation_flag", *keep
    )
    lots = lot.where(in_list(F.col("operation"), scope.operations)).select(
        "spcs_id", "lot", "operation", "route",
        F.col("data_collection_time").alias("lot_collection_time"),
    )
    return (
        tools.join(sessions, ["spcs_id", "data_collection_time"], "inner")
        .join(lots, "spcs_id", "inner")
        .select(
            "spcs_id", "entity", "data_collection_time", "monitor_set_name", "violation_flag",
            "lot", "operation", "route", "lot_collection_time", *keep,
        )
    )


def chart_point_zones(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Every chart point with the limit version it names and its control zone."""
    joined = points.join(limits, ["chart_id", "limit_id"], "left")
    return joined.select(
        "chart_point_seq", "chart_id", "limit_id", "value", "centerline", "lo_control_lmt",
        "up_control_lmt",
        control_zone(
            F.col("value"), F.col("centerline"), F.col("lo_control_lmt"), F.col("up_control_lmt")
        ).alias("zone"),
    )


def point_validity(points: DataFrame) -> DataFrame:
    """Every chart point's two flags and the resulting validity."""
    return points.select(
        "chart_point_seq", "valid_flag", "standard_flag",
        validity_flag(F.col("valid_flag"), F.col("standard_flag")).alias("valid"),
    )


def _readings(readings: DataFrame) -> DataFrame:
    return readings.select(
        "spcs_id", "measurement_set_name", "measurement_id", "foup_slot",
        F.col("wafer").alias("raw_wafer"), F.col("wafer3").alias("raw_wafer3"),
        F.col("value").alias("raw_value"),
    )


def link_readings(points: DataFrame, links: DataFrame, readings: DataFrame) -> DataFrame:
    """Points with their links (left) and the readings the links name (left).

    A point without links keeps one row with null reading columns; a link to a
    missing reading keeps its measurement_id with null reading columns.
    """
    return points.join(
        links, ["spcs_id", "measurement_set_name", "chart_id", "chart_point_seq"], "left"
    ).join(_readings(readings), ["spcs_id", "measurement_set_name", "measurement_id"], "left")


def chart_point_readings(
    sets: DataFrame, points: DataFrame, links: DataFrame, readings: DataFrame
) -> DataFrame:
    """Chart points of existing measurement sets, each with the raw readings behind it."""
    in_sets = points.join(sets.select("spcs_id", "measurement_set_name"),
                          ["spcs_id", "measurement_set_name"], "inner")
    return link_readings(in_sets, links, readings).select(
        "spcs_id", "measurement_set_name", "chart_id", "chart_point_seq", "measurement_id",
        "foup_slot", "raw_wafer", "raw_wafer3", "raw_value",
    )


def measurement_rows(
    tables: Mapping[str, DataFrame], scope: MeasurementScope, keep_time: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Measurement table rows before the plot time is spread.

    With `keep_time`, `_collected` has the collection time with its fraction of a second.
    `keep` names extra session columns to carry along.
    """
    scoped = session_scope(tables["spc_entity"], tables["spc_lot"], tables["spc_session"], scope,
                           keep)
    sets = tables["spc_measurement_set"].select(
        "spcs_id", "measurement_set_name", "parameter_class"
    )
    points = tables["spc_chart_point"]
    joined = scoped.join(sets, "spcs_id", "inner").join(
        points, ["spcs_id", "measurement_set_name"], "inner"
    )
    joined = link_readings(joined, tables["spc_point_measurement"], tables["spc_measurement"])
    joined = joined.join(tables["spc_chart_limit"], ["chart_id", "limit_id"], "left")
    return joined.select(
        "spcs_id",
        "monitor_set_name",
        F.col("violation_flag").alias("fail"),
        "entity",
        truncate_to_second(F.col("data_collection_time")).alias("entity_data_collect_date"),
        "lot",
        F.col("operation").alias("spc_operation"),
        "route",
        format_timestamp(F.col("lot_collection_time")).alias("lot_data_collect_date"),
        "measurement_set_name",
        "parameter_class",
        "chart_id",
        "chart_point_seq",
        F.col("value").alias("chart_value"),
        F.col("test_name").alias("chart_test_name"),
        "chart_type",
        "spc_chart_category",
        strip_label(F.col("spc_chart_subset")).alias("spc_chart_subset"),
        "valid_flag",
        F.col("standard_flag").alias("std_flag"),
        "centerline",
        "lo_control_lmt",
        "up_control_lmt",
        "measurement_id",
        "foup_slot",
        "raw_wafer",
        "raw_wafer3",
        "raw_value",
        control_zone(
            F.col("value"), F.col("centerline"), F.col("lo_control_lmt"), F.col("up_control_lmt")
        ).alias("zone"),
        extract_tag(F.col("spc_chart_category")).alias("resist"),
        validity_flag(F.col("valid_flag"), F.col("standard_flag")).alias("valid"),
        *([F.col("data_collection_time").alias("_collected")] if keep_time else []),
        *keep,
    )


# Rows collected by one tool in one second for one particle size share a plot
# time; they are spread one minute apart. The group is one tool's collection,
# so it stays small however much history there is.
SPREAD_GROUP: tuple[str, ...] = ("entity", "entity_data_collect_date", "spc_chart_subset")


def spread_plot_time(
    rows: DataFrame, index_name: str | None = None, skew_safe: bool = False
) -> DataFrame:
    """Add plot_time = collection second + the row's 0-based rank in its spread group.

    The rank follows the measurement row order and counts rows, not wafers;
    the chart is not part of the group, and invalid rows still take a rank.

    By default the rank is a window per group, one task per group. With
    `skew_safe`, ranks come from `ordered_positions`, which splits any group
    across tasks; it costs a range shuffle, a checkpoint and a join, worth it
    only where one tool-second can hold a large share of all rows (for
    example, sources that default missing times to one value).
    """
    if skew_safe:
        index = F.col("_spread_index").cast("int")
        ranked = ordered_positions(rows, row_order(), partition_by=SPREAD_GROUP,
                                   name="_spread_index", start=0)
    else:
        group = Window.partitionBy(*SPREAD_GROUP).orderBy(*row_order())
        index = (F.row_number().over(group) - 1).cast("int")
        ranked = rows
    out = ranked.withColumn("_spread_index", index).withColumn(
        "plot_time", spread_timestamp(F.col("entity_data_collect_date"), F.col("_spread_index"))
    )
    if index_name:
        return out.withColumnRenamed("_spread_index", index_name)
    return out.drop("_spread_index")


def measurement_table(
    tables: Mapping[str, DataFrame], scope: MeasurementScope, skew_safe_spread: bool = False
) -> DataFrame:
    """The measurement table: joined rows with zone, resist, subset, validity and plot time."""
    rows = measurement_rows(tables, scope)
    return spread_plot_time(rows, skew_safe=skew_safe_spread).select(*MEASUREMENT_COLUMNS)


def points_with_tools(tables: Mapping[str, DataFrame], tools: DataFrame) -> DataFrame:
    """Valid chart points with their zone and the tool measured, from entity rows `tools`.

    No lot or reading is joined, so each entity row gives one row per point.
    """
    sessions = tables["spc_session"].select("spcs_id", "data_collection_time")
    sets = tables["spc_measurement_set"].select("spcs_id", "measurement_set_name")
    points = tables["spc_chart_point"].where(
        validity_flag(F.col("valid_flag"), F.col("standard_flag")) == "Y"
    )
    joined = (
        tools.join(sessions, ["spcs_id", "data_collection_time"], "inner")
        .join(sets, "spcs_id", "inner")
        .join(points, ["spcs_id", "measurement_set_name"], "inner")
        .join(tables["spc_chart_limit"], ["chart_id", "limit_id"], "left")
    )
    zone = control_zone(
        F.col("value"), F.col("centerline"), F.col("lo_control_lmt"), F.col("up_control_lmt")
    )
    return joined.withColumn("zone", zone)


def out_of_control_points(
    tables: Mapping[str, DataFrame], scope: MeasurementScope
) -> DataFrame:
    """Valid chart points in the look-back whose zone is 4 or -4, with the measured tool.

    Only the time window applies (no monitor, operation or tool filter).
    """
    tools = tables["spc_entity"].where(
        rolling_lookback(F.col("data_collection_time"), scope.as_of, scope.lookback_days)
    )
    return (
        points_with_tools(tables, tools)
        .where(is_out_of_control(F.col("zone")))
        .select(
            "spcs_id", "entity", "data_collection_time",
            F.col("test_name").alias("chart_test_name"), "spc_chart_subset",
            "chart_point_seq", F.col("value").alias("chart_value"), "centerline",
            "lo_control_lmt", "up_control_lmt", "zone",
        )
    )
