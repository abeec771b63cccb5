"""Text shown on the dashboard: hover labels, markers and panel titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spclens.functions.text import format_timestamp

LINE_BREAK = "<br>"


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def fixed_decimals(col: Column, scale: int = 2) -> Column:
    """A number with exactly `scale` decimals, rounded half up; null as empty text."""
    text = F.format_string(f"%.{scale}f", F.round(col, scale))
    return F.when(col.isNull(), F.lit("")).otherwise(text)


def point_label(
    plot_time: Column,
    lot: Column,
    route: Column,
    raw_value: Column,
    fail: Column,
    valid: Column,
    foup_slot: Column,
    raw_wafer3: Column,
) -> Column:
    """Eight `NAME: value` lines joined by '<br>'; a null value is empty text."""
    parts = [
        ("Date", _text(format_timestamp(plot_time))),
        ("LOT", _text(lot)),
        ("ROUTE", _text(route)),
        ("VALUE", fixed_decimals(raw_value)),
        ("FAIL", _text(fail)),
        ("VALID", _text(valid)),
        ("FOUP_SLOT", _text(foup_slot)),
        ("RAW_WAFER3", _text(raw_wafer3)),
    ]
    return F.concat_ws(LINE_BREAK, *[F.concat(F.lit(f"{name}: "), value) for name, value in parts])


def marker_symbol(valid: Column) -> Column:
    """'circle' for a valid point, 'x' for an invalid one."""
    return F.when(valid == "Y", F.lit("circle")).when(valid == "N", F.lit("x"))


def panel_title(
    resist: Column,
    subset: Column,
    monitor_set_name: Column,
    chart_test_name: Column,
    measurement_set_name: Column,
) -> Column:
    """'resist - subset<br>monitor chart<br>measurement set'; nulls as empty text."""
    return F.concat(
        _text(resist), F.lit(" - "), _text(subset), F.lit(LINE_BREAK),
        _text(monitor_set_name), F.lit(" "), _text(chart_test_name), F.lit(LINE_BREAK),
        _text(measurement_set_name),
    )
