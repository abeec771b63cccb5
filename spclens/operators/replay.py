"""The dashboard as it stood on each of many mornings, from one pass over the sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.config import MeasurementScope
from spclens.functions.predicates import ntz_literal
from spclens.functions.zones import is_out_of_control
from spclens.operators.measurements import measurement_rows, row_order_struct
from spclens.operators.panels import PANEL_KEY, panel_rows

_DAY = 24 * 3600 * 1_000_000


def dashboard_replay(
    tables: Mapping[str, DataFrame], scope: MeasurementScope, first: datetime, days: int
) -> DataFrame:
    """Per morning and panel: rows, points, points out of control, and the guide lines.

    The mornings are `days` days in a row at the time of `first`; the scope's own date isn't
    used. On each, only sessions loaded by then exist, and the look-back ends then.

    A session is seen from the first morning after it loaded to the last whose look-back
    still reaches it. Rows are therefore summed per panel and such span of mornings first,
    and only those few sums are repeated for each morning of their span.
    """
    def mornings(since: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", ntz_literal(first), since) / _DAY

    last = first + timedelta(days=days - 1)
    sessions = tables["spc_session"].where(F.col("load_time") <= ntz_literal(last))
    rows = measurement_rows(
        {**tables, "spc_session": sessions}, replace(scope, as_of=first), keep_time=True,
        keep=("load_time",),
    )
    reach = mornings(F.col("_collected")) + scope.lookback_days
    spans = panel_rows(rows).select(
        *PANEL_KEY, "chart_point_seq", is_out_of_control(F.col("zone")).alias("out"),
        F.greatest(F.ceil(mornings(F.col("load_time"))), F.lit(0)).alias("_from"),
        F.least(F.floor(reach), F.lit(days - 1)).alias("_to"),
        row_order_struct().alias("_row"),
        F.struct("up_control_lmt", "centerline").alias("_lines"),
    ).where("_from <= _to")
    newest = F.max_by("_lines", "_row").alias("_lines"), F.max("_row").alias("_row")
    span = (*PANEL_KEY, "_from", "_to")
    points = spans.groupBy(*span, "chart_point_seq").agg(
        F.count(F.lit(1)).alias("rows"), F.max("out").alias("out"), *newest
    )
    sums = points.groupBy(*span).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("out"), F.lit(1))).alias("out_of_control"), *newest,
    )
    daily = sums.withColumn("_morning", F.explode(F.sequence("_from", "_to")))
    seen = daily.groupBy("_morning", *PANEL_KEY).agg(
        *[F.sum(c).alias(c) for c in ("rows", "points", "out_of_control")], newest[0]
    )
    as_of = F.timestamp_add("DAY", F.col("_morning").cast("int"), ntz_literal(first))
    return seen.select(
        as_of.alias("as_of"), *PANEL_KEY, "rows", "points", "out_of_control",
        F.col("_lines.up_control_lmt").alias("upper_line"),
        F.col("_lines.centerline").alias("center_line"),
    )
