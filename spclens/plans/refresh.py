"""Scheduled rebuild of every dashboard table from the sources.

The measurement and route tables are built once and checkpointed (reliable
checkpoint in the cluster's checkpoint folder, which also cuts their long
lineage); the chart datasets are derived from those checkpoints. Outputs are
published only after all five are built, so a failed source read or a failed
stage leaves the previous outputs in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spclens.config import DashboardSettings, MeasurementScope, RouteScope
from spclens.operators import charts as c
from spclens.operators import measurements as m
from spclens.operators import panels as p
from spclens.operators import routes as r
from spclens.session import checkpoint_root
from spclens.sources.write import publish_tables

OUTPUTS = (
    "measurement_table", "route_table", "chart_points", "chart_points_all_upper",
    "chart_routes",
)


def dashboard_tables(
    tables: Mapping[str, DataFrame],
    measurement_scope: MeasurementScope,
    route_scope: RouteScope,
) -> dict[str, DataFrame]:
    """The five dashboard tables, sharing one checkpointed measurement and route table."""
    spark = next(iter(tables.values())).sparkSession
    checkpoint_root(spark)
    measurements = m.measurement_table(tables, measurement_scope).checkpoint(eager=True)
    visits = r.visits_in_scope(
        tables["chamber_visit"], tables["lot_run"], tables["recipe"], route_scope
    )
    routes = r.route_table(visits).checkpoint(eager=True)
    return {
        "measurement_table": measurements,
        "route_table": routes,
        "chart_points": p.chart_points(measurements, DashboardSettings()),
        "chart_points_all_upper": p.chart_points(
            measurements, DashboardSettings(only_valid=False, scale="upper_limit")
        ),
        "chart_routes": c.chart_routes(routes, measurements, tables["chart_config"]),
    }


def refresh_dashboard(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_root: str,
    measurement_scope: MeasurementScope,
    route_scope: RouteScope,
    fmt: str = "parquet",
) -> DataFrame:
    """Rebuild and publish the dashboard tables; one row per output with its row count."""
    counts = publish_tables(dashboard_tables(tables, measurement_scope, route_scope),
                            output_root, fmt)
    return spark.createDataFrame(
        [(name, counts[name]) for name in OUTPUTS], "table_name string, rows bigint"
    )
