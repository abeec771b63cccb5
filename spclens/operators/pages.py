"""A whole dashboard page for the date, toggles and route filter that its viewer chose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spclens.config import MeasurementScope, PageRequest, RouteScope
from spclens.operators.charts import chart_routes, filter_routes, measured_chart_routes
from spclens.operators.measurements import measurement_table
from spclens.operators.panels import PANEL_KEY, chart_order, chart_points, panel_layout, panel_rows
from spclens.operators.routes import route_table, visits_in_scope
from spclens.session import materialize
from spclens.sources.write import publish_tables


def page_elements(
    measurements: DataFrame, routes: DataFrame, config: DataFrame, request: PageRequest
) -> DataFrame:
    """One row per panel and per chart's route list, in the order in which the page has them.

    `routes` are the rows that the viewer's conditions leave. A chart's panels are numbered
    in the order in which their subsets first appear; its route list comes last, also if it
    is empty.
    """
    counts = panel_rows(measurements, request.settings.only_valid).groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("rows")
    )
    panels = panel_layout(measurements, request.settings).join(counts, list(PANEL_KEY)).select(
        "chart_test_name", "chart_order", "subset_order", F.lit("panel").alias("element"),
        "spc_chart_subset", "rows", "title", "upper_line", "center_line", "y_max",
    )
    lists = measured_chart_routes(routes, measurements, config).join(
        chart_order(measurements), "chart_test_name"
    ).select(
        "chart_test_name", "chart_order", F.lit("routes").alias("element"),
        F.col("route_rows").alias("rows"),
    )
    # One row per panel or chart, so numbering them by chart is small work.
    place = Window.partitionBy("chart_test_name").orderBy(F.col("subset_order").asc_nulls_last())
    elements = panels.unionByName(lists, allowMissingColumns=True)
    return elements.withColumn("position", F.row_number().over(place).cast("int")).select(
        "chart_test_name", "chart_order", "position", "element", "spc_chart_subset", "rows",
        "title", "upper_line", "center_line", "y_max",
    )


def dashboard_page(
    tables: Mapping[str, DataFrame],
    output_root: str,
    scope: MeasurementScope,
    route_scope: RouteScope,
    request: PageRequest,
) -> DataFrame:
    """Publish the points of all panels and the filtered routes of all charts; list the page.

    Both windows end at the request's date, or now.
    """
    as_of = request.as_of or datetime.now()
    measurements = materialize(measurement_table(tables, replace(scope, as_of=as_of)))
    visits = visits_in_scope(tables["chamber_visit"], tables["lot_run"], tables["recipe"],
                             replace(route_scope, as_of=as_of))
    routes = materialize(filter_routes(route_table(visits), request.conditions))
    config = tables["chart_config"]
    publish_tables(
        {
            "chart_points": chart_points(measurements, request.settings),
            "chart_routes": chart_routes(routes, measurements, config),
        },
        output_root,
    )
    return page_elements(measurements, routes, config, request)
