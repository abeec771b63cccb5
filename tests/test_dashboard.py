"""Dashboard pages and replays against separate runs of their parts."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from spclens import cli
from spclens.config import (
    SITE_MEASUREMENT_SCOPE,
    SITE_ROUTE_SCOPE,
    DashboardSettings,
    PageRequest,
    RouteFilter,
)
from spclens.operators import measurements as m
from spclens.operators import panels as p
from spclens.operators.charts import chart_routes
from spclens.operators.replay import dashboard_replay
from spclens.plans import jobs
from spclens.sources.read import read_sources
from spclens.sources.schemas import MEASUREMENT_SOURCES

from tests.support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_separate_mornings(spark, scale):
    tables = read_sources(spark, data_dir(scale), MEASUREMENT_SOURCES)
    replay = dashboard_replay(tables, SITE_MEASUREMENT_SCOPE, dt.datetime(2026, 11, 1, 6), 62)
    replay = replay.checkpoint()
    for as_of in (dt.datetime(2026, 11, 1, 6), dt.datetime(2026, 12, 3, 6), dt.datetime(2027, 1, 1, 6)):
        loaded = tables["spc_session"].where(F.col("load_time") <= F.lit(str(as_of)))
        rows = p.panel_rows(m.measurement_table(
            {**tables, "spc_session": loaded}, dataclasses.replace(SITE_MEASUREMENT_SCOPE, as_of=as_of)
        ))
        seq = F.col("chart_point_seq")
        expected = rows.groupBy(*p.PANEL_KEY).agg(
            F.count("*").alias("rows"), F.countDistinct(seq).alias("points"),
            F.countDistinct(F.when(F.abs("zone") == 4, seq)).alias("out"),
        ).join(p.panel_summary(rows), list(p.PANEL_KEY)).select(
            *p.PANEL_KEY, "rows", "points", "out", "up_control_lmt", "centerline"
        )
        day = replay.where(F.col("as_of") == F.lit(str(as_of))).drop("as_of")
        assert_same_rows(spark_rows(day), spark_rows(expected), str(as_of))


def test_page_lists_panels_and_routes(spark, scratch_dir):
    folder, root = data_dir("sf0.001"), f"{scratch_dir}/page"
    as_of = dt.datetime(2026, 12, 20, 6)
    settings = DashboardSettings(only_valid=False, scale="upper_limit")
    request = PageRequest(as_of, settings, (RouteFilter("slot", ">=", 5),))
    page = jobs.dashboard_on_request(spark, folder, root, request=request).collect()

    scope = dataclasses.replace(SITE_MEASUREMENT_SCOPE, as_of=as_of)
    points = jobs.chart_points(spark, folder, scope, settings)
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/chart_points")), spark_rows(points))
    panels = points.groupBy("chart_order", "spc_chart_subset", "title", "y_max").count().collect()
    shown = [r for r in page if r["element"] == "panel"]
    assert_same_rows(
        [(r["chart_order"], r["spc_chart_subset"], r["title"], r["y_max"], r["rows"]) for r in shown],
        [tuple(r) for r in panels],
    )
    route_scope = dataclasses.replace(SITE_ROUTE_SCOPE, as_of=as_of)
    routes = chart_routes(
        jobs.route_table(spark, folder, route_scope).where("slot >= 5"),
        jobs.measurement_table(spark, folder, scope), jobs.read_source(spark, folder, "chart_config"),
    )
    written = spark.read.parquet(f"{root}/chart_routes")
    assert_same_rows(spark_rows(written), spark_rows(routes))
    counts = {r["chart_test_name"]: r["count"] for r in routes.groupBy("chart_test_name").count().collect()}
    lists = {r["chart_test_name"]: r["rows"] for r in page if r["element"] == "routes"}
    assert {k: v for k, v in lists.items() if v} == counts
    for chart in {r["chart_test_name"] for r in page}:
        own = sorted((r["position"], r["element"]) for r in page if r["chart_test_name"] == chart)
        assert [n for n, _ in own] == list(range(1, len(own) + 1))
        assert "routes" not in [e for _, e in own[:-1]]


def test_choices_from_the_shell(spark, scratch_dir):
    def run(job, *options):
        target = f"{scratch_dir}/{job}-{len(options)}-{abs(hash(options))}"
        cli.main([job, "--source", data_dir("sf0.001"), "--out", target, *options])
        return spark.read.parquet(target)

    november = run("chart_points", "--as-of", "2026-12-01T06:00")
    january = run("chart_points", "--as-of", "2027-01-01T06:00")
    assert november.agg(F.min("plot_time")).first() < january.agg(F.min("plot_time")).first()
    everything = run("chart_points", "--as-of", "2027-01-01T06:00", "--all-rows", "--scale", "upper_limit")
    assert everything.count() > january.count()
    assert everything.where("y_max = 2 * upper_line").count() > 0
    routes = run("route_table_filter", "--as-of", "2027-01-01T06:00", "--where", "entity=TCA401",
                 "--where", "slot>=5", "--where", "bake3 is_null")
    assert routes.count() > 0
    assert routes.where("entity <> 'TCA401' OR slot < 5 OR bake3 IS NOT NULL").isEmpty()
    with pytest.raises(SystemExit):
        run("chart_points", "--where", "slot>=5")
