"""Time spreading and panel picks on a hand-worked panel, and input-order invariance."""

import pytest
from pyspark.sql import functions as F

from spclens.config import SITE_MEASUREMENT_SCOPE
from spclens.operators.measurements import measurement_table, spread_plot_time
from spclens.operators.panels import panel_guides, panel_rows, panel_summary
from spclens.operators.routes import route_table
from spclens.functions.text import truncate_to_second
from spclens.plans import jobs
from spclens.sources.read import read_sources
from spclens.sources.schemas import MEASUREMENT_SOURCES

from tests.support import assert_same_rows, data_dir, spark_rows

# entity, collected at, subset, slot, valid, upper limit, expected plot time
ROWS = [
    ("TRACK0", "12:00:00", "SMALL", 1, "Y", 50.0, "12:00:00"),
    ("TRACK1", "10:00:00.9", "SMALL", 2, "N", 40.0, "10:00:00"),
    ("TRACK1", "10:00:00.1", "SMALL", 10, "Y", 30.0, "10:01:00"),
    ("TRACK1", "10:00:00", "SMALL", None, "N", 20.0, "10:02:00"),
    ("TRACK1", "10:00:00", "LARGE", 10, "N", 10.0, "10:00:00"),
]
SCHEMA = (
    "entity string, collected string, spc_chart_subset string, foup_slot int, valid string, "
    "up_control_lmt double, want string, spcs_id bigint"
)


def panel(spark):
    # Made-up rows of one chart on one day.
    rows = [r + (i,) for i, r in enumerate(ROWS)]
    df = spark.createDataFrame(rows, SCHEMA)
    stamp = F.concat(F.lit("2026-12-05 "), F.col("collected")).cast("timestamp_ntz")
    return df.select(
        "*",
        truncate_to_second(stamp).alias("entity_data_collect_date"),
        F.lit("CHART").alias("chart_test_name"), F.lit("MSET").alias("measurement_set_name"),
        F.lit(1).cast("bigint").alias("chart_id"), F.col("spcs_id").alias("chart_point_seq"),
        F.col("spcs_id").alias("measurement_id"), F.lit("LOT").alias("lot"),
        F.lit("6120").alias("spc_operation"), F.lit("R").alias("route"),
        F.lit("x").alias("lot_data_collect_date"), F.lit("MON").alias("monitor_set_name"),
        F.lit("RES").alias("resist"), F.lit(5.0).alias("centerline"),
    )


def test_plot_time_spread(spark):
    got = spread_plot_time(panel(spark)).select(
        "want", F.date_format("plot_time", "HH:mm:ss").alias("plot")
    ).collect()
    assert all(r.plot == r.want for r in got)


@pytest.mark.parametrize("only_valid, pick, want", [
    (False, "last_row", {"SMALL": 40.0, "LARGE": 20.0}),
    (True, "last_row", {"SMALL": 60.0}),
    (False, "latest", {"SMALL": 100.0, "LARGE": 20.0}),
])
def test_panel_y_max(spark, only_valid, pick, want):
    rows = panel_rows(spread_plot_time(panel(spark)), only_valid=only_valid)
    guides = panel_guides(panel_summary(rows, pick=pick)).where("scale = 'upper_limit'")
    assert {r.spc_chart_subset: r.y_max for r in guides.collect()} == want


def test_results_do_not_depend_on_input_order(spark):
    source = data_dir("odd")
    visits = jobs.visits_in_scope(spark, source)
    shuffled = visits.repartition(13, F.rand(5)).orderBy(F.rand(9))
    assert_same_rows(spark_rows(route_table(shuffled)), spark_rows(route_table(visits)),
                     "route table after shuffling its input")


def test_skew_safe_spreading_gives_the_same_table(spark):
    tables = read_sources(spark, data_dir("odd"), MEASUREMENT_SOURCES)
    plain = measurement_table(tables, SITE_MEASUREMENT_SCOPE)
    ranged = measurement_table(tables, SITE_MEASUREMENT_SCOPE, skew_safe_spread=True)
    assert_same_rows(spark_rows(ranged), spark_rows(plain), "skew-safe spreading")
