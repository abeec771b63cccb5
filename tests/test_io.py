"""Sources and sinks: declared schemas, NaN handling, Parquet and CSV round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spclens.cli import job_names, main
from spclens.plans import jobs
from spclens.sources.read import SchemaMismatchError, read_parquet_source, read_source
from spclens.sources.write import CSV_TIMESTAMP_FORMAT, export_table, publish_tables

from tests.support import assert_same_rows, data_dir, spark_rows


def read_plain(spark, path, schema, fmt="parquet"):
    """The folder as any reader sees it."""
    options = {"header": "true", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT}
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def test_nan_becomes_null(spark):
    points = read_source(spark, data_dir("odd"), "spc_chart_point")
    assert points.where(F.isnan("value")).count() == 0
    raw = read_source(spark, data_dir("odd"), "spc_chart_point", nan_to_null=False)
    assert raw.where(F.isnan("value")).count() == points.where(F.col("value").isNull()).count() - (
        raw.where(F.col("value").isNull()).count())


def test_schema_mismatch_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="spclens-io-")
    bad = os.path.join(folder, "recipe")
    spark.createDataFrame([(1, 2)], "recipe_id int, recipe int").write.parquet(bad)
    with pytest.raises(SchemaMismatchError):
        read_parquet_source(spark, bad, "recipe")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip_replaces_earlier_output(spark, fmt):
    table = jobs.measurement_table(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="spclens-io-"), "measurement_table")
    export_table(table.limit(3), path, fmt)
    export_table(table, path, fmt)
    back = read_plain(spark, path, table.schema, fmt)
    assert_same_rows(spark_rows(back), spark_rows(table), f"round trip {fmt}")


def test_publish_moves_every_table_together(spark):
    root = tempfile.mkdtemp(prefix="spclens-pub-")
    small = spark.createDataFrame([(1, "a")], "k int, v string")
    publish_tables({"t1": small, "t2": small.union(small)}, root)
    publish_tables({"t1": small.union(small).union(small), "t2": small}, root)
    assert read_plain(spark, f"{root}/t1", small.schema).count() == 3
    assert read_plain(spark, f"{root}/t2", small.schema).count() == 1


def test_command_line_publishes_a_job(spark):
    assert "measurement_table" in job_names() and "route_table" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="spclens-cli-"), "route_table")
    main(["route_table", "--source", data_dir("sf0.001"), "--out", out, "--format", "csv",
          "--as-of", "2027-01-01T06:00"])
    expected = jobs.route_table(spark, data_dir("sf0.001"))
    back = read_plain(spark, out, expected.schema, "csv")
    assert_same_rows(spark_rows(back), spark_rows(expected), "published route table")


def test_command_line_refresh_publishes_every_table(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="spclens-cli-"), "dashboard")
    main(["spc_dashboard_refresh", "--source", data_dir("sf0.001"), "--out", out,
          "--as-of", "2027-01-01T06:00"])
    expected = jobs.measurement_table(spark, data_dir("sf0.001"))
    back = read_plain(spark, f"{out}/measurement_table", expected.schema)
    assert_same_rows(spark_rows(back), spark_rows(expected), "published measurement table")
    routes = jobs.route_table(spark, data_dir("sf0.001"))
    assert read_plain(spark, f"{out}/route_table", routes.schema).count() == routes.count()


def test_a_changed_source_fails_the_next_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="spclens-io-"), "recipe")
    export_table(spark.createDataFrame([(1, "C-A")], "recipe_id long, recipe string"), path)
    assert read_parquet_source(spark, path, "recipe").count() == 1
    export_table(spark.createDataFrame([(1, "C-A")], "recipe_id long, name string"), path)
    with pytest.raises(SchemaMismatchError):
        read_parquet_source(spark, path, "recipe")


def test_a_failed_build_keeps_the_earlier_output(spark):
    root = tempfile.mkdtemp(prefix="spclens-pub-")
    good = spark.createDataFrame([(1,)], "k int")
    publish_tables({"t1": good}, root)
    bad = good.select(F.raise_error(F.lit("made to fail")).cast("int").alias("k"))
    with pytest.raises(Exception, match="made to fail"):
        publish_tables({"t1": good.union(good), "t2": bad}, root)
    assert spark.read.parquet(f"{root}/t1").count() == 1
