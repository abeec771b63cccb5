"""Incremental tables equal the batch tables however arrivals are split, and survive restarts."""

import tempfile
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spclens.config import SITE_MEASUREMENT_SCOPE, SITE_ROUTE_SCOPE
from spclens.operators import measurements as m
from spclens.plans import incremental as inc
from spclens.plans import jobs
from spclens.sources.read import read_sources
from spclens.sources.schemas import HISTORY_SOURCES, MEASUREMENT_SOURCES

from tests.support import assert_same_rows, data_dir, spark_rows

CUTS = [datetime(2026, 10, 20), datetime(2026, 12, 10), datetime(2026, 12, 28)]


def test_measurement_runs_equal_batch(spark):
    source = data_dir("odd")
    tables = read_sources(spark, source, MEASUREMENT_SOURCES)
    state = tempfile.mkdtemp(prefix="spclens-inc-")
    for cut in CUTS:
        inc.merge_measurement_run(spark, tables, state, replace(SITE_MEASUREMENT_SCOPE, as_of=cut),
                                  loaded_until=cut)
    inc.merge_measurement_run(spark, tables, state, SITE_MEASUREMENT_SCOPE)
    # A repeated run with nothing new changes nothing.
    inc.merge_measurement_run(spark, tables, state, SITE_MEASUREMENT_SCOPE)
    got = spark_rows(inc.read_measurement_target(spark, state))
    assert_same_rows(got, spark_rows(jobs.measurement_table(spark, source)), "measurement")


def test_route_runs_equal_batch(spark):
    source = data_dir("odd")
    tables = read_sources(spark, source, HISTORY_SOURCES)
    state = tempfile.mkdtemp(prefix="spclens-inc-")
    for cut in CUTS[1:]:
        inc.merge_route_run(spark, tables, state, replace(SITE_ROUTE_SCOPE, as_of=cut),
                            loaded_until=cut)
    inc.merge_route_run(spark, tables, state, SITE_ROUTE_SCOPE)
    inc.merge_route_run(spark, tables, state, SITE_ROUTE_SCOPE)
    got = spark_rows(inc.read_route_target(spark, state))
    assert_same_rows(got, spark_rows(jobs.route_table(spark, source)), "routes")


def test_dashboard_refresh_counts(spark):
    source = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in jobs.spc_dashboard_refresh(spark, source).collect()}
    assert counts == {name: getattr(jobs, name)(spark, source).count() for name in counts}


def test_uncommitted_run_leaves_no_trace(spark):
    source = data_dir("sf0.001")
    tables = read_sources(spark, source, HISTORY_SOURCES)
    state = tempfile.mkdtemp(prefix="spclens-inc-")
    inc.merge_route_run(spark, tables, state, replace(SITE_ROUTE_SCOPE, as_of=CUTS[1]),
                        loaded_until=CUTS[1])
    # A run that stopped after writing its data but before committing: its folder is
    # present but no commit names it.
    stray = f"{state}/parts/stopped-run"
    jobs.route_table(spark, source).limit(5).write.parquet(f"{stray}/_day=2026-12-05")
    inc.merge_route_run(spark, tables, state, SITE_ROUTE_SCOPE)
    got = spark_rows(inc.read_route_target(spark, state))
    assert_same_rows(got, spark_rows(jobs.route_table(spark, source)), "after a stopped run")


def test_window_start_within_a_second(spark):
    source = data_dir("sf0.001")
    tables = read_sources(spark, source, MEASUREMENT_SOURCES)
    # Every collection lies half a second after a full one; the window starts between them.
    half = F.expr("date_trunc('second', data_collection_time) + interval 500 milliseconds")
    for name in ("spc_entity", "spc_session", "spc_lot"):
        moved = half.cast("timestamp_ntz")
        tables[name] = tables[name].withColumn("data_collection_time", moved)
    rows = m.session_scope(tables["spc_entity"], tables["spc_lot"], tables["spc_session"],
                           SITE_MEASUREMENT_SCOPE)
    time = rows.agg(F.min("data_collection_time")).first()[0]
    scope = replace(SITE_MEASUREMENT_SCOPE, as_of=time + timedelta(days=30, milliseconds=-200))
    state = tempfile.mkdtemp(prefix="spclens-inc-")
    inc.merge_measurement_run(spark, tables, state, scope)
    got = spark_rows(inc.read_measurement_target(spark, state))
    assert_same_rows(got, spark_rows(m.measurement_table(tables, scope)), "fraction")


def test_failed_read_back_keeps_the_last_commit(spark, monkeypatch):
    tables = read_sources(spark, data_dir("sf0.001"), MEASUREMENT_SOURCES)
    state = tempfile.mkdtemp(prefix="spclens-inc-")
    first = inc.merge_measurement_run(spark, tables, state, SITE_MEASUREMENT_SCOPE,
                                      loaded_until=CUTS[1])

    def fail(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(inc, "_written_days", fail)
    with pytest.raises(OSError, match="made to fail"):
        inc.merge_measurement_run(spark, tables, state, SITE_MEASUREMENT_SCOPE)
    assert inc.CommitLog(spark, state).latest() == first
