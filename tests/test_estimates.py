"""Sketch-based queries stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from spclens.plans import jobs
from spclens.operators.panels import panel_rows
from spclens.sources.read import read_source

from tests.support import data_dir


def test_distinct_wafers_within_five_percent(spark):
    source = data_dir("sf0.01")
    got = {r.chamber: (r.wafers, r.visits) for r in
           jobs.distinct_wafers_by_chamber(spark, source).collect()}
    visits = read_source(spark, source, "chamber_visit").where("chamber IS NOT NULL AND wafer IS NOT NULL")
    exact = {r.chamber: (r.w, r.v) for r in visits.groupBy("chamber").agg(
        F.countDistinct("wafer").alias("w"), F.count(F.lit(1)).alias("v")).collect()}
    assert set(got) == set(exact)
    for chamber, (w, v) in exact.items():
        assert got[chamber][1] == v
        assert abs(got[chamber][0] - w) <= 0.05 * w


def test_quantiles_are_panel_values_near_the_exact_rank(spark):
    source = data_dir("sf0.01")
    got = jobs.raw_value_quantiles_by_panel(spark, source).collect()
    rows = panel_rows(jobs.measurement_table(spark, source)).where("raw_value IS NOT NULL")
    values = {}
    for r in rows.select("chart_test_name", "spc_chart_subset", "raw_value").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.chart_test_name, r.spc_chart_subset)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
