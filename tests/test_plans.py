"""Physical plans stay in the JVM and avoid single-task or all-pairs operators."""

import contextlib
import io
import re

import pytest

from spclens.plans import jobs

from tests.support import data_dir

from spclens.cli import job_names

# Jobs that publish or merge state before returning are checked through their parts.
STATEFUL = {"spc_dashboard_refresh", "source_audit", "dashboard_on_request"}
BATCH_JOBS = [name for name in job_names() if name not in STATEFUL]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_or_cartesian_product(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} uses {banned}"


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.measurement_table(spark, data_dir("sf0.001")))
    assert "StringStartsWith(entity,T)" in text
    assert "GreaterThanOrEqual(data_collection_time,2026-12-02T06:00)" in text
    assert "In(operation, [6120,6145])" in text


def test_visits_are_shuffled_once_by_run_key(spark):
    text = plan_text(jobs.route_table(spark, data_dir("sf0.001")))
    by_run_key = re.findall(r"Arguments: hashpartitioning\([^)]*intro_date[^)]*\)", text)
    assert len(by_run_key) == 1


@pytest.mark.parametrize("name", ["measurement_table", "route_table", "tool_series",
                                  "chart_routes", "excursion_route_links", "wafer_run_history",
                                  "chart_run_rules", "late_visit_route_impact"])
def test_no_single_partition_exchange(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in text, f"{name} moves data through one partition"
