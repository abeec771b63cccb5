"""Particle checks against plain loops over made-up runs and checks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spclens.operators import checks as ck

T0 = dt.datetime(2026, 10, 1)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def shop():
    """Made-up checks (tool, chart, hour, value) and runs (key, lot, tool, hour).

    Times are drawn from few hours, so many are equal. Limits are -1 and 1.
    """
    rng = random.Random(5)
    checks = {(rng.choice("ABc"), rng.randint(1, 3), rng.randint(0, 240)) for _ in range(160)}
    checks = [(*c, rng.choice([0.5, 0.5, 2.0])) for c in sorted(checks)]
    runs = [(i, f"L{rng.randint(0, 30)}", rng.choice("ABCc"), rng.randint(-20, 260))
            for i in range(300)]
    return checks, runs


@pytest.fixture(scope="module")
def tables(spark, shop):
    checks, runs = shop
    at = [(i, tool, hours(h)) for i, (tool, _, h, _) in enumerate(checks)]
    # Every entity row twice, and one row without a name.
    entity = spark.createDataFrame(at + at + [(0, None, at[0][2])],
                                   "spcs_id long, entity string, data_collection_time timestamp_ntz")
    points = [(i, "s", chart, i, 1, value, f"C{chart}", "Y", None)
              for i, (_, chart, _, value) in enumerate(checks)]
    # Points that can't be judged or don't count.
    points += [(i, "s", chart, 10_000 + i, limit, 9.0, f"C{chart}", flag, None)
               for i, (_, chart, _, _) in enumerate(checks) for limit, flag in ((2, "Y"), (1, "N"))]
    points = spark.createDataFrame(
        points, "spcs_id long, measurement_set_name string, chart_id long, chart_point_seq long,"
        " limit_id long, value double, test_name string, valid_flag string, standard_flag string",
    )
    return {
        "spc_entity": entity,
        "spc_session": spark.createDataFrame(
            [(i, t) for i, _, t in at], "spcs_id long, data_collection_time timestamp_ntz"),
        "spc_measurement_set": spark.createDataFrame(
            [(i, "s") for i, _, _ in at], "spcs_id long, measurement_set_name string"),
        "spc_chart_point": points,
        "spc_chart_limit": spark.createDataFrame(
            [(c, 1, 0.0, -1.0, 1.0) for c in (1, 2, 3)], "chart_id long, limit_id long,"
            " centerline double, lo_control_lmt double, up_control_lmt double"),
        "lot_run": spark.createDataFrame(
            [(k, lot, tool, k % 4, hours(h)) for k, lot, tool, h in runs],
            "runkey long, lot string, entity string, lot_recipe_id long, run_txn_time timestamp_ntz"),
        "recipe": spark.createDataFrame(
            [(0, "R0"), (1, "R1-V"), (2, None)], "recipe_id long, recipe string"),
        "chart_config": spark.createDataFrame(
            [("C1", ["R0", "R0", "R1"]), ("C2", ["R1"]), ("C9", ["R0"])],
            "chart_test_name string, recipes array<string>"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lots_at_risk(tables, shop):
    checks, runs = shop
    expected = []
    for key, lot, tool, h in runs:
        for chart in (1, 2, 3):
            own = [(at, value) for t, c, at, value in checks if (t, c) == (tool, chart)]
            after = min((c for c in own if c[0] >= h), default=None)
            if after and after[1] > 1:
                clean = max((at for at, value in own if at < h and value < 1), default=None)
                expected.append((key, chart, lot, tool, hours(h), hours(after[0]), 1,
                                 None if clean is None else hours(clean)))
    assert expected
    assert rows(ck.lots_at_risk(tables)) == sorted(expected, key=repr)


def test_excursion_episodes(tables, shop):
    checks, runs = shop
    expected = []
    for tool, chart in sorted({c[:2] for c in checks}):
        series = sorted((at, value > 1) for t, c, at, value in checks if (t, c) == (tool, chart))
        while series:
            failed = []
            while series and series[0][1]:
                failed.append(series.pop(0)[0])
            end = series.pop(0)[0] if series else None
            if failed:
                ran = [lot for _, lot, t, h in runs
                       if t == tool and failed[0] <= h and (end is None or h < end)]
                expected.append((tool, chart, hours(failed[0]), hours(failed[-1]),
                                 None if end is None else hours(end), len(failed), len(failed),
                                 len(ran), len(set(ran))))
    assert any(e[4] is None for e in expected)
    assert rows(ck.excursion_episodes(tables)) == sorted(expected, key=repr)


def test_monitor_gaps(tables, shop):
    checks, runs = shop
    gaps = {}
    for key, lot, tool, h in runs:
        for chart in {0: ("C1", "C9"), 1: ("C1", "C2")}.get(key % 4, ()):
            at = [a for t, c, a, _ in checks if (t, f"C{c}") == (tool, chart)]
            start = max((a for a in at if a < h), default=None)
            end = min((a for a in at if a >= h), default=None)
            gaps.setdefault((tool, chart, start, end), []).append((h, lot))
    expected = [
        (tool, chart, None if start is None else hours(start), None if end is None else hours(end),
         len(own), len({lot for _, lot in own}), hours(min(own)[0]), hours(max(own)[0]))
        for (tool, chart, start, end), own in gaps.items()
    ]
    assert rows(ck.monitor_gaps(tables)) == sorted(expected, key=repr)


def test_no_checks_or_no_runs(tables):
    for name in ("spc_entity", "lot_run"):
        empty = {**tables, name: tables[name].where(F.lit(False))}
        assert ck.lots_at_risk(empty).isEmpty()
    assert ck.excursion_episodes(empty).where("runs <> 0 OR lots <> 0").isEmpty()
    assert ck.monitor_gaps(empty).isEmpty()
