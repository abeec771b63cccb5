"""Chamber effects against a direct solution over made-up readings."""

import datetime as dt
import random

import numpy as np
import pytest

from spclens.config import ROUTE_COLUMNS, ROUTE_SCHEMA, STAGE_COLUMNS
from spclens.operators.effects import chamber_effects


def test_effects_equal_a_direct_solution(spark):
    rng = random.Random(8)
    t0 = dt.datetime(2026, 11, 1)
    routes, runs = [], {}
    for i in range(80):
        chambers = {"cot": rng.choice(["COT1", "COT2"]), "adh": rng.choice(["ADH1", "ADH2", None]),
                    "bake1": rng.choice(["HP1", "HP2"]), "bake2": rng.choice(["HP1", "HP2", None])}
        # One chamber always follows another, so both share every reading.
        chambers["dev"] = {"COT1": "DEV1", "COT2": None}[chambers["cot"]]
        wafer, day = str(i % 20), i // 20
        row = {"lot": "L", "waf3": wafer, "entity": rng.choice(["T1", "T2"]), "slot": 1, "rcp": "R",
               "intro_date": str(t0 + dt.timedelta(days=day)), **chambers}
        routes.append(tuple(row.get(c) for c in ROUTE_COLUMNS))
        runs[wafer, day] = row
    readings, used = [], []
    for _ in range(600):
        wafer, day = str(rng.randrange(22)), rng.randrange(-1, 4)
        value = rng.choice([rng.gauss(5, 2), rng.gauss(5, 2), None, float("inf")])
        panel, valid = rng.choice(["A", "B", None]), rng.choice("YYN")
        at = t0 + dt.timedelta(days=day, hours=5)
        readings += [(panel, "s", valid, "L", wafer, at, value)] * rng.choice([1, 1, 2])
    for panel, _, valid, _, wafer, at, value in readings:
        row = runs.get((wafer, (at - t0).days))
        if panel and valid == "Y" and value not in (None, float("inf")) and row:
            used.append((panel, value, {(row["entity"], row[c]) for c in STAGE_COLUMNS if row.get(c)}))
    means = {p: np.mean([v for q, v, _ in used if q == p]) for p in "AB"}
    excess = np.array([v - means[p] for p, v, _ in used])
    units = sorted(set().union(*[u for _, _, u in used]))
    x = np.array([[unit in u for unit in units] for _, _, u in used], float)
    effect = np.linalg.solve(x.T @ x + np.eye(len(units)), x.T @ excess)

    measurements = spark.createDataFrame(
        readings, "chart_test_name string, spc_chart_subset string, valid string, lot string,"
        " raw_wafer3 string, entity_data_collect_date timestamp_ntz, raw_value double")
    found = chamber_effects(measurements, spark.createDataFrame(routes, ROUTE_SCHEMA)).collect()
    found = {(r["entity"], r["chamber"]): r for r in found}
    assert sorted(found) == units
    for i, unit in enumerate(units):
        row = found[unit]
        assert row["readings"] == x[:, i].sum()
        assert row["mean_excess"] == pytest.approx(excess @ x[:, i] / x[:, i].sum(), abs=1e-6)
        assert row["effect"] == pytest.approx(effect[i], abs=1e-6)
    for tool in ("T1", "T2"):
        assert found[tool, "COT1"]["effect"] == found[tool, "DEV1"]["effect"]
