"""Departures from the usual stage order on made-up wafer runs."""

import datetime as dt

from spclens.operators.deviations import route_deviations

CHAMBERS = {"a": "ADH1", "c": "COT1", "b": "PHP1", "d": "DEV1", "-": "WEE1"}


def found(spark, paths, recipes):
    """Deviations of wafer runs given as letters: {(run key, wafer): letters}."""
    t0 = dt.datetime(2026, 12, 1)
    visits = [
        (key, wafer, CHAMBERS[c], "Completed", t0 + dt.timedelta(minutes=i), None)
        for (key, wafer), letters in paths.items() for i, c in enumerate(letters)
    ]
    columns = "runkey long, wafer string, chamber string, state string, start_time timestamp_ntz, end_time timestamp_ntz"
    # Every visit is delivered twice, the later ones first.
    visits = spark.createDataFrame(visits[::-1] + visits, columns)
    runs = [(key, f"L{key}", "T1", recipe) for key, recipe in recipes.items()]
    runs = spark.createDataFrame(runs, "runkey long, lot string, entity string, lot_recipe_id long")
    names = spark.createDataFrame([(1, "R"), (2, "R-V"), (3, None), (4, "S")], "recipe_id long, recipe string")
    return {(r.runkey, r.wafer): r for r in route_deviations(visits, runs, names).collect()}


def test_departures_from_the_usual_path(spark):
    paths = {(1, "w1"): "acbd", (1, "w2"): "a-cbd", (2, "w1"): "acbd", (2, "w2"): "cabd",
             (2, "w3"): "acbbd", (2, "w4"): "-", (3, "w1"): "d", (9, "w1"): "d"}
    got = found(spark, paths, {1: 1, 2: 2, 3: 3})
    assert {k: r.edits for k, r in got.items()} == {(2, "w2"): 2, (2, "w3"): 1, (2, "w4"): 4}
    assert got[2, "w4"].path == [] and got[2, "w3"].path == ["adh", "cot", "bake", "bake", "dev"]
    assert {(r.rcp, r.lot, r.usual_runs, r.all_runs) for r in got.values()} == {("R", "L2", 3, 6)}
    assert all(r.usual_path == ["adh", "cot", "bake", "dev"] for r in got.values())


def test_equally_common_paths(spark):
    got = found(spark, {(1, "w1"): "ac", (1, "w2"): "a", (1, "w3"): "d"}, {1: 4})
    assert set(got) == {(1, "w1"), (1, "w3")}
    assert all(r.usual_path == ["adh"] for r in got.values())
