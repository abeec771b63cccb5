"""Route folding on a hand-worked wafer run and on odd visit rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spclens.operators.routes import fold_runs, number_visits, route_table
from spclens.functions.stages import classify_chamber
from spclens.plans import jobs
from tests.support import assert_same_rows, data_dir, spark_rows

VISIT_SCHEMA = (
    "runkey bigint, entity string, lot string, opn string, rcp string, intro_date string, "
    "wafer string, waf3 string, slot int, chamber string, state string, "
    "start_time timestamp_ntz, end_time timestamp_ntz"
)
T0 = datetime(2026, 12, 5, 8, 0, 0)


def visits(spark, rows):
    df = spark.createDataFrame(rows, VISIT_SCHEMA)
    return df.withColumn("stage", classify_chamber(F.col("chamber")))


def run(chambers, states=None, intro="2026-12-05 07:00:00", slot=1, opn="6120", rcp="C-1",
        runkey=1):
    states = states or ["Completed"] * len(chambers)
    return [
        (runkey, "TCA401", "MNT1", opn, rcp, intro, "MNT1-101", "101", slot, ch, st,
         T0 + timedelta(minutes=i), T0 + timedelta(minutes=i, seconds=30))
        for i, (ch, st) in enumerate(zip(chambers, states))
    ]


def test_hand_worked_run(spark):
    chambers = ["WEE1", "ADH1", "CPL1", "COT1", "PHP1", "CPL1", "COT2", "RGCH1", "SCPL1",
                "CPHG1", "CLHP1", "CGCH1", "CPL9"]
    states = ["Aborted"] + ["Completed"] * 12
    # Made-up visits, shuffled so the result cannot depend on input order.
    rows = run(chambers, states)
    rows = rows[5:] + rows[:5]
    got = route_table(visits(spark, rows)).collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert r["state"] == "Aborted"
    assert (r["adh"], r["cot"]) == ("ADH1", "COT2")
    assert (r["bake1"], r["bake2"], r["bake3"]) == ("PHP1", "RGCH1", "CPHG1")
    assert (r["chill1"], r["chill2"], r["chill3"], r["chill4"]) == ("CPL1", "CPL1", "SCPL1", "CLHP1")
    assert all(r[c] is None for c in ("itc", "bct", "pct", "dev"))


def test_odd_runs(spark):
    rows = (
        run(["WEE1"], runkey=1, intro="2026-12-01 00:00:00")
        + run(["COT1"], runkey=2, intro="2026-12-02 00:00:00")
        + run(["COT1"], runkey=3, intro="2026-12-03 00:00:00")
        + run(["COT3"], runkey=4, intro="2026-12-02 00:00:00", rcp="C-1")
        + run(["COT4"], runkey=5, slot=None, intro="2026-12-04 00:00:00")
        + run(["DEV1"], runkey=6, opn=None, intro="2026-12-05 00:00:00")
        + run(["CPL1", "CPL1"], runkey=7, intro="2026-12-06 00:00:00")
    )
    rows.append(rows[-1])  # an exactly repeated visit row fills another slot
    got = {r.intro_date: r.asDict() for r in route_table(visits(spark, rows)).collect()}
    assert set(got) == {"2026-12-01 00:00:00", "2026-12-02 00:00:00", "2026-12-03 00:00:00",
                        "2026-12-05 00:00:00", "2026-12-06 00:00:00"}
    assert all(v is None for k, v in got["2026-12-01 00:00:00"].items()
               if k in ("adh", "cot", "bake1", "chill1"))
    # Two runkeys with equal run keys merge; the later visit is the last cot.
    assert got["2026-12-02 00:00:00"]["cot"] == "COT3"
    assert got["2026-12-05 00:00:00"]["opn"] is None
    assert [got["2026-12-06 00:00:00"][f"chill{i}"] for i in range(1, 5)] == [
        "CPL1", "CPL1", "CPL1", None]


def test_slots_have_no_holes_and_visit_positions_are_dense(spark):
    chambers = ["CPL1", "PHP1", "CPL2", "RGCH1", "CPL3", "CPL4", "CPL5", "PHP2", "PHP3", "PHP4"]
    rows = run(chambers, runkey=1) + run(chambers[:3], runkey=2, intro="2026-12-06 07:00:00")
    folded = fold_runs(visits(spark, rows)).collect()
    for r in folded:
        slots = [r[f"bake{i}"] for i in range(1, 4)] + [r[f"chill{i}"] for i in range(1, 5)]
        bake, chill = slots[:3], slots[3:]
        for seq in (bake, chill):
            first_null = next((i for i, v in enumerate(seq) if v is None), len(seq))
            assert all(v is None for v in seq[first_null:])
    positions = number_visits(visits(spark, rows)).groupBy("intro_date").agg(
        F.sort_array(F.collect_list("visit_pos")).alias("p")).collect()
    for r in positions:
        assert r.p == list(range(1, len(r.p) + 1))


def test_skew_safe_visit_numbering_gives_the_same_positions(spark):
    visits = jobs.visits_in_scope(spark, data_dir("odd"))
    assert_same_rows(spark_rows(number_visits(visits, skew_safe=True)),
                     spark_rows(number_visits(visits)), "skew-safe visit numbering")
