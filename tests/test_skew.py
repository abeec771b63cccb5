"""Hot keys: one wafer or group holding most rows still gives exact results, spread over tasks."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spclens.operators.positions import _ranged
from spclens.operators.stats import excursion_route_links

ROUTE_SCHEMA = (
    "lot string, waf3 string, entity string, slot int, opn string, rcp string, "
    "intro_date string, cot string, adh string, bake1 string, chill1 string"
)
READING_SCHEMA = (
    "spcs_id bigint, chart_point_seq bigint, measurement_id bigint, lot string, "
    "raw_wafer3 string, entity string, entity_data_collect_date timestamp_ntz, zone int, "
    "valid string"
)
T0 = datetime(2026, 12, 1)


def made_up_data(rnd):
    # Made-up runs and readings: wafer (HOT, 101) holds most of both; times repeat.
    runs, readings = [], []
    for i in range(600):
        hot = i % 10 != 0
        lot, waf3 = ("HOT", "101") if hot else (f"L{i % 7}", str(100 + i % 3))
        when = T0 + timedelta(hours=rnd.randint(0, 200))
        runs.append((lot, waf3, rnd.choice(["TA", "TB"]), rnd.randint(1, 3),
                     rnd.choice([None, "6120"]), rnd.choice(["C-1", "C-2"]),
                     when.strftime("%Y-%m-%d %H:%M:%S"), f"COT{i}", None, None, None))
    runs = list({(r[0], r[1], r[2], r[3], r[4], r[5], r[6]): r for r in runs}.values())
    for j in range(400):
        hot = j % 8 != 0
        lot, waf3 = ("HOT", "101") if hot else (f"L{j % 7}", rnd.choice([None, "100", "101"]))
        when = T0 + timedelta(hours=rnd.randint(-10, 210))
        readings.append((j, j, j, rnd.choice([lot, lot, None]), waf3, "TX", when,
                         rnd.choice([4, -4]), "Y"))
    return runs, readings


def brute_force(runs, readings):
    out = []
    for r in readings:
        lot, waf3, when = r[3], r[4], r[6]
        candidates = [
            x for x in runs
            if lot is not None and waf3 is not None and x[0] == lot and x[1] == waf3
            and datetime.strptime(x[6], "%Y-%m-%d %H:%M:%S") <= when
        ]
        best = max(candidates, key=lambda x: (x[6], x[2], x[4] is not None, x[4] or "",
                                              x[3], x[5]), default=None)
        out.append((r[0], None if best is None else best[7]))  # cot
    return sorted(out, key=lambda t: t[0])


def test_as_of_link_on_a_hot_wafer(spark):
    rnd = random.Random(3)
    runs, readings = made_up_data(rnd)
    routes = spark.createDataFrame(runs, ROUTE_SCHEMA)
    meas = spark.createDataFrame(readings, READING_SCHEMA)
    got = excursion_route_links(meas, routes).select("spcs_id", "cot").collect()
    assert sorted((r.spcs_id, r.cot) for r in got) == brute_force(runs, readings)


def test_a_hot_group_spans_several_ranges(spark):
    rows = [("hot" if i % 3 else f"g{i}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranged = _ranged(df, [F.col("v").asc()], ["g"], num_partitions=8)
    spans = ranged.where("g = 'hot'").select("_pos_pid").distinct().count()
    assert spans >= 4
