"""Column functions on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from spclens.functions.labels import fixed_decimals, marker_symbol, panel_title
from spclens.functions.stages import chamber_in_filter, classify_chamber
from spclens.functions.text import (
    extract_tag,
    format_timestamp,
    normalize_recipe,
    strip_label,
    truncate_to_second,
)
from spclens.functions.zones import control_zone, validity_flag

ZONE_CASES = [
    # lower, center, upper, value, expected zone
    *[(4.0, 10.0, 19.0, v, z) for v, z in [
        (3.9, -4), (4.0, -3), (5.9, -3), (6.0, -2), (7.9, -2), (8.0, -1), (10.0, -1),
        (10.1, 1), (13.0, 1), (13.1, 2), (16.0, 2), (16.1, 3), (19.0, 3), (19.1, 4), (None, 999),
    ]],
    (4.0, None, 19.0, 25.0, -99), (4.0, None, 19.0, None, -99),
    (None, 10.0, 19.0, 9.0, 999), (None, 10.0, 19.0, 10.0, 1), (None, 10.0, 19.0, 20.0, 4),
    (4.0, 10.0, None, 3.0, -4), (4.0, 10.0, None, 10.0, -1), (4.0, 10.0, None, 11.0, 999),
    (None, 10.0, None, 10.0, 999),
    (10.0, 10.0, 10.0, 9.0, -4), (10.0, 10.0, 10.0, 10.0, -1), (10.0, 10.0, 10.0, 11.0, 4),
    (19.0, 10.0, 4.0, 3.0, -4), (19.0, 10.0, 4.0, 10.0, 4), (19.0, 10.0, 4.0, 20.0, 4),
]


def test_control_zone_edge_cases(spark):
    df = spark.createDataFrame(ZONE_CASES, "lo double, c double, up double, v double, want int")
    got = df.select(
        control_zone(F.col("v"), F.col("c"), F.col("lo"), F.col("up")).alias("z"), "want"
    ).collect()
    assert [r.z for r in got] == [r.want for r in got]


def test_zone_never_falls_as_value_rises(spark):
    values = [i / 4 for i in range(-20, 120)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    zones = [
        r.z for r in df.orderBy("v").select(
            control_zone(F.col("v"), F.lit(40.0), F.lit(5.0), F.lit(95.0)).alias("z")
        ).collect()
    ]
    assert all(a <= b for a, b in zip(zones, zones[1:]))
    assert 0 not in zones


@pytest.mark.parametrize("raw, want", [
    ("C-1-V", "C-1"), ("C-1-v  ", "C-1"), ("C-1 -V", "C-1"), ("C-1-V-V", "C-1-V"),
    ("C-V1", "C-V1"), ("C-1\t", "C-1"), ("C-1-V ", "C-1"), (" c-2 ", "c-2"), (None, None),
])
def test_normalize_recipe(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "r string").select(normalize_recipe(F.col("r"))).first()
    assert row[0] == want


@pytest.mark.parametrize("raw, want", [
    ("A=1;RESIST=R7;B=2", "R7"), ("RESIST=a;RESIST=b", "a"), ("RESIST=;RESIST=b", "b"),
    ("PHOTORESIST=x", "x"), ("RESIST=", None), ("resist=x", None), (None, None),
    ("RESIST= spaced ;X=1", " spaced "),
])
def test_extract_tag(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "c string").select(extract_tag(F.col("c"))).first()
    assert row[0] == want


@pytest.mark.parametrize("raw, want", [
    ("PARTICLE_SIZE=BIG", "BIG"), ("PARTICLE_SIZE=A;PARTICLE_SIZE=B", "A;B"),
    ("TOTAL", "TOTAL"), ("particle_size=x", "particle_size=x"), (None, None),
])
def test_strip_label(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "c string").select(strip_label(F.col("c"))).first()
    assert row[0] == want


@pytest.mark.parametrize("name, stage, kept", [
    ("CADH1", "adh", True), ("ADH2", "adh", True), ("CPHP2", "bake", True),
    ("CLHP3", "chill", True), ("SCPL1", "chill", True), ("WEE1", None, True),
    ("HP1", None, True), ("XCOT1", None, True), ("cot2", None, False), ("ARM1", None, False),
    (None, None, False),
])
def test_classify_chamber(spark, name, stage, kept):
    row = spark.createDataFrame([(name,)], "c string").select(
        classify_chamber(F.col("c")), chamber_in_filter(F.col("c"))
    ).first()
    assert (row[0], row[1]) == (stage, kept)


@pytest.mark.parametrize("flags, want", [
    (("Y", "Y"), "Y"), (("N", "Y"), "N"), (("Y", "N"), "N"), ((None, None), "Y"),
    ((None, "N"), "N"), (("n", "Y"), "Y"), ((" N", "Y"), "Y"),
])
def test_validity_flag(spark, flags, want):
    row = spark.createDataFrame([flags], "a string, b string").select(
        validity_flag(F.col("a"), F.col("b"))
    ).first()
    assert row[0] == want


def test_time_helpers_drop_fractions_without_zones(spark):
    df = spark.createDataFrame(
        [("2026-03-08 02:30:00.999999",), ("2026-12-31 23:59:59.5",), (None,)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("t"))
    rows = df.select(truncate_to_second(F.col("t")).cast("string"),
                     format_timestamp(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        ("2026-03-08 02:30:00", "2026-03-08 02:30:00"),
        ("2026-12-31 23:59:59", "2026-12-31 23:59:59"),
        (None, None),
    ]


def test_labels_and_markers(spark):
    df = spark.createDataFrame([(12.0, "Y"), (3.455, "N"), (None, None)], "v double, valid string")
    rows = df.select(fixed_decimals(F.col("v")), marker_symbol(F.col("valid"))).collect()
    assert [tuple(r) for r in rows] == [("12.00", "circle"), ("3.46", "x"), ("", None)]
    title = spark.createDataFrame([("R1", None, "M", "C", "S")], "a string, b string, c string, "
                                  "d string, e string").select(
        panel_title(*[F.col(x) for x in "abcde"])).first()[0]
    assert title == "R1 - <br>M C<br>S"
