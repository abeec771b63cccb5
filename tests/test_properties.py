"""Column functions against plain-Python statements of the same rules, on generated input."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spclens.functions.text import extract_tag, normalize_recipe
from spclens.functions.zones import control_zone


def zone_by_rule(v, c, lo, up):
    """The zone rule written out test by test; a test involving None is false."""
    def between(x, a, b):
        return None not in (x, a, b) and a <= x <= b

    if c is None:
        return -99
    d = (c - lo) / 3 if lo is not None else None
    u = (up - c) / 3 if up is not None else None
    tests = [
        (-1, d is not None and between(v, c - d, c)),
        (1, u is not None and between(v, c, c + u)),
        (-2, d is not None and between(v, c - 2 * d, c)),
        (2, u is not None and between(v, c, c + 2 * u)),
        (-3, d is not None and between(v, lo, c - 2 * d)),
        (3, u is not None and between(v, c + 2 * u, up)),
        (4, None not in (v, up) and v > up),
        (-4, None not in (v, lo) and v < lo),
    ]
    for zone, holds in tests:
        if holds:
            return zone
    return 999


# Quarter steps make values land exactly on band edges often.
number = st.one_of(st.none(), st.integers(-8, 160).map(lambda i: i / 4))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(number, number, number, number), min_size=40, max_size=40))
def test_zone_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "v double, c double, lo double, up double")
    got = [r.z for r in df.select(
        control_zone(F.col("v"), F.col("c"), F.col("lo"), F.col("up")).alias("z")).collect()]
    assert got == [zone_by_rule(*row) for row in rows]


recipe_text = st.text(alphabet="C-1Vv \t Xa", max_size=12)


def normalize_by_rule(text):
    if text is None:
        return None
    return re.sub(r"-[Vv]\s*$", "", text).strip()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), recipe_text), min_size=40, max_size=40))
def test_normalize_recipe_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "r string")
    got = [r[0] for r in df.select(normalize_recipe(F.col("r"))).collect()]
    assert got == [normalize_by_rule(n) for n in names]


tag_text = st.text(alphabet="RESIT=;ab ", max_size=20)


def tag_by_rule(text):
    if text is None:
        return None
    found = re.search(r"RESIST=([^;]+)", text)
    return found.group(1) if found else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), tag_text, tag_text.map(lambda t: "RESIST=" + t)),
                min_size=40, max_size=40))
def test_extract_tag_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(extract_tag(F.col("c"))).collect()]
    assert got == [tag_by_rule(t) for t in texts]
