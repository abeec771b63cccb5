"""Proposed control limits against a plain loop over made-up points."""

import random
import statistics

import pytest

from spclens.operators.limits import proposed_control_limits


@pytest.fixture(scope="module")
def values():
    """Made-up charts: one large with outliers in layers, equal values, one point, odd values."""
    rng = random.Random(3)
    large = [rng.gauss(10, 1) for _ in range(3000)] + [10 + 5 * 1.7**i for i in range(12)]
    return {
        1: large,
        2: [0.1] * 50,
        3: [7.5],
        4: [1.0, 2.0, 3.0, float("nan"), float("inf"), None],
        5: [-1e9, *[rng.random() for _ in range(40)], 1e9],
        6: [None, float("nan")],
    }


def clipped(values):
    left = values
    while len(left) > 1:
        mean, spread = statistics.fmean(left), statistics.stdev(left)
        inside = [v for v in left if abs(v - mean) <= 3 * spread or len(set(left)) == 1]
        if len(inside) == len(left):
            return mean, mean - 3 * spread, mean + 3 * spread, len(left)
        left = inside
    return left[0], None, None, 1


def test_clipping_until_settled(spark, values):
    points = [(chart, 1, v, "Y", None) for chart, own in values.items() for v in own]
    points += [(1, 1, 1e6, "N", None), (7, 1, 1.0, "Y", "N")]
    points = spark.createDataFrame(
        points, "chart_id long, limit_id long, value double, valid_flag string, standard_flag string"
    )
    limits = spark.createDataFrame(
        [(1, 1, 10.0, 8.0, 12.0)],
        "chart_id long, limit_id long, centerline double, lo_control_lmt double, up_control_lmt double",
    )
    found = {r["chart_id"]: r for r in proposed_control_limits(points, limits).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for chart, row in found.items():
        finite = [v for v in values[chart] if v is not None and abs(v) < float("inf")]
        center, lower, upper, used = clipped(finite)
        assert row["points"] == len(finite) and row["points_used"] == used
        assert row["centerline"] == pytest.approx(center)
        assert row["lo_control_lmt"] == (lower if lower is None else pytest.approx(lower))
        assert row["up_control_lmt"] == (upper if upper is None else pytest.approx(upper))
        out = sum(not 8 <= v <= 12 for v in finite) if chart == 1 else 0
        assert row["out_now"] == out
    assert found[1]["points_used"] < 3005
    equal = found[2]
    assert equal["lo_control_lmt"] == equal["centerline"] == equal["up_control_lmt"] == 0.1
