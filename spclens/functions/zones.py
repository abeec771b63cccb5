"""Control zones and the validity flag of a chart point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel zones: no centerline, and a value that fits no band.
ZONE_NO_CENTER = -99
ZONE_UNPLACED = 999


def control_zone(value: Column, center: Column, lower: Column, upper: Column) -> Column:
    """Signed control zone of `value` against its limits.

    With d = (C - L) / 3 below and u = (U - C) / 3 above the centerline, the
    closed bands are tested in this order and the first that holds wins:
    -1 [C-d, C], 1 [C, C+u], -2 [C-2d, C], 2 [C, C+2u], -3 [L, C-2d],
    3 [C+2u, U], 4 above U, -4 below L. A null centerline gives -99; a null
    value, or a value on a side without a limit, gives 999. The two sides scale
    independently, a value on a limit is +-3, and there is no zone 0. A test
    involving null is false. The order matters: a closed formula would divide
    by zero on flat limits and misplace boundary values.
    """
    v, c, lo, up = value, center, lower, upper
    d = (c - lo) / 3
    u = (up - c) / 3
    return (
        F.when(c.isNull(), F.lit(ZONE_NO_CENTER))
        .when(v.between(c - d, c), F.lit(-1))
        .when(v.between(c, c + u), F.lit(1))
        .when(v.between(c - 2 * d, c), F.lit(-2))
        .when(v.between(c, c + 2 * u), F.lit(2))
        .when(v.between(lo, c - 2 * d), F.lit(-3))
        .when(v.between(c + 2 * u, up), F.lit(3))
        .when(v > up, F.lit(4))
        .when(v < lo, F.lit(-4))
        .otherwise(F.lit(ZONE_UNPLACED))
        .cast("int")
    )


def is_out_of_control(zone: Column) -> Column:
    """Zone 4 or -4; the sentinels -99 and 999 never qualify."""
    return zone.isin(4, -4)


def validity_flag(valid_flag: Column, standard_flag: Column) -> Column:
    """'N' when either flag is exactly 'N', else 'Y'; a null flag does not invalidate."""
    invalid = F.coalesce(valid_flag == "N", F.lit(False)) | F.coalesce(
        standard_flag == "N", F.lit(False)
    )
    return F.when(invalid, F.lit("N")).otherwise(F.lit("Y"))
