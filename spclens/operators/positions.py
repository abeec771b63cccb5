"""Dense 1..n positions in a sort order, computed without a single-task window.

`row_number()` over a window with no partition (a global order), or over a
partition holding a large share of the rows (one hot chart or tool), runs in
one task. `ordered_positions` instead range-partitions the rows by
(group, order), sorts each range locally, and numbers rows from per-range
counts:

1. range shuffle on (group, order) and a local sort; each row records its
   range id and its index within the range; the result is checkpointed so
   both uses below see the same numbering, also after a lost executor;
2. per (range, group): row count and first local index (a small table:
   at most one row per range and group present in it);
3. per group: running sum of counts over earlier ranges, the group's offset
   in that range;
4. position = offset + local index - first local index of the group + start.

A hot group simply spans several ranges, so no task holds more than its
range. Rows equal in every order column get consecutive positions in some
order. `ordered_running_sum` generalises positions to the running sum of any
column, which turns an as-of join into an equi-join on ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spclens.session import checkpoint_root

_PID, _RID, _LOCAL, _N, _FIRST, _OFFSET = (
    "_pos_pid", "_pos_rid", "_pos_local", "_pos_n", "_pos_first", "_pos_offset",
)


def _ranged(df: DataFrame, order: Sequence[Column], groups: list[str],
            num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by (groups, order), with range id and local index.

    Checkpointed, so every later use sees the same numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(c).asc_nulls_first() for c in groups] + list(order)
    return (
        df.repartitionByRange(parts, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id())
        .withColumn(_LOCAL, F.col(_RID) - F.shiftleft(F.col(_PID).cast("long"), 33))
        .drop(_RID)
        .checkpoint(eager=True)
    )


def _range_offsets(ranged: DataFrame, groups: list[str], weight: Column) -> DataFrame:
    """Per (range, group): total weight, first local index, weight of earlier ranges."""
    renamed = {c: f"_pos_g{i}" for i, c in enumerate(groups)}
    stats = ranged.groupBy(_PID, *groups).agg(
        F.sum(weight).alias(_N), F.min(_LOCAL).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    stats = stats.select(
        F.col(_PID).alias("_pos_spid"),
        *[F.col(c).alias(renamed[c]) for c in groups],
        _FIRST,
        _OFFSET,
    )
    if not groups:
        # One row per range at most: a proven bound, so broadcast it.
        stats = F.broadcast(stats)
    return stats


def _attach(ranged: DataFrame, stats: DataFrame, groups: list[str]) -> DataFrame:
    cond = ranged[_PID] == stats["_pos_spid"]
    for i, c in enumerate(groups):
        cond = cond & ranged[c].eqNullSafe(stats[f"_pos_g{i}"])
    return ranged.join(stats, cond, "inner")


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "pos",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column `name`: the row's position within its `partition_by` group by `order`.

    `order` holds sort expressions (e.g. `F.col("x").desc_nulls_last()`).
    Without `partition_by` the position is global over the whole frame.
    """
    groups = list(partition_by)
    ranged = _ranged(df, order, groups, num_partitions)
    joined = _attach(ranged, _range_offsets(ranged, groups, F.lit(1)), groups)
    position = F.col(_OFFSET) + F.col(_LOCAL) - F.col(_FIRST) + F.lit(start)
    return joined.withColumn(name, position.cast("long")).select(*df.columns, name)


def ordered_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    partition_by: Sequence[str] = (),
    name: str = "running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column `name`: the sum of `value` over the row's group up to and including it.

    Same range technique as `ordered_positions`; the sum inside one range is a
    window over (range, group), whose pieces are bounded by the range size.
    """
    groups = list(partition_by)
    ranged = _ranged(df.withColumn("_pos_value", value), order, groups, num_partitions)
    stats = _range_offsets(ranged, groups, F.col("_pos_value"))
    inside = Window.partitionBy(_PID, *groups).orderBy(_LOCAL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_pos_local_sum", F.sum("_pos_value").over(inside))
    joined = _attach(local, stats, groups)
    total = F.col(_OFFSET) + F.col("_pos_local_sum")
    return joined.withColumn(name, total.cast("long")).select(*df.columns, name)


def ordered_earlier_max(
    df: DataFrame,
    order: Sequence[Column],
    values: Mapping[str, Column],
    partition_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column per entry of `values`: its largest value over the group's earlier rows.

    Null where no earlier row of the group has a value. With a time as the value this is
    the latest earlier row that meets a condition. Same range technique as
    `ordered_positions`: a range looks at its own rows and at one row per earlier range.
    """
    groups = list(partition_by)
    inputs = {f"_pos_v{i}": value for i, value in enumerate(values.values())}
    ranged = _ranged(df.withColumns(inputs), order, groups, num_partitions)
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy(_PID, *groups).agg(*[F.max(v).alias(v) for v in inputs])
    carried = per_range.select(
        F.col(_PID).alias("_pos_spid"),
        *[F.col(c).alias(f"_pos_g{i}") for i, c in enumerate(groups)],
        *[F.max(v).over(before).alias(f"{v}_carried") for v in inputs],
    )
    inside = Window.partitionBy(_PID, *groups).orderBy(_LOCAL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumns({f"{v}_local": F.max(v).over(inside) for v in inputs})
    joined = _attach(local, carried, groups)
    found = [F.greatest(f"{v}_local", f"{v}_carried").alias(name)
             for v, name in zip(inputs, values, strict=True)]
    return joined.select(*df.columns, *found)


def first_seen_order(df: DataFrame, col: str, order_struct: Column, name: str) -> DataFrame:
    """Distinct non-null values of `col`, numbered 1..k by the earliest row they occur in.

    The earliest row per value is a partial (map-side combined) min over a
    struct of the order columns; only the small per-value result is ranked.
    """
    first = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.min(order_struct).alias("_first_row"))
    )
    rank = Window.orderBy(F.col("_first_row").asc(), F.col(col).asc())
    return first.select(col, F.row_number().over(rank).cast("int").alias(name))
