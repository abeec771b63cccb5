"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key, scaled by its quality weight; taking documents
in key order samples without replacement with those weights. A source first gives whole
epochs, all its documents once each, and then the documents with the smallest keys until
its token budget is reached.

No source is ever sorted in one task. Keys are spread over slots, sizes are summed per
slot, and only the slot in which the budget ends is put in order. That gives each source
the last key it takes; documents then need no shuffle, just a look at their source's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spclens.session import materialize, new_work_folder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# Up to this many sources, their targets are handed to all tasks.
FEW_SOURCES = 10_000


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of characters that are letters, digits or spaces."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\p{N} ]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), plain / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Each source's share of all tokens: `source`, `source_size`, `target`.

    Sources in name order, null last, take the `weights` in turn. None gets more than
    `MAX_EPOCHS` times its size; what is over goes to the others by weight. The share per
    unit of weight at which all tokens are given out follows from running sums over the
    sources in the order in which they reach their limit. One row per source is sorted.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limit = MAX_EPOCHS * F.col("source_size")
    rows = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
    # The level is right from the first source that it does not fill.
    right = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
    level = F.coalesce(right.over(every)["level"], F.lit(float("inf")))
    target = F.least(limit.cast("double"), level * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _source_plan(drawn: DataFrame, weights: tuple[float, ...], slots: int) -> DataFrame:
    """Per source (`name`) its size, target, number of `whole` epochs and `last`, the largest
    key that the partial epoch takes (null: none). `drawn` has `source`, `size` and `key`."""
    # The slot grows with the key and spreads a source over `slots` groups.
    drawn = drawn.withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * slots))
    sums = drawn.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"), F.max("key").alias("top"))
    sums = materialize(sums)
    plan = source_targets(sums.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights)
    plan = plan.withColumn("whole", F.coalesce(F.floor(F.expr("target / nullif(source_size, 0)")), F.lit(0)))
    plan = plan.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.withColumnRenamed("source", "name")

    in_order = Window.partitionBy("source").orderBy("slot")
    ends = sums.withColumns({
        "before": F.sum("slot_size").over(in_order) - F.col("slot_size"),
        "top_before": F.lag("top").over(in_order),
    })
    ends = ends.join(plan.select("name", "budget"), F.col("source").eqNullSafe(F.col("name")))
    ends = ends.where((F.col("budget") > 0) & (F.col("before") <= F.col("budget"))).groupBy("name")
    ends = ends.agg(F.max(F.struct("slot", "before", "top_before", "budget")).alias("end"))

    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("slot") == F.col("end.slot"))
    keys = drawn.join(ends, same).groupBy("name", "end", "key").agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("name").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # A document is in if at least half of it fits.
    fits = F.col("end.before") + F.sum("size").over(so_far) - F.col("size") / 2 <= F.col("end.budget")
    last = keys.withColumn("fits", fits).groupBy(F.col("name").alias("ended")).agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.max("end.top_before")).alias("last")
    )
    return plan.join(last, F.col("name").eqNullSafe(F.col("ended")), "left").drop("ended", "budget")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    quality: Column | None = None,
    seed: int = 0,
    slots: int = 4096,
) -> DataFrame:
    """Say how often the mix takes each document so that sources meet their token targets.

    A document's size is its number of words. `quality` is a positive weight per row, by
    default `text_quality`; heavier documents are likelier to be in the last, partial
    epoch. Keys depend on `seed`, id and text only, so reruns agree.

    Returns the input columns and `size`, `source_size` (long), `target` (double, the
    source's), `epochs` (int, 0 to 3) and `taken` (long, size times epochs). Null and empty
    texts have size 0. A null source is a source. Repeated rows have one key, so they are
    taken together. Input columns named like the new ones are replaced.
    """
    text = F.col(text_col).cast("string")
    quality = text_quality(text) if quality is None else quality
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 52)) + F.lit(0.5)
    key = -F.log(draw / F.lit(float(1 << 52))) / F.greatest(quality.cast("double"), F.lit(1e-9))
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    source = F.col(source_col).cast("string")
    drawn = docs.select(source.alias("source"), size.alias("size"), key.alias("key"))
    path = new_work_folder(docs.sparkSession, "mix")
    drawn.write.parquet(path)
    plan = materialize(_source_plan(docs.sparkSession.read.parquet(path), weights, slots))
    # A name that no input column has.
    found = "_" * (1 + max(len(c) for c in docs.columns)) + "found"
    few = plan.count() <= FEW_SOURCES
    plan = plan.select(F.struct("*").alias(found))
    rows = docs.join(F.broadcast(plan) if few else plan, source.eqNullSafe(F.col(found)["name"]))
    found = F.col(found)
    epochs = found["whole"] + F.when(key <= found["last"], 1).otherwise(0)
    new = {
        "size": size,
        "source_size": found["source_size"],
        "target": found["target"],
        "epochs": epochs.cast("int"),
        "taken": size * epochs,
    }
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return rows.select(*kept, *[c.alias(name) for name, c in new.items()])


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """The mix itself: every row as often as `mix_sources` takes it, with its columns."""
    row = "_" * (1 + max(len(c) for c in docs.columns)) + "row"
    named = docs.select(F.struct("*").alias(row), id_col, text_col, source_col)
    taken = mix_sources(named, id_col, text_col, source_col, **options)
    return taken.select(F.explode(F.array_repeat(row, F.col("epochs"))).alias(row)).select(f"{row}.*")
