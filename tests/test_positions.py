"""Skew-safe positions against a brute-force row_number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from spclens.operators.positions import ordered_positions, ordered_running_sum


def test_positions_match_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # Made-up rows: one group holds a third of them, values repeat and some are null.
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", rnd.choice([None, *range(40)]), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = ordered_positions(df, order, partition_by=["g"], name="pos", num_partitions=7)
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "pos").collect())) == sorted(
        map(tuple, brute.select("id", "pos").collect()))


def test_global_positions_are_one_to_n(spark):
    df = spark.range(0, 2500).withColumn("k", (F.col("id") * 7919) % 101)
    got = ordered_positions(df, [F.col("k").desc(), F.col("id")], name="pos")
    pos = [r.pos for r in got.select("pos").collect()]
    assert sorted(pos) == list(range(1, 2501))
    first = got.where("pos = 1").first()
    assert first.k == 100


def test_running_sum_matches_window_sum(spark):
    rnd = random.Random(11)
    # Made-up rows: a hot group, repeated order values, zero and non-zero weights.
    rows = [("hot" if i % 2 else f"g{i % 5}", rnd.randint(0, 30), i, rnd.choice([0, 0, 1, 3]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int, w int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = ordered_running_sum(df, order, F.col("w"), partition_by=["g"], name="s",
                              num_partitions=6)
    frame = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("s", F.sum("w").over(frame))
    assert sorted(map(tuple, got.select("id", "s").collect())) == sorted(
        map(tuple, brute.select("id", "s").collect()))


def test_null_group_keys_form_their_own_groups(spark):
    rnd = random.Random(5)
    # Made-up rows: group keys and order values are often null.
    rows = [(rnd.choice([None, "a", "b"]), rnd.choice([None, 1, 2]), rnd.choice([None, *range(9)]), i)
            for i in range(1500)]
    df = spark.createDataFrame(rows, "g1 string, g2 int, v int, id int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = ordered_positions(df, order, partition_by=["g1", "g2"], name="pos", num_partitions=5)
    brute = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("g1", "g2").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "pos").collect())) == sorted(
        map(tuple, brute.select("id", "pos").collect()))
    sums = ordered_running_sum(df, order, F.coalesce(F.col("v"), F.lit(0)),
                               partition_by=["g1", "g2"], name="s", num_partitions=5)
    frame = Window.partitionBy("g1", "g2").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    brute_sums = df.withColumn("s", F.sum(F.coalesce(F.col("v"), F.lit(0))).over(frame))
    assert sorted(map(tuple, sums.select("id", "s").collect())) == sorted(
        map(tuple, brute_sums.select("id", "s").collect()))
