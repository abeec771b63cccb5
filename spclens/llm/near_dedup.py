"""Near-duplicate documents by MinHash with tensored banding.

Usual banding computes separate minhashes for every table. Here a few small collections
of minhashes are computed once and each pair of collections forms the key of one table,
so 16 collections of 3 hashes serve 120 tables of 6. Candidates are then verified on the
full sets of word shingles. At a similarity of 0.8 a pair shares no key once in 5,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.components import connected_components
from spclens.session import materialize

COLLECTIONS = 16
HASHES = 3
# Bits of the sketch that bounds from below how many shingles two sets differ in.
PARITY_BITS = 2048
_NO_ID = 2**62

_factors = np.random.default_rng(11).integers(1, 2**63, (2, COLLECTIONS * HASHES), dtype=np.uint64)
_factors[0] |= np.uint64(1)


def shingle_sets(
    buf: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A shingle is `size` consecutive words after lower-casing A-Z; a text of fewer words is
    one shingle.
    """
    buf = arrays.ASCII_LOWER[buf]
    starts, ends, first = arrays.words(buf, offsets)
    names = arrays.RollingHash(arrays.byte_hash(buf).of(starts, ends))
    at = np.flatnonzero(arrays.window_starts(first, size))
    row = np.searchsorted(first, at, "right") - 1
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    hashes = np.concatenate([names.of(at, at + size), names.of(first[short], first[short + 1])])
    row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(row) != 0))[: len(row)]
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(count) + 1))


def _signatures(size: int):
    """Set size, a name of the whole set, one number per collection of minhashes, and a
    parity sketch: every shingle flips one bit, so two sketches differ in at most as many
    bits as the sets differ in shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                hashes, place = shingle_sets(buf, offsets, size)
                n = np.diff(place)
                some = np.flatnonzero(n)
                least = np.zeros((len(n), COLLECTIONS * HASHES), np.uint64)
                names = np.zeros((len(n), 2), np.uint64)
                if len(some):
                    heads = place[:-1][some]
                    for k in range(COLLECTIONS * HASHES):
                        drawn = arrays.mix(hashes * _factors[0, k] + _factors[1, k])
                        least[some, k] = np.minimum.reduceat(drawn, heads)
                    names[some, 0] = np.add.reduceat(arrays.mix(hashes), heads)
                    names[some, 1] = np.bitwise_xor.reduceat(
                        arrays.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), heads
                    )
                bands = least[:, ::HASHES].copy()
                for k in range(1, HASHES):
                    bands = arrays.mix(bands * np.uint64(31) + least[:, k::HASHES])
                every = np.arange(len(n) + 1, dtype=np.int32)
                bits = (arrays.mix(hashes) & np.uint64(PARITY_BITS - 1)).astype(np.int64)
                bits += np.repeat(np.arange(len(n)), n) * PARITY_BITS
                parity = np.packbits(np.bincount(bits, minlength=len(n) * PARITY_BITS) % 2 == 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(i, j - i) for c in ("doc", "copy")),
                        pa.array(n),
                        pa.array(arrays.as_long(names[:, 0].copy())),
                        pa.array(arrays.as_long(names[:, 1].copy())),
                        pa.ListArray.from_arrays(
                            pa.array(every * COLLECTIONS), pa.array(arrays.as_long(bands.ravel()))
                        ),
                        pa.ListArray.from_arrays(
                            pa.array(every * (PARITY_BITS // 64)), pa.array(parity.view(np.int64))
                        ),
                    ],
                    ["doc", "copy", "n_shingles", "name", "name2", "bands", "parity"],
                )

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                hashes, place = shingle_sets(buf, offsets, size)
                packed = arrays.pieces(hashes.view(np.uint8), place[:-1] * 8, place[1:] * 8)
                names = [batch.column(c).slice(i, j - i) for c in ("doc", "copy")]
                yield pa.RecordBatch.from_arrays([*names, packed], ["doc", "copy", "shingles"])

    return sets


def _alike(percent: int):
    """Pairs whose sets share at least `percent` of their union."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            kept = batch.filter(pa.array(linked, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])

    return alike


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` that are alike on their full sets."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_alike(percent), "a long, b long")


def _candidate_keys(bands: DataFrame) -> DataFrame:
    """`doc` and `key` for each table in which the document meets another, and the `head`
    of the documents there.

    A collection whose value no other document has can't be part of a shared key, so only
    the others are paired. The head is the document whose values are the most common: among
    edited copies of a text, the one nearest to what they have in common.
    """
    values = bands.select("doc", F.posexplode("bands").alias("band", "value"))
    shared = values.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    left = values.join(shared, ["band", "value"])
    own = left.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("band", "value"))).alias("v"),
        F.sum(F.floor(F.log2("n") * 16)).alias("common"),
    )
    pairs = F.flatten(
        F.transform("v", lambda x, i: F.transform(F.slice("v", i + 2, F.size("v")), lambda y: F.xxhash64(x, y)))
    )
    keys = own.where("size(v) > 1").select("doc", "common", F.explode(pairs).alias("key"))
    head = F.max(F.struct("common", (-F.col("doc")).alias("last")))["last"]
    several = keys.groupBy("key").agg(F.count("*").alias("n"), (-head).alias("head"))
    return keys.drop("common").join(several.where("n > 1").drop("n"), "key")


def _node(id_col: str, text_col: str) -> Column:
    """The id, or where it is null, a negative number that only equal texts share."""
    own = F.pmod(F.xxhash64(F.col(text_col).cast("string")), F.lit(_NO_ID))
    return F.coalesce(F.col(id_col).cast("long"), -own - F.lit(_NO_ID))


def _groups(
    docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int
) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # `copy` tells rows with one id but different texts apart.
    texts = docs.select(
        _node(id_col, text_col).alias("doc"), F.xxhash64(text).alias("copy"), text.alias("text")
    )
    schema = "doc long, copy long, n_shingles long, name long, name2 long, bands array<long>,"
    schema += " parity array<long>"
    signed = materialize(texts.mapInArrow(_signatures(shingle), schema))
    some = signed.where("n_shingles > 0")
    # A node is a set of shingles, known by a number and by the row with the smallest id.
    nodes = some.groupBy("name", "name2").agg(
        F.min(F.struct("doc", "copy")).alias("first"),
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "parity")],
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    keys = materialize(_candidate_keys(nodes.select(F.col("node").alias("doc"), "bands")))
    involved = keys.select(F.col("doc").alias("node")).distinct().join(
        nodes.select("node", "first.*"), "node"
    )
    texts_of = texts.join(involved, ["doc", "copy"], "left_semi")
    sets = texts_of.mapInArrow(_sets(shingle), "doc long, copy long, shingles binary")
    sets = materialize(sets.dropDuplicates(["doc", "copy"]).join(involved, ["doc", "copy"])).select(
        F.col("node").alias("doc"), "shingles"
    )

    stars = keys.where("doc <> head").select(
        F.least("head", "doc").alias("a"), F.greatest("head", "doc").alias("b")
    )
    stars = stars.distinct()
    links = materialize(_verified(stars, sets, percent))
    groups = connected_components(links)
    group = F.coalesce("component", "doc").alias("group")
    grouped = keys.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("key", "doc", group)
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    open_rows = grouped.join(mixed.where("low < high").select("key"), "key")
    known = nodes.select(F.col("node").alias("doc"), F.col("n_shingles").alias("n"), "parity")
    open_rows = materialize(open_rows.join(known, "doc"))
    one = open_rows.select("key", *[F.col(c).alias(f"{c}_a") for c in ("doc", "group", "n", "parity")])
    two = open_rows.select("key", *[F.col(c).alias(f"{c}_b") for c in ("doc", "group", "n", "parity")])
    differing = F.aggregate(
        F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, x: total + x,
    )
    # Sets whose sizes or sketches differ too much can't be alike: of two sets with n
    # shingles in all, at most n * (100 - percent) / (100 + percent) may be in one only.
    across = one.join(
        two,
        (one["key"] == two["key"])
        & (F.col("doc_a") < F.col("doc_b"))
        & (F.col("group_a") != F.col("group_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)),
    )
    across = across.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()
    across = across.join(stars, ["a", "b"], "left_anti")
    links = links.union(_verified(across, sets, percent))
    # Rows with one id but different texts tie their groups together.
    named = some.select("doc", "name", "name2").join(nodes.select("name", "name2", "node"), ["name", "name2"])
    named = materialize(named.select("doc", "node"))
    tied = named.groupBy("doc").agg(F.min("node").alias("a"), F.max("node").alias("last"))
    ties = tied.where("a < last").join(named, "doc").where("a <> node").select("a", F.col("node").alias("b"))
    groups = connected_components(links.union(ties).distinct())
    grouped = nodes.select("node", "first.doc").join(groups, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("doc").alias("least"))
    # Only rows whose group has a smaller id need to learn it.
    led = grouped.join(least, "component").select("node", "least")
    moved = named.join(led, "node").where("least < doc").select("doc", "least").distinct()
    rows = signed.select("doc", "n_shingles").join(moved, "doc", "left")
    component = F.coalesce("least", "doc")
    return rows.select(
        F.when(F.col("doc") > -_NO_ID, F.col("doc")).alias(id_col),
        "n_shingles",
        F.when(component > -_NO_ID, component).alias("component_id"),
        (F.col("doc") == component).alias("kept"),
        F.col("doc").alias("node"),
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100.

    Returns one row per input row: the id, `n_shingles` (long, distinct shingles),
    `component_id` (the smallest id reachable over links) and `kept` (whether it is the
    id itself).

    Documents with equal sets are one node, so copies never form pairs. In each table the
    documents with the same key are first compared with one of them. Only documents that are
    then still in different groups, and whose sketches don't rule it out, are compared with
    each other.

    Texts that are null or have no word are linked with nothing. Rows with a repeated id
    have the same component. Null ids are smaller than all others and come back as null.
    """
    return _groups(docs, id_col, text_col, shingle, percent).drop("node")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """The input rows without near duplicates: of each group that `near_duplicates` finds,
    the row with the smallest id stays. Of rows that share an id one stays."""
    options = {"shingle": 5, "percent": 80} | options
    groups = _groups(docs, id_col, text_col, **options)
    node = "_" * (1 + max(len(c) for c in docs.columns))
    kept = groups.where("kept").select(F.col("node").alias(node))
    rows = docs.withColumn(node, _node(id_col, text_col)).join(kept, node, "left_semi")
    return rows.dropDuplicates([node]).drop(node)
