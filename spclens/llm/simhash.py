"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Ordinary tables of sampled bits find a close pair with some probability. Here the bit masks
are built so that every pair within the radius agrees on all bits of at least one mask. Each
bit position gets a non-zero vector of three bits, and each of the seven non-zero vectors v
makes one mask: the positions whose vector has an odd product with v. Two positions can't rule
out all seven masks, because some v is orthogonal to both of their vectors. A mask keeps about
37 of the 64 bits, so tables stay selective.

Only different fingerprints are compared, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.components import connected_components
from spclens.session import materialize

BITS = 64
RADIUS = 2
HASH_SEED = 42
# Up to this many fingerprints of one bucket are compared with each other.
SMALL_BUCKET = 16
_STEP = 1 << 15

_vectors = np.random.default_rng(3).permutation(np.arange(BITS) % (2 ** (RADIUS + 1) - 1) + 1)


def covering_masks() -> list[int]:
    """Masks of 64 bits such that any `RADIUS` bits are all left out by one of them."""
    return [
        sum(1 << i for i, m in enumerate(_vectors.tolist()) if (m & v).bit_count() % 2)
        for v in range(1, 2 ** (RADIUS + 1))
    ]


def _signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def fingerprints(buf: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every text: the bits set in over half of its shingles' hashes.

    A shingle is `size` consecutive words after lower-casing A-Z, joined by one space; a text
    of fewer words is one shingle, and one without words has the fingerprint zero.
    """
    buf = arrays.ASCII_LOWER[buf]
    starts, ends, first = arrays.words(buf, offsets)
    # Words with one space after each: a shingle is then one range of bytes.
    lengths = ends - starts + 1
    places = np.cumsum(lengths) - lengths
    text = buf[np.minimum(np.repeat(starts - places, lengths) + np.arange(lengths.sum()), len(buf) - 1)]
    text[places + lengths - 1] = 0x20
    data = text.tobytes()

    heads = np.flatnonzero(arrays.window_starts(first, size))
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    tails = np.concatenate([heads + size, first[short + 1]]) - 1
    heads = np.concatenate([heads, first[short]])
    row = np.searchsorted(first, heads, "right") - 1
    begin, end = places[heads], places[tails] + lengths[tails] - 1

    ones = np.zeros((len(count), BITS), np.int64)
    for i in range(0, len(heads), _STEP):
        ranges = zip(begin[i : i + _STEP].tolist(), end[i : i + _STEP].tolist(), strict=True)
        hashes = [xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in ranges]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        own = row[i : i + _STEP]
        edges = np.flatnonzero(np.append(True, np.diff(own) != 0))
        ones[own[edges]] += np.add.reduceat(bits.reshape(-1, BITS), edges, axis=0, dtype=np.int64)
    total = np.bincount(row, minlength=len(count))
    majority = 2 * ones > total[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprinted(size: int):
    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                found = pa.array(fingerprints(buf, offsets, size))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), found], ["id", "print"]
                )

    return fingerprinted


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints (column `print`, distinct) within the radius.

    The fingerprints of a small bucket are compared with each other. Those of a crowded one
    agree on the bucket's mask, so they can differ only in the bits that it leaves out. Each
    is entered there under itself and under every fingerprint one such bit away. Two within
    the radius meet at one between them, and all that meet are within it. A meeting point has
    few members however crowded the bucket is, and a link to the smallest one joins them.
    """
    masks = [(v, _signed(mask)) for v, mask in enumerate(covering_masks())]
    tables = F.array(*[
        F.struct(F.lit(v).alias("mask"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
        for v, mask in masks
    ])
    entered = prints.select("print", F.inline(tables))
    sizes = entered.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(entered.join(sizes, ["mask", "key"]))

    def closer(x):
        return lambda y: (y > x) & (F.bit_count(x.bitwiseXOR(y)) <= RADIUS)

    own = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("mask", "key").agg(
        F.collect_list("print").alias("own")
    )
    pairs = F.flatten(F.transform("own", lambda x: F.transform(
        F.filter("own", closer(x)), lambda y: F.struct(x.alias("a"), y.alias("b"))
    )))
    links = own.select(F.inline(pairs))

    free = F.lit(None).cast("array<bigint>")
    for v, mask in masks:
        flips = [_signed(1 << i) for i in range(BITS) if not mask >> i & 1]
        free = F.when(F.col("mask") == v, F.array(*[F.lit(x) for x in (0, *flips)])).otherwise(free)
    crowded = shared.where(F.col("n") > SMALL_BUCKET)
    middle = crowded.select("mask", "print", F.explode(free).alias("flip"))
    middle = middle.withColumn("middle", F.col("print").bitwiseXOR(F.col("flip")))
    met = middle.groupBy("mask", "middle").agg(F.collect_list("print").alias("own"))
    least = F.array_min("own")
    stars = met.where("size(own) > 1").select(least.alias("a"), F.explode("own").alias("b"))
    return links.union(stars.where("a <> b")).distinct()


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most two differing bits.

    Returns one row per input row: the id, `fingerprint` (16 lower-case hexadecimal digits),
    `component_id` (the smallest id reachable over links) and `kept` (whether it is the id
    itself).

    Null texts count as empty. Texts without words have the fingerprint zero and are linked
    like any others. Rows with a repeated id each follow their own text. A null id is never
    the smallest, unless its group has no other; it isn't kept then either.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    signed = materialize(texts.mapInArrow(_fingerprinted(shingle), "id long, print long"))
    prints = materialize(signed.groupBy("print").agg(F.min("id").alias("least")))
    groups = connected_components(close_fingerprints(prints.select("print")))
    grouped = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return signed.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), BITS // 4, "0").alias("fingerprint"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
