"""Similarity digests of texts from their improbable byte windows.

Each window of bytes has a class, the number of equal byte pairs in it, which fixes its
collision entropy. The rarer a class is in the corpus, the lower its windows rank. A window
that ranks lowest of its neighbours is a feature of the text, whatever the text's length, so
a short text shares features with any text that contains it. Features go into a chain of
small Bloom filters; texts are alike as far as their filters share more bits than filters of
unrelated texts would.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.rows import keyed

WINDOW = 6
# Neighbours on each side; fewer than a window's bytes, so none lies in another text.
NEIGHBOURS = 4
FILTER_BITS = 2048
FILTER_FEATURES = 160
CLASSES = WINDOW * (WINDOW - 1) // 2 + 1
_NO_WINDOW = np.uint64(2**64 - 1)


def window_classes(buf: np.ndarray) -> np.ndarray:
    """Equal byte pairs in each window, from the pairs that enter and leave as it moves."""
    n = len(buf)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for gap in range(1, WINDOW):
        same = buf[gap:] == buf[:-gap]
        before[gap:] += same
        after[:-gap] += same
    first = sum(int((buf[gap:WINDOW] == buf[: WINDOW - gap]).sum()) for gap in range(1, WINDOW))
    steps = before[WINDOW:].astype(np.int32) - after[: n - WINDOW]
    return first + np.append(0, np.cumsum(steps))


@dataclass(frozen=True)
class Digester:
    """Makes digests. `ranks` has the rank of each window class, rarest first; digests made
    with the same ranks can be compared, so keep them to digest later texts."""

    ranks: tuple[int, ...]

    def _features(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all texts' features in text order, and the text of each."""
        names = arrays.byte_hash(buf)
        count = max(0, len(buf) - WINDOW + 1)
        inside = arrays.window_starts(offsets, WINDOW)[:count]
        ranks = np.array(self.ranks, np.uint64) << np.uint64(54)
        ranked = ranks[window_classes(buf)] | (names.windows(WINDOW) >> np.uint64(10))
        padded = np.full(count + 2 * NEIGHBOURS, _NO_WINDOW)
        padded[NEIGHBOURS:-NEIGHBOURS] = np.where(inside, ranked, _NO_WINDOW)
        least = np.lib.stride_tricks.sliding_window_view(padded, NEIGHBOURS).min(axis=1)
        # Of equal neighbours, the first counts.
        at = np.flatnonzero(inside & (ranked < least[:count]) & (ranked <= least[NEIGHBOURS + 1 :][:count]))
        # A text shorter than a window is its own feature.
        sizes = np.diff(offsets)
        tiny = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
        row = np.concatenate([np.searchsorted(offsets, at, "right") - 1, tiny])
        features = np.concatenate([arrays.mix(ranked[at]), names.of(offsets[tiny], offsets[tiny + 1])])
        order = np.argsort(row, kind="stable")
        return features[order], row[order]

    def digest_block(self, buf: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The filters of each text, as rows of packed bits."""
        features, row = self._features(buf, offsets)
        count = np.bincount(row, minlength=len(offsets) - 1)
        filters = -(-count // FILTER_FEATURES)
        first = np.cumsum(filters) - filters
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        target = first[row] + place // FILTER_FEATURES
        bits = np.zeros((filters.sum(), FILTER_BITS), bool)
        for k in range(5):
            bits[target, (features >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
        packed = np.packbits(bits, axis=1)
        return [packed[a : a + n] for a, n in zip(first, filters, strict=True)]

    def digests(self, texts: pa.Array) -> list[np.ndarray]:
        return [x for _, _, buf, offsets in arrays.blocks(texts) for x in self.digest_block(buf, offsets)]

    def digest(self, text: Column) -> Column:
        """The digest of a text as a string; null counts as empty, whose digest is empty."""

        @F.arrow_udf("string")
        def digested(texts: pa.Array) -> pa.Array:
            return pa.array([as_string(x) for x in self.digests(texts)], pa.string())

        return digested(text)


def as_string(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two digests from 0 to 1: each filter of the shorter chain against its best
    match in the other, weighted by its bits. Overlap that random filters may reach (the mean
    and two standard deviations) counts as none. Two empty digests are equal."""
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    if not len(a):
        return 1.0 if not len(b) else 0.0
    ones_a, ones_b = np.bitwise_count(a).sum(axis=1), np.bitwise_count(b).sum(axis=1)
    scores = []
    for filter_a, n in zip(a, ones_a.tolist(), strict=True):
        shared = np.bitwise_count(filter_a & b).sum(axis=1)
        most = np.minimum(n, ones_b)
        mean = n * ones_b / FILTER_BITS
        chance = np.minimum(mean + 2 * np.sqrt(mean * (1 - ones_b / FILTER_BITS)), most - 1)
        scores.append(max(0.0, ((shared - chance) / (most - chance)).max()))
    return float(min(1.0, np.average(scores, weights=ones_a)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for _, _, buf, offsets in arrays.blocks(batch.column("text")):
            valid = arrays.window_starts(offsets, WINDOW)[: max(0, len(buf) - WINDOW + 1)]
            counts += np.bincount(window_classes(buf)[valid], minlength=CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(counts)], ["k", "n"])


def fit_digester(docs: DataFrame, text_col: str = "text") -> Digester:
    """Rank the window classes by their counts over all texts; a few hundred numbers reach
    the driver. Classes that the texts lack rank as the rarest."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = np.zeros(CLASSES, np.int64)
    for k, n in texts.mapInArrow(_class_counts, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        counts[k] = n
    return Digester(tuple(np.argsort(np.argsort(counts, kind="stable")).tolist()))


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts dealt into id ranges, so that each stands before the next smaller id's.

    Every range also gets the first text of the next one; the lowest range gets that of the
    highest. Only range borders and first ids reach the driver.
    """
    rows = keyed(docs, id_col, text_col)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    borders = sorted(set(rows.select("doc").approxQuantile("doc", shares, 0.1 / parts)))
    listed = F.array(*[F.lit(x) for x in borders]).cast("array<double>")
    part = F.size(F.filter(listed, lambda x: x <= F.col("doc"))).alias("part")
    heads = rows.select("doc", part).groupBy("part").agg(F.max("doc").alias("doc")).orderBy("part").collect()
    rows = rows.select(part, F.lit(False).alias("extra"), "doc", "copy", "text")
    if not heads:
        return rows
    to = F.create_map(*[F.lit(x) for k, h in enumerate(heads) for x in (h.doc, heads[(k + 1) % len(heads)].part)])
    first = rows.where(F.col("doc").isin([h.doc for h in heads]))
    extra = first.select(to[F.col("doc")].alias("part"), F.lit(True).alias("extra"), "doc", "copy", "text")
    dealt = rows.unionByName(extra).repartitionById(parts, "part")
    return dealt.sortWithinPartitions("part", "extra", F.desc("doc"), "copy")


def _compare(digester: Digester):
    schema = ["doc", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def pairs(held: pa.RecordBatch, batch: pa.RecordBatch):
        """Results of all rows but the last, each compared with the row after it."""
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        part, extra = table.column("part").to_pylist(), table.column("extra").to_pylist()
        docs, texts = table.column("doc").to_pylist(), table.column("text")
        own = digester.digests(texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0))
        texts = texts.to_pylist()
        at = [k for k in range(len(docs) - 1) if not extra[k] and part[k] == part[k + 1]]
        edited = []
        for k in at:
            half = len(texts[k]) // 2
            edited.append(texts[k][: len(texts[k]) - half] + texts[k + 1][:half])
        edited = pa.array(edited, pa.string())
        other = digester.digests(edited)
        columns = [
            pa.array([docs[k] for k in at], pa.int64()),
            pa.array([len(texts[k]) for k in at], pa.int64()),
            edited,
            pa.array([as_string(own[k]) for k in at], pa.string()),
            pa.array([as_string(x) for x in other], pa.string()),
            pa.array([likeness(own[k], x) for k, x in zip(at, other, strict=True)], pa.float64()),
            pa.array([likeness(own[k], own[k + 1]) for k in at], pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pairs(held, part)
                held = [part.slice(part.num_rows - 1)]

    return compare


def compare_with_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digester: Digester | None = None
) -> DataFrame:
    """Test how digests follow edits: digest each text and the text with its second half
    replaced by the start of the next document, by descending id.

    The document after the last is the first. Returns one row per input row: the id,
    `n_chars`, `edited` (the edited text), `fingerprint`, `edited_fingerprint`,
    `near_edited` and `near_next`, the likeness to the edited text and to the next document.
    Without a `digester`, one is fitted to the texts. Null texts are empty. Rows that share an id follow one another. A null id comes last.
    """
    digester = digester or fit_digester(docs, text_col)
    schema = (
        "doc long, n_chars long, edited string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    rows = _with_next(docs, id_col, text_col).mapInArrow(_compare(digester), schema)
    return rows.select(F.nullif("doc", F.lit(arrays.NO_ID)).alias(id_col), *rows.columns[1:])
