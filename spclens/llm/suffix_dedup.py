"""Removing byte strings that repeat, by ranking hashed strings in ever smaller groups.

Spark sorts rank pairs: a hash of bytes that a group of neighbouring positions shares, and a
hash of all bytes that their strings span. Groups whose rank is unique are settled and leave,
as do those whose pair stands earlier; the others are split and ranked anew.

Ranking every byte would shuffle many times the corpus. The first round therefore ranks
sampled positions only: the minimisers of all threshold-long strings. Equal strings hold
the same minimiser at the same place, so a string whose minimiser is unique is unique.
Where two occurrences of a minimiser have surroundings that differ, which is at the ends
of repeated passages, the next rounds rank smaller and smaller groups of positions, in the
end single ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.rows import keyed, packed, unpacked, with_fields
from spclens.session import materialize

# How many neighbouring positions the rounds after the first rank together.
STEPS = (8, 1)

# A row is a run of `n` positions from `start` whose strings share the minimiser that lies
# `least` bytes after `start`.
_RANKED = "rank long, pair long, doc long, copy int, start int, n int, least int"
_NAMES = ["rank", "pair", "doc", "copy", "start", "n", "least"]
_FOUND = "doc long, copy int, start int, n int, least int, repeats boolean"


def _local_repeats(rank, pair, doc, start) -> np.ndarray:
    """Rows of one block whose rank pair stands earlier in the block."""
    order = np.lexsort((start, doc, pair, rank))
    new = np.append(True, (np.diff(rank[order]) != 0) | (np.diff(pair[order]) != 0))
    top = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = (doc[order] > doc[top]) | (start[order] > start[top])
    return known


def _ranked(rank, pair, doc, copy, start, n, least) -> pa.RecordBatch:
    """Rows for the next sort; those already known to repeat have no rank."""
    known = _local_repeats(rank, pair, doc, start)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(arrays.as_long(rank), mask=known),
            pa.array(arrays.as_long(pair), mask=known),
            pa.array(doc),
            pa.array(copy),
            pa.array(start.astype(np.int32)),
            pa.array(n.astype(np.int32)),
            pa.array(least.astype(np.int32)),
        ],
        _NAMES,
    )


def _sampled(length: int, gram: int):
    """Rank pairs of sampled positions: their next `gram` bytes, and the whole string that
    the `length`-byte strings with this minimiser span."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, copies = arrays.ids(batch.column("doc")), batch.column("copy").to_numpy()
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                valid = arrays.window_starts(offsets, length)
                if not valid.any():
                    continue
                grams = arrays.byte_hash(buf).windows(gram)
                head, n, least = arrays.super_windows(grams, valid, length, gram)
                span = arrays.byte_hash(buf, 1).of(head, head + n - 1 + length)
                row = np.searchsorted(offsets, head, "right") - 1
                yield _ranked(
                    grams[least],
                    span,
                    docs[i:j][row],
                    copies[i:j][row],
                    head - offsets[row],
                    n,
                    least - head,
                )

    return sample


def _refined(length: int, step: int):
    """Rank pairs of at most `step` neighbouring positions within the given runs.

    Positions are grouped by their distance to the minimiser, so that equal strings fall
    into equal groups. The rank names the bytes that all strings of a group share, the pair
    all bytes that its strings span.
    """

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, copies = arrays.ids(batch.column("doc")), batch.column("copy").to_numpy()
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                part = batch.column("runs").slice(i, j - i)
                sizes = part.value_lengths().to_numpy(zero_copy_only=False)
                flat, row = part.flatten(), np.repeat(np.arange(j - i), sizes)
                start, n, least = (flat.field(c).to_numpy().astype(np.int64) for c in _NAMES[4:])
                # Every position of every run, and the group that it is in.
                run = np.repeat(np.arange(len(n)), n)
                at = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
                group = (least[run] - at) // step
                heads = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(group) != 0)))
                n = np.diff(np.append(heads, len(run)))
                run, at, group = run[heads], at[heads], group[heads]
                row, start, least = row[run], start[run] + at, least[run] - at
                head = offsets[row] + start
                shared = head + least - group * step
                rank = arrays.byte_hash(buf).of(shared, shared + length - step + 1)
                rank = arrays.mix(rank + group.astype(np.uint64))
                pair = arrays.byte_hash(buf, 1).of(head, head + n - 1 + length)
                yield _ranked(rank, pair, docs[i:j][row], copies[i:j][row], start, n, least)

    return refine


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by rank, pair, doc and start; returns repeats and open rows.

    A row repeats if its rank pair stands earlier. Of the others, those stay open whose
    rank has several pairs. Between batches only the first row of the last rank and the
    first row of the last pair are kept.
    """
    held = np.zeros((0, 8), np.int64)  # the columns, and whether the row was returned
    for batch in batches:
        known = batch.column("rank").is_null().to_numpy(zero_copy_only=False)
        table = np.stack(
            [
                batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                for c in _NAMES
            ]
            + [np.zeros(batch.num_rows, np.int64)],
            axis=1,
        )
        if known.any():
            yield _found(table[known], np.ones(known.sum(), bool))
        table = np.concatenate([held, table[~known]])
        if not len(table):
            continue
        index = np.arange(len(table))
        new_rank = np.append(True, np.diff(table[:, 0]) != 0)
        new_pair = new_rank | np.append(True, np.diff(table[:, 1]) != 0)
        rank_top = np.maximum.accumulate(np.where(new_rank, index, 0))
        pair_top = np.maximum.accumulate(np.where(new_pair, index, 0))
        repeats = (table[:, 2] > table[pair_top, 2]) | (table[:, 4] > table[pair_top, 4])
        several = np.zeros(len(table), bool)
        several[rank_top[new_pair & ~new_rank]] = True
        is_open = several[rank_top] & ~repeats
        told = (repeats | is_open) & (table[:, 7] == 0)
        yield _found(table[told], repeats[told])
        top, last = rank_top[-1], pair_top[-1]
        table[told, 7] = 1
        held = table[[top] if top == last else [top, last]]


def _found(table: np.ndarray, repeats: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(table[:, k]).cast(pa.int32()) for k in range(3, 7)]
    return pa.RecordBatch.from_arrays(
        [pa.array(table[:, 2]), *columns, pa.array(repeats)], [*_NAMES[2:], "repeats"]
    )


def rank_round(ranked: DataFrame) -> DataFrame:
    """One round: sort the rank pairs, drop unique ones, tell repeats from open rows."""
    parts = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = ranked.repartition(parts, F.coalesce("rank", F.xxhash64("doc", "start")))
    return dealt.sortWithinPartitions("rank", "pair", "doc", "start").mapInArrow(_settle, _FOUND)


def _cut(length: int):
    """Takes the repeated strings out of the UTF-8 bytes of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                rows = batch.slice(i, j - i)
                part = rows.column("ranges")
                sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat, base = part.flatten(), np.repeat(offsets[:-1], sizes)
                head = base + flat.field("start").to_numpy()
                gone = arrays.covered(len(buf), head, head + flat.field("n").to_numpy() + length - 1)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                # A run that reaches over a text's end goes on as a run of the next text.
                borders = offsets[1:-1][offsets[1:-1] < len(buf)]
                opens[borders] = gone[borders]
                removed = np.append(0, np.cumsum(gone))[offsets]
                spans = np.append(0, np.cumsum(opens))[offsets]
                place = offsets - removed
                kept = arrays.pieces(buf[~gone], place[:-1], place[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row"),
                        rows.column("text"),
                        kept,
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(removed)),
                        pa.array(np.diff(spans)),
                    ],
                    ["row", "text", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return cut


def remove_repeated_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    gram: int = 24,
) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts earlier.

    Earlier means a smaller id, or the same document at an earlier byte. Texts are UTF-8
    bytes; strings never cross documents, may overlap, and are judged on the input.

    Returns the input columns and `kept` (binary: a cut may fall inside a character),
    `n_bytes`, `n_removed` and `n_spans` (long; the maximal removed runs). Null texts
    count as empty; texts shorter than `length` are never cut. A null id counts as the
    smallest. Of rows that share an id neither is earlier. Input columns named like the
    new ones are replaced.
    """
    texts = keyed(docs, id_col, text_col)
    found = materialize(rank_round(texts.mapInArrow(_sampled(length, gram), _RANKED)))
    # All joins below deal the documents alike, so Spark shuffles them once.
    rows = packed(docs, id_col, text_col)
    runs = F.collect_list(F.struct("start", "n", "least")).alias("runs")
    repeats = found.where("repeats")
    for step in STEPS:
        unsettled = found.where("not repeats").groupBy("doc", "copy").agg(runs)
        ranked = rows.join(unsettled, ["doc", "copy"]).mapInArrow(_refined(length, step), _RANKED)
        found = rank_round(ranked)
        repeats = repeats.unionByName(found.where("repeats"))
    repeats = repeats.groupBy("doc", "copy").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    rows = rows.join(repeats, ["doc", "copy"], "left")
    new = "kept binary, n_bytes long, n_removed long, n_spans long"
    cut = rows.mapInArrow(_cut(length), with_fields(rows.select("row", "text").schema, new))
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    return unpacked(cut, docs.columns, text_col, **{c: F.col(c) for c in names})
