"""Removing word passages that repeat across or within documents.

A window is a run of consecutive words. Windows that share their minimiser, the
smallest hash of a few consecutive words in them, are neighbours in the text, so
they travel to the minimiser's bucket as one packed string instead of one string
each. Equal windows have equal minimisers and thus meet in one bucket, where
sorting finds the first occurrence of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.rows import keyed, packed, unpacked, with_fields

GRAM = 5
_PACKED = "minimiser long, packed binary, doc long, copy int, start int, n int"
_RANGE = "doc long, copy int, start int, stop int"


def _runs(buf, offsets, window):
    """Word bounds of a block and its runs of windows with a common minimiser."""
    starts, ends, first = arrays.words(buf, offsets)
    coded = arrays.byte_hash(buf).of(starts, ends)
    grams = arrays.RollingHash(coded).windows(min(GRAM, window))
    valid = arrays.window_starts(first, window)
    runs = arrays.super_windows(grams, valid, window, min(GRAM, window))
    return starts, ends, first, coded, grams, runs


def heavy_minimisers(texts: DataFrame, window: int, parts: int) -> np.ndarray:
    """Minimisers with more runs of windows than an average partition of `parts` holds.

    A minimiser with over 1/parts of all runs has over half that share in blocks that
    hold at least half of its runs, so each block reports only such. At most
    2 * parts values come back, whatever the size of the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, buf, offsets in arrays.blocks(batch.column("text")):
                *_, grams, (_, _, least) = _runs(buf, offsets, window)
                found, n = np.unique(grams[least], return_counts=True)
                many = n * 2 * parts >= len(least)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None, *arrays.as_long(found[many]).tolist()], pa.int64()),
                        pa.array([len(least), *n[many].tolist()], pa.int64()),
                    ],
                    ["minimiser", "n"],
                )

    counts = texts.select("text").mapInArrow(count, "minimiser long, n long")
    counts = counts.groupBy("minimiser").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("minimiser").isNull(), F.col("n")))
    least = counts.agg(total.alias("n")).first().n or 0
    rows = counts.where("minimiser is not null").where(F.col("n") * 2 * parts > least).collect()
    return np.sort(np.array([r.minimiser for r in rows], np.int64))


def _sites(window: int, heavy: np.ndarray):
    """Minimiser and place of each run of windows; heavy minimisers are known to repeat
    and left null."""

    def sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, copies = arrays.ids(batch.column("doc")), batch.column("copy").to_numpy()
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                _, _, first, _, grams, (head, _, least) = _runs(buf, offsets, window)
                row = np.searchsorted(first, head, "right") - 1
                key = arrays.as_long(grams[least])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key, mask=np.isin(key, heavy)),
                        pa.array(docs[i:j][row]),
                        pa.array(copies[i:j][row]),
                        pa.array((head - first[row]).astype(np.int32)),
                    ],
                    ["minimiser", "doc", "copy", "start"],
                )

    return sites


def _pack(window: int, heavy: np.ndarray):
    """The runs of windows that begin at each document's `sites` as packed strings.

    A string that a block has already seen earlier is known to repeat; its row carries
    no string. Runs of a heavy minimiser are cut into single windows, each with its own
    hash for a key, so that no bucket outgrows the others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, copies = arrays.ids(batch.column("doc")), batch.column("copy").to_numpy()
            for i, j, buf, offsets in arrays.blocks(batch.column("text")):
                starts, ends, first, coded, grams, (head, n, least) = _runs(buf, offsets, window)
                part = batch.column("sites").slice(i, j - i)
                sizes = part.value_lengths().to_numpy(zero_copy_only=False)
                open_sites = np.repeat(first[:-1], sizes) + part.flatten().to_numpy()
                chosen = np.isin(head, open_sites)
                head, n, least = head[chosen], n[chosen], least[chosen]
                if not len(head):
                    continue
                key = grams[least]
                split = np.isin(arrays.as_long(key), heavy)
                if split.any():
                    sizes = np.where(split, n, 1)
                    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    singles = np.repeat(split, sizes)
                    head, key = np.repeat(head, sizes) + steps, np.repeat(key, sizes)
                    n = np.where(singles, 1, np.repeat(n, sizes))
                    own = arrays.RollingHash(coded).windows(window)
                    key[singles] = own[head[singles]]
                last = head + n + window - 2
                text = arrays.RollingHash(coded, 1).of(head, last + 1)
                row = np.searchsorted(first, head, "right") - 1
                doc, at = docs[i:j][row], head - first[row]
                order = np.lexsort((at, doc, text, key))
                same = (np.diff(key[order]) == 0) & (np.diff(text[order]) == 0)
                group = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
                top = order[group]
                later = (doc[order] > doc[top]) | (at[order] > at[top])
                known = np.zeros(len(order), bool)
                known[order] = later
                # Words joined by one space each: equal word sequences get equal strings.
                inside = arrays.covered(len(buf), starts, ends)
                spaced = buf.copy()
                spaced[~inside] = 0x20
                keep = inside.copy()
                keep[ends[ends < len(buf)]] = True
                place = np.cumsum(keep) - keep
                opened = np.flatnonzero(~known)
                column = arrays.pieces(
                    spaced[keep], place[starts[head[opened]]], place[ends[last[opened]] - 1] + 1
                )
                places = np.full(len(order), -1)
                places[opened] = np.arange(len(opened))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(arrays.as_long(key), mask=known),
                        column.take(pa.array(places, mask=known)),
                        pa.array(doc),
                        pa.array(copies[i:j][row]),
                        pa.array(at.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                    ],
                    ["minimiser", "packed", "doc", "copy", "start", "n"],
                )

    return pack


def _repeats(group: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges of the windows in whole buckets that occur earlier too."""
    keys = group.column("minimiser").combine_chunks().to_numpy(zero_copy_only=False)
    alone = np.append(True, keys[1:] != keys[:-1]) & np.append(keys[1:] != keys[:-1], True)
    group = group.filter(pa.array(~alone)).combine_chunks()
    out = [np.zeros(0, np.int64)] * 4
    if group.num_rows:
        texts = group.column("packed").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        _, _, buf, offsets = next(arrays.blocks(texts, 1 << 62))
        starts, ends, first = arrays.words(buf, offsets)
        at = np.flatnonzero(arrays.window_starts(first, window))
        names = [
            arrays.RollingHash(arrays.byte_hash(buf, s).of(starts, ends), s).windows(window)[at]
            for s in (0, 1)
        ]
        row = np.searchsorted(first, at, "right") - 1
        doc = group.column("doc").to_numpy()[row]
        start = group.column("start").to_numpy()[row] + at - first[row]
        order = np.lexsort((start, doc, *names))
        new = np.append(True, (np.diff(names[0][order]) != 0) | (np.diff(names[1][order]) != 0))
        top = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(order), bool)
        later[order] = (doc[order] > doc[top]) | (start[order] > start[top])
        found = np.flatnonzero(later)
        if len(found):
            ahead = (np.diff(found) != 1) | (np.diff(row[found]) != 0)
            heads, tails = found[np.append(True, ahead)], found[np.append(ahead, True)]
            copy = group.column("copy").to_numpy()[row]
            out = [doc[heads], copy[heads], start[heads], start[tails] + window]
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(x).cast(t) for x, t in zip(out, types, strict=True)],
        ["doc", "copy", "start", "stop"],
    )


def _whole_buckets(table: pa.Table, least_rows: int) -> Iterator[pa.Table]:
    """Slices of `least_rows` or more rows, the last maybe fewer, that split no bucket."""
    keys = table.column("minimiser").to_numpy()
    start = 0
    while start < len(keys):
        last = min(start + least_rows, len(keys)) - 1
        stop = int(np.searchsorted(keys, keys[last], "right"))
        yield table.slice(start, stop - start)
        start = stop


def _count(window: int, least_rows: int = 2_000):
    """Finds repeats in rows sorted by minimiser, a few whole buckets at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < least_rows:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column("minimiser").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                for group in _whole_buckets(table.slice(0, cut), least_rows):
                    yield _repeats(group, window)
                held = table.slice(cut).to_batches()
                rows -= cut
        if held:
            for group in _whole_buckets(pa.Table.from_batches(held), least_rows):
                yield _repeats(group, window)

    return count


def repeated_ranges(texts: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    """`doc`, `copy`, `start`, `stop`: word ranges covered by windows that start earlier too."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = heavy_minimisers(texts, window, parts)
    sites = texts.mapInArrow(_sites(window, heavy), "minimiser long, doc long, copy int, start int")
    place = F.coalesce("minimiser", F.xxhash64("doc", "start"))
    sites = sites.withColumn("n", F.count("*").over(Window.partitionBy(place)))
    sites = sites.where("n > 1 or minimiser is null").groupBy("doc", "copy")
    rows = rows.join(sites.agg(F.collect_list("start").alias("sites")), ["doc", "copy"])
    rows = rows.mapInArrow(_pack(window, heavy), _PACKED)
    # Rows known to repeat go anywhere; the others meet in their minimiser's bucket.
    dealt = rows.repartition(parts, F.coalesce("minimiser", F.xxhash64("doc", "start")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _count(window)

        def opened():
            for batch in batches:
                known = batch.column("minimiser").is_null()
                if known.true_count:
                    done.append(batch.filter(known))
                if known.true_count < batch.num_rows:
                    yield batch.filter(known.to_numpy(zero_copy_only=False) == 0)

        done: list[pa.RecordBatch] = []

        def flush():
            while done:
                x = done.pop()
                start = x.column("start").to_numpy()
                stop = pa.array((start + x.column("n").to_numpy() + window - 1).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [x.column("doc"), x.column("copy"), x.column("start"), stop],
                    ["doc", "copy", "start", "stop"],
                )

        for found in counted(opened()):
            yield from flush()
            yield found
        yield from flush()

    return dealt.sortWithinPartitions("minimiser").mapInArrow(split, _RANGE)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes word ranges out of texts, with the white space that follows each word."""
    for batch in batches:
        ranges = batch.column("ranges")
        for i, j, buf, offsets in arrays.blocks(batch.column("text")):
            starts, _, first = arrays.words(buf, offsets)
            part = ranges.slice(i, j - i)
            sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat, base = part.flatten(), np.repeat(first[:-1], sizes)
            gone = arrays.covered(
                len(starts),
                base + flat.field("start").to_numpy(),
                base + flat.field("stop").to_numpy(),
            )
            # A word's bytes run up to the next word of its text, or to the text's end.
            row = np.searchsorted(first, np.arange(len(starts)), "right") - 1
            stops = np.minimum(np.append(starts[1:], len(buf))[: len(starts)], offsets[row + 1])
            kept = ~arrays.covered(len(buf), starts[gone], stops[gone])
            place = np.append(0, np.cumsum(kept))[offsets]
            text = arrays.pieces(buf[kept], place[:-1], place[1:]).cast(pa.string())
            removed = np.append(0, np.cumsum(gone))[first]
            rows = batch.slice(i, j - i)
            nulls = rows.column("text").is_null()
            text = pa.compute.if_else(nulls, pa.scalar(None, pa.string()), text)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), text, pa.array(np.diff(first)), pa.array(np.diff(removed))],
                ["row", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Remove each word covered by a `window`-word sequence that also starts earlier.

    Earlier means a smaller id, or the same document at an earlier word. Words are runs
    of anything but ASCII white space, compared unchanged. All windows are judged on the
    input. White space around kept words stays.

    Returns the input columns with the shortened text, and `n_words` and `n_removed`
    (long). Null texts stay null and have no words; texts shorter than a window are never
    cut. A null id counts as the smallest. Of rows that share an id neither is earlier.
    Input columns named like the new ones are replaced.
    """
    # Both joins deal the documents alike, so Spark shuffles them once.
    rows = packed(docs, id_col, text_col)
    ranges = repeated_ranges(keyed(docs, id_col, text_col), rows, window)
    ranges = ranges.groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges")
    )
    rows = rows.join(ranges, ["doc", "copy"], "left")
    schema = with_fields(rows.select("row", "text").schema, "n_words long, n_removed long")
    cut = rows.mapInArrow(_cut, schema)
    return unpacked(
        cut, docs.columns, text_col, n_words=F.col("n_words"), n_removed=F.col("n_removed")
    )
