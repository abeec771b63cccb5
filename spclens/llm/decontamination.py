"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The patterns are all windows of consecutive benchmark words. A table tells for each pair
of neighbouring words how far the search may jump before a pattern could end there; most
pairs occur in no pattern, so most words are never looked at. Where the jump is zero, a
second table, keyed by the last words, selects the patterns to compare directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.llm.rows import packed, unpacked, with_fields
from spclens.session import materialize

# After lower-casing A-Z, a word is digits, a-z and anything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def benchmark_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER))


class Patterns:
    """Word patterns of one length with their shift and suffix tables."""

    def __init__(self, patterns: dict[tuple[str, ...], tuple[int, ...]], length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict = {}
        self.ending: dict = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = self._key(words, end)
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)
            self.ending.setdefault(self._key(words, length), []).append((words, items))

    def _key(self, words, end: int):
        return words[end - 1] if self.block == 1 else (words[end - 2], words[end - 1])

    def search(self, words: list[str]) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Start and items of every occurrence in `words`."""
        length, jump, shift, pair = self.length, self.jump, self.shift.get, self.block == 2
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if pair else words[end - 1]
            step = shift(key, jump)
            if step:
                end += step
                continue
            found = tuple(words[end - length : end])
            for pattern, items in self.ending[key]:
                if pattern == found:
                    yield end - length, items
            end += 1


def pattern_tables(texts: list[str | None], window: int) -> list[Patterns]:
    """Tables for the windows of all texts, one per pattern length; items are their places.

    An item with fewer words than a window is one pattern, so that it doesn't shorten
    the jumps of the others.
    """
    by_length: dict[int, dict[tuple[str, ...], tuple[int, ...]]] = {}
    for number, text in enumerate(texts):
        words = benchmark_words(text)
        size = min(window, len(words))
        if size:
            for i in range(len(words) - size + 1):
                patterns = by_length.setdefault(size, {})
                pattern = tuple(words[i : i + size])
                known = patterns.get(pattern, ())
                if number not in known[-1:]:
                    patterns[pattern] = (*known, number)
    return [Patterns(patterns, size) for size, patterns in sorted(by_length.items())]


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int):
    """Names and texts of the benchmark in blocks of at most `block_chars` characters (or one
    item), and whether the block is the last."""
    names, texts, size = [], [], 0
    items = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string"))
    for name, text in items.toLocalIterator():
        if names and size + len(text or "") > block_chars:
            yield names, texts, False
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text or "")
    yield names, texts, True


def _search(block, window: int):
    """Adds hit word ranges and item names of one block of the benchmark to each row.

    The block arrives as plain text; each task builds the tables that it searches with.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = block.value
        patterns = pattern_tables(texts, window)
        for batch in batches:
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            n_words = []
            for k, text in enumerate(batch.column("text")):
                words = benchmark_words(text.as_py())
                n_words.append(len(words))
                for table in patterns:
                    for start, found in table.search(words):
                        if hits[k] and start <= hits[k][-1]["stop"] and start >= hits[k][-1]["start"]:
                            hits[k][-1]["stop"] = max(hits[k][-1]["stop"], start + table.length)
                        else:
                            hits[k].append({"start": start, "stop": start + table.length})
                        items[k].extend(names[i] for i in found if names[i] not in items[k])
            arrays = [batch.column("row"), batch.column("text")]
            arrays += [pa.array(hits, batch.schema.field("hits").type)]
            arrays += [pa.array(items, batch.schema.field("items").type)]
            arrays += [pa.array(n_words, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "text", "hits", "items", "n_words"])

    return search


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_hit = []
        for words, hits in zip(batch.column("n_words").to_pylist(), batch.column("hits"), strict=True):
            hit = np.zeros(words if len(hits) else 0, bool)
            for span in hits.as_py():
                hit[span["start"] : span["stop"]] = True
            n_hit.append(int(hit.sum()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(n_hit, pa.int64())], [*batch.schema.names, "n_hit"]
        )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Report which words of each document lie in a passage of the benchmark.

    Words are compared after lower-casing A-Z; punctuation separates them. A passage is
    `window` consecutive words of an item, or all words of a shorter item; items without
    words match nothing. The benchmark is searched for in blocks of `block_chars` characters, one
    after the other: what is found of a block is written before the next is read. So memory
    doesn't grow with the benchmark, but every block takes a pass over the documents.

    Returns the input columns and `hits` (word ranges), `items` (names of the items found,
    sorted, as text), `n_words` and `n_hit` (long). Null texts have no words. Rows of the
    benchmark without an id are found but not named. Input columns named like the new ones
    are replaced.
    """
    rows = packed(docs, id_col, text_col).select(
        "row",
        "text",
        F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.lit(0).cast("long").alias("n_words"),
    )
    for names, texts, last in _item_blocks(benchmark, item_col, item_text_col, block_chars):
        block = docs.sparkSession.sparkContext.broadcast((names, texts))
        rows = rows.mapInArrow(_search(block, window), rows.schema)
        if not last:
            rows = materialize(rows)
            block.unpersist()
    rows = rows.mapInArrow(_count, with_fields(rows.schema, "n_hit long"))
    return unpacked(
        rows,
        docs.columns,
        text_col,
        hits=F.col("hits"),
        items=F.array_sort(F.array_distinct(F.array_compact("items"))),
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, as they are, that hold no benchmark passage."""
    return find_benchmark_passages(docs, benchmark, **options).where("n_hit = 0").select(docs.columns)
