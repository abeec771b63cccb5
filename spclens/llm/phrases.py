"""Phrases whose words stand together more often than chance, by weighted acyclic automata.

A phrase can only be frequent if all its words, pairs and triples of neighbours are. So these
are counted first, and what is rare is left out. Every place in the text then starts a sequence
of up to `longest` words that ends before a rare triple, and a phrase's count is the sum over
the sequences that begin with it.

1. Each task sorts the sequences of its shard and builds automata from them, one for each
   range of beginnings (the first two words, dealt by their hash).
2. The automata of a range are united, their counts added, and only frequent beginnings kept.
3. The parts of each phrase are looked up by composing the parts wanted from a range with its
   automaton.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays
from spclens.llm.automata import COLUMNS, CountAutomaton
from spclens.operators.positions import ordered_positions
from spclens.session import materialize

# Bits of the filters of frequent words, pairs and triples (8 MB each). A filter lets some rare ones
# through, the more the fuller it is, but never stops a frequent one.
FILTER_BITS = 1 << 26
_CHUNK = 1 << 15
# Sequences and automata that a task holds before it writes or unites them.
SHARD = 200_000
FAN_IN = 64
_BLOCK_BYTES = 1 << 20
# Word totals of up to this many languages are sent to every task; more are joined by shuffle.
BROADCAST_LANGUAGES = 10_000

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _ENDS.copy()
_BREAKS[[0x20, 0x09]] = True


class _Words:
    """The words of a block of texts: byte ranges, codes, languages and piece numbers."""

    def __init__(self, buf: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.buf = arrays.ASCII_LOWER[buf]
        self.starts, self.ends, first = arrays.words(self.buf, offsets, _BREAKS)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[row]
        seeds = np.array([zlib.crc32(x.encode()) for x in self.langs.to_pylist()], np.uint64)
        own = arrays.byte_hash(self.buf).of(self.starts, self.ends)
        self.codes = arrays.mix(own ^ (seeds[self.lang] << np.uint64(20)) if len(row) else own)
        # Two words are of one piece if no mark stands between them and they share a text.
        marks = np.cumsum(_ENDS[self.buf])[self.starts] if len(row) else row
        self.joined = np.append((np.diff(marks) == 0) & (np.diff(row) == 0), False)[: len(row)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for i, j, buf, offsets in arrays.blocks(batch.column("text"), _BLOCK_BYTES):
            words = _Words(buf, offsets, batch.column("lang").slice(i, j - i))
            if len(words.starts):
                yield words


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _grams(words: _Words, filters: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each filter (of words, pairs, ...), where a gram that passes it starts; last, where
    one word more could follow. Also the codes of those longer grams."""
    codes, possible, passed = words.codes, np.ones(len(words.codes), bool), []
    for size, bits in enumerate(filters, 1):
        possible = possible & _passes(bits, codes)
        passed.append(possible)
        possible = possible & np.append(possible[1:], False)
        if size == 1:
            possible &= words.joined
        following = np.append(words.codes[size:], np.zeros(size, np.uint64))[: len(codes)]
        codes = arrays.mix(codes * np.uint64(31) + following)
    return [*passed, possible], codes


def _frequent_bits(counted: DataFrame) -> np.ndarray:
    """A filter of the column `code`, built in the tasks; it has a fixed size."""
    place = F.col("code").bitwiseAND(F.lit(FILTER_BITS - 1))
    chunks = counted.groupBy(F.shiftright(place, 15).alias("chunk")).agg(
        F.bitmap_construct_agg(place % _CHUNK).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for chunk, own in chunks.collect():
        bits[chunk * (_CHUNK // 8) :][: _CHUNK // 8] = np.frombuffer(own, np.uint8)
    return bits


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a block with its language, code and count; a null word counts them all."""
    for words in _blocks(batches):
        table = pa.table({
            "lang": pa.array(words.lang), "word": arrays.pieces(words.buf, words.starts, words.ends),
            "code": pa.array(arrays.as_long(words.codes)),
        }).group_by(["lang", "word", "code"]).aggregate([([], "count_all")])
        langs, totals = np.unique(words.lang, return_counts=True)
        for lang, word, code, n in (
            (table["lang"], table["word"], table["code"], table["count_all"]),
            (pa.array(langs), pa.nulls(len(langs), pa.binary()), pa.nulls(len(langs), pa.int64()), pa.array(totals)),
        ):
            if isinstance(lang, pa.ChunkedArray):
                lang, word, code, n = (c.combine_chunks() for c in (lang, word, code, n))
            yield pa.RecordBatch.from_arrays(
                [words.langs.take(lang), word.cast(pa.string()), code, n.cast(pa.int64())],
                ["lang", "word", "code", "n"],
            )


def _count_grams(filters: list[np.ndarray]):
    """Counts of the grams one word longer than those of the last filter, by their codes."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            possible, codes = _grams(words, filters)
            codes, n = np.unique(codes[possible[-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(arrays.as_long(codes)), pa.array(n)], ["code", "n"])

    return count_grams


def _range(words: tuple[str, ...], ranges: int) -> int:
    """The range of a sequence of a language and words: that of its first two words."""
    return zlib.crc32("\t".join(words[:3]).encode()) % ranges


def _rows(automata: Iterable[tuple[int, CountAutomaton]]) -> Iterator[pa.RecordBatch]:
    for number, automaton in automata:
        row = {"range": number, **automaton.columns()}
        types = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row.values(), types, strict=True)], list(row)
        )


def _automata(counts: dict[tuple[str, ...], int], ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    dealt = defaultdict(list)
    for words in sorted(counts):
        dealt[_range(words, ranges)].append((words, counts[words]))
    for number, own in dealt.items():
        yield number, CountAutomaton.build(own)


def _sequences(filters: list[np.ndarray], longest: int, ranges: int):
    """Automata of the shard's sequences: a frequent pair, and on as long as triples are."""

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, ...]] = Counter()
        for words in _blocks(batches):
            (_, pair, triple, _), _ = _grams(words, filters)
            more, size = pair.copy(), pair.astype(np.int64)
            for step in range(longest - 2):
                more &= np.append(triple[step:], np.zeros(step, bool))[: len(triple)]
                size += more
            at = np.flatnonzero(pair)
            # Bytes from the first word to the last; what separates words varies.
            found = pa.table({
                "lang": pa.array(words.lang[at]),
                "text": arrays.pieces(words.buf, words.starts[at], words.ends[at + size[at]]),
            }).group_by(["lang", "text"]).aggregate([([], "count_all")])
            langs = words.langs.to_pylist()
            for lang, text, n in zip(*(found[c].to_pylist() for c in ("lang", "text", "count_all")), strict=True):
                counts[langs[lang], *text.decode().replace("\t", " ").split(" ")] += n
            if len(counts) >= SHARD:
                yield from _rows(_automata(_tidy(counts), ranges))
                counts = Counter()
        yield from _rows(_automata(_tidy(counts), ranges))

    return sequences


def _tidy(counts: Counter[tuple[str, ...]]) -> Counter[tuple[str, ...]]:
    """Counts without the empty words that repeated separators leave."""
    tidy: Counter[tuple[str, ...]] = Counter()
    for (lang, *words), n in counts.items():
        tidy[lang, *filter(None, words)] += n
    return tidy


def _single_words(ranges: int):
    """Automata of counted words. An empty word ends each, so that it is no beginning of others."""

    def single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("lang", "word", "n"))
            counts = {(lang, word, ""): n for lang, word, n in zip(*columns, strict=True)}
            yield from _rows(_automata(counts, ranges))

    return single_words


def _united(least: int):
    """One automaton per range, of the sequences counted `least` times as a beginning."""

    def finish(number: int, parts: list[CountAutomaton]) -> Iterator[pa.RecordBatch]:
        found = CountAutomaton.union(parts).prefixes(least)
        # Without the beginnings that are no more than a language and a word.
        yield from _rows([(number, CountAutomaton.build(x for x in found if len(x[0]) > 2))])

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, []
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["range"] != number:
                    if parts:
                        yield from finish(number, parts)
                    number, parts = row["range"], []
                parts.append(CountAutomaton.from_columns(row))
                if len(parts) == FAN_IN:
                    parts = [CountAutomaton.union(parts)]
        if parts:
            yield from finish(number, parts)

    return united


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequences of two words or more in the automata."""
    for batch in batches:
        for k in range(batch.num_rows):
            automaton = CountAutomaton.from_columns(batch.slice(k, 1).to_pylist()[0])
            found = [x for x in automaton.items() if x[0][-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for (lang, *_), _ in found], pa.string()),
                    pa.array([words for (_, *words), _ in found], pa.list_(pa.string())),
                    pa.array([n for _, n in found], pa.int64()),
                ],
                ["lang", "words", "a"],
            )


def _look_up(wanted: pa.Table, automata: pa.Table) -> pa.Table:
    """Counts of the parts wanted from one range."""
    parts = zip(wanted["lang"].to_pylist(), wanted["part"].to_pylist(), strict=True)
    keys = sorted((lang, *part.split(" "), *([] if " " in part else [""])) for lang, part in parts)
    request = CountAutomaton.build((key, 1) for key in keys)
    found = [x for row in automata.to_pylist() for x in CountAutomaton.from_columns(row).compose(request)]
    return pa.table({
        "lang": pa.array([key[0] for key, _ in found], pa.string()),
        "part": pa.array([" ".join(filter(None, key[1:])) for key, _ in found], pa.string()),
        "f": pa.array([n for _, n in found], pa.int64()),
    })


def _part_range(lang: Column, words: Column, ranges: int) -> Column:
    """As `_range`, for a part in a column; a part of one word has an empty second one."""
    first = F.concat_ws("\t", lang, words[0], F.coalesce(F.get(words, F.lit(1)), F.lit("")))
    return (F.crc32(first.cast("binary")) % ranges).cast("int")


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 100,
    longest: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words by how much they hold together.

    A-Z are lower-cased. Pieces end at `.,;:!?` and line breaks; words are separated by spaces
    and tabs. A phrase found `a` times, cut in two parts found `l` and `r` times, scores
    floor(1000 * a * n / (l * r)) where `n` counts the language's words. Its lowest-scoring cut
    counts, the first of several. Phrases found fewer than `least` times are left out, and so
    are those that only ever stand in one longer phrase.

    Returns lang, rank (from 1; ties by count, then by phrase), phrase, a, l, r, n and score.
    A null language is `und`, a null text has no words. All counts are exact.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    counted = texts.mapInArrow(_count_words, "lang string, word string, code long, n long")
    counted = materialize(
        counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | F.col("word").isNull())
    )
    words = counted.where("word IS NOT NULL")
    totals = counted.where("word IS NULL").select("lang", "n")
    if totals.count() <= BROADCAST_LANGUAGES:
        totals = F.broadcast(totals)
    filters = [_frequent_bits(words)]
    for _ in ("pairs", "triples"):
        grams = texts.mapInArrow(_count_grams(filters), "code long, n long")
        grams = grams.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        filters.append(_frequent_bits(grams))

    schema = f"range int, {COLUMNS}"
    shards = texts.mapInArrow(_sequences(filters, longest, ranges), schema)
    shards = shards.union(words.mapInArrow(_single_words(ranges), schema))
    united = materialize(
        shards.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(_united(least), schema)
    )
    phrases = materialize(united.mapInArrow(_phrases, "lang string, words array<string>, a long"))

    size = F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first, rest = F.slice("words", 1, F.col("k")), F.slice("words", F.col("k") + 1, size)
    sides = cuts.select("lang", "words", "a", "k", F.inline(F.array(
        F.struct(F.lit("l").alias("side"), first.alias("own")), F.struct(F.lit("r").alias("side"), rest.alias("own")),
    ))).withColumn("part", F.array_join("own", " "))
    wanted = sides.select("lang", "part", _part_range(F.col("lang"), F.col("own"), ranges).alias("range"))
    found = wanted.distinct().groupBy("range").cogroup(united.groupBy("range")).applyInArrow(
        _look_up, "lang string, part string, f long"
    )
    sides = materialize(sides.drop("own").join(found, ["lang", "part"]))

    # A phrase whose every occurrence stands in one longer phrase says nothing of its own.
    inner = sides.where((F.col("f") == F.col("a")) & (
        ((F.col("side") == "l") & (F.col("k") == size - 1)) | ((F.col("side") == "r") & (F.col("k") == 1))
    )).select("lang", F.col("part").alias("phrase")).distinct()
    # Products may pass 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(38,0)) * n) DIV (CAST(l AS DECIMAL(38,0)) * r)")
    scored = (
        sides.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "k")
        .agg(*[F.max(F.when(F.col("side") == s, F.col("f"))).alias(s) for s in ("l", "r")])
        .join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .join(inner, ["lang", "phrase"], "left_anti")
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    ranked = ordered_positions(scored, order, partition_by=("lang",), name="rank")
    return ranked.where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
