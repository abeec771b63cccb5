"""Duplicate removal against brute force; all texts are made up for the tests."""

import random
import re

import pytest

from spclens.llm.near_dedup import drop_near_duplicates, near_duplicates
from spclens.llm.rows import bound_batches
from spclens.llm.substring_dedup import remove_repeated_passages
from spclens.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, minimiser string, row int"


def made_up_rows(seed=5):
    """Random texts with shared passages, copies, one-word runs and odd values."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 5)))
    passage = [word() for _ in range(60)]
    rows = []
    for number in range(60):
        words = [word() for _ in range(draw.randint(0, 90))]
        if number % 3 == 0:
            start = draw.randint(0, 25)
            words[10:10] = passage[start : start + draw.randint(10, 35)]
        rows.append((number * 3 + 1, draw.choice([" ", "\n", " \t "]).join(words), "x", number))
    rows += [(500 + k, rows[4][1], None, k) for k in range(4)]
    rows += [(600, "da " * 400, "", None), (601, "", "", 1), (602, None, "", 1), (603, " \n", "", 1)]
    return rows


def later_windows(rows, units, size):
    """Per id the units and which of them a window that starts earlier too covers."""
    seen, found = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        items = units(text or "")
        gone = [False] * len(items)
        for start in range(len(items) - size + 1):
            window = tuple(items[start : start + size])
            if window in seen:
                gone[start : start + size] = [True] * size
            seen.add(window)
        found[doc] = items, gone
    return found


def test_passages_match_brute_force(spark):
    rows = made_up_rows()
    want = later_windows(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 20)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "text", "minimiser", "row", "n_words", "n_removed"]
    for row in got.collect():
        words, gone = want[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone)), row.doc_id
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == kept
        assert (row.text is None) == (row.doc_id == 602)


def test_strings_match_brute_force(spark):
    rows = made_up_rows(6)
    want = later_windows(rows, lambda t: list(t.encode()), 100)
    for row in remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect():
        data, gone = want[row.doc_id]
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert bytes(row.kept) == kept


def test_rows_that_share_an_id_are_not_earlier_than_each_other(spark):
    text = " ".join(f"w{k}" for k in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (None, "a"), (2, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect()}
    assert got == {(1, 0), (None, 0), (2, 40)}


def brute_force_groups(rows, shingle, percent):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        starts = range(max(1, len(words) - shingle + 1)) if words else ()
        sets[doc] = {tuple(words[k : k + shingle]) for k in starts}
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    return sets, group


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    base = [f"w{draw.randint(0, 999)}" for _ in range(150)]
    rows = made_up_rows(8)
    for number in range(40):
        words = list(base)
        for _ in range(number % 6):
            words[draw.randrange(150)] = "changed"
        rows.append((1000 + number, " ".join(words), "", number))
    sets, group = brute_force_groups(rows, 4, 80)
    df = spark.createDataFrame(rows, SCHEMA)
    for row in near_duplicates(df, shingle=4).collect():
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == group[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)


def test_rows_that_share_an_id_keep_their_own_links(spark):
    """Rows 9 and 12 are near copies of two different texts that share the id 4."""
    one, two = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(4, one), (4, two), (9, one + " more"), (12, two + " more"), (13, "alone in here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert found == {(4, 4, True), (9, 4, False), (12, 4, False), (13, 13, True)}


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "one two three"), (4, "one two three"), (4, "one two three"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_near_duplicates(df).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "one two three"), (5, ""), (6, "")]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_batches_are_bounded_by_bytes_unless_the_session_sets_a_bound(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(name)
    try:
        bound_batches(spark, "100000")
        texts = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 10000) AS text")
        count = lambda batches: (b.slice(0, 1) for b in batches)
        assert texts.mapInArrow(count, "text string").count() >= 20
        bound_batches(spark, "5m")
        assert spark.conf.get(name) == "100000"
    finally:
        spark.conf.unset(name)
