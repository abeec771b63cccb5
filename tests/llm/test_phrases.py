"""Phrase mining and its automata against plain Python over made-up texts."""

import random
import re
from collections import Counter

import pytest

from spclens.llm.automata import CountAutomaton
from spclens.llm.phrases import mine_phrases


def plain(rows, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    phrases = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    found = []
    for (lang, *words), a in phrases.items():
        held = any(
            b >= a and len(other) > len(words) and tuple(words) in
            {tuple(other[i : i + len(words)]) for i in range(len(other))}
            for (tongue, *other), b in phrases.items() if tongue == lang
        )
        if not held:
            n = totals[lang]
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    ranked, places = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        places[lang] += 1
        if places[lang] <= top:
            ranked.append((lang, places[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.mark.parametrize("top", [2000, 9])
def test_phrases_equal_brute_force(spark, top):
    rng = random.Random(12)
    common = ["of the", "New York City", "a b a b", "été  à\tla", "one, two", "x y z v w u"]
    rows = []
    for _ in range(400):
        parts = rng.choices([*common, "of", "the", "a", "b", "rare%d" % rng.randrange(900)], k=30)
        rows.append((rng.choice([" ", " ", "  ", "\t"]).join(parts), rng.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", "de"), ("the " * 3000, "en"), ("same words here. " * 60, "nl")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = sorted(map(tuple, mine_phrases(docs, least=25, top=top).collect()))
    expected = plain(rows, 25, top)
    assert len(expected) > 20
    assert found == sorted(expected)


def test_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert mine_phrases(spark.createDataFrame([("a b c", None)], "text string, lang string")).collect() == []


def test_automata_add_share_and_compose():
    rng = random.Random(1)
    shards = [Counter(tuple(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(80)) for _ in range(5)]
    parts = [CountAutomaton.build(sorted(s.items())) for s in shards]
    total = sum(shards, Counter())
    whole = CountAutomaton.union(parts)
    assert dict(whole.items()) == total
    assert [w for w, _ in whole.items()] == sorted(total)
    begins = Counter()
    for words, n in total.items():
        begins.update({words[:i]: n for i in range(len(words) + 1)})
    assert dict(whole.prefixes(9)) == {w: n for w, n in begins.items() if n >= 9}
    row = {k: list(v) if k == "names" else v.tolist() for k, v in whole.columns().items()}
    assert CountAutomaton.from_columns(row) == whole
    wanted = [("a",), ("a", "b"), ("b", "x"), ("c", "c")]
    assert dict(whole.compose(CountAutomaton.build((w, 1) for w in wanted))) == {
        w: total[w] for w in wanted if total[w]}
    alike = CountAutomaton.build([(("a", "z"), 1), (("b", "z"), 1)])
    assert len(alike.states) == 3
