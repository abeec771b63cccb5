"""SimHash groups against plain Python over made-up texts."""

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from spclens.llm.simhash import RADIUS, close_fingerprints, covering_masks, simhash_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= RADIUS:
            group[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_any_two_bits_are_left_out_by_a_mask():
    masks = covering_masks()
    assert all(30 <= m.bit_count() <= 40 for m in masks)
    for a, b in itertools.product(range(64), repeat=2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(50)] + ["Élan", "ÀB", "Cat", " "]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 900]))
        texts.append(rng.choice([" ", "\n\t"]).join(words))
        texts.append(" ".join([*words, "more"]))
    texts += [None, "", " \x0b ", "one", "ONE", "one", texts[5], "x" * 300_000]
    rows = list(enumerate(texts, 100)) + [(100, "one more text"), (None, "one"), (None, "alone here")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id long, text string, print string")
    found = simhash_groups(docs.repartition(5)).collect()

    group = components({fingerprint(t) for _, t in rows})
    expected = []
    for i, text in rows:
        own = fingerprint(text)
        ids = [j for j, t in rows if j is not None and group[fingerprint(t)] == group[own]]
        least = min(ids, default=None)
        expected.append((i, f"{own:016x}", least, i is not None and i == least))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert len({r["component_id"] for r in found}) < len({r["fingerprint"] for r in found})
    assert simhash_groups(docs.where("false")).collect() == []


def test_crowded_buckets_lose_no_link(spark):
    """Made-up fingerprints that differ from a few centres in up to four bits."""
    rng = random.Random(9)
    prints = set()
    for centre in (0, 2**63 - 1, rng.getrandbits(64)):
        for _ in range(400):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    back = {s: p for p, s in signed.items()}
    frame = spark.createDataFrame([(s,) for s in back], "print long")
    links = [(back[r["a"]], back[r["b"]]) for r in close_fingerprints(frame).collect()]
    assert all((a ^ b).bit_count() <= RADIUS for a, b in links)
    group = {p: p for p in prints}
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    expected = components(prints)
    assert len(set(group.values())) == len(set(expected.values()))


def test_hash_is_the_one_of_spark(spark):
    text = "ab cd éf"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % 2**64 == \
        xxhash.xxh64_intdigest(text.encode(), 42)
