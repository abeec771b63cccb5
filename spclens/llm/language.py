"""Language identification with hyperdimensional profiles.

Every letter of any script has its own random vector of +1 and -1, drawn from a hash of its
code point. Three neighbouring letters bind into one
vector, the product of their letter vectors, each shifted by its place; a text is the sum
of these. Vectors of unrelated letter triples are nearly orthogonal, so the cosine of a
text with a language's sum tells how alike their letter triples are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays

UNKNOWN = "und"
DIMENSIONS = 512
# Letter triples bound at once.
_STEP = 1 << 15


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _drawn(points: np.ndarray) -> np.ndarray:
    """The vector of each code point, drawn from its hash; 0 stands for all that is no letter."""
    seeds = points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64)
    words = arrays.mix(arrays.mix(seeds + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _bound(triples: np.ndarray) -> np.ndarray:
    """The vector of each triple, the product of its letters' vectors shifted by their places."""
    points, place = np.unique(
        np.stack([triples >> 42, triples >> 21 & 0x1FFFFF, triples & 0x1FFFFF]), return_inverse=True
    )
    letters = _drawn(points)
    one, two = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    first, middle, last = place.reshape(3, -1)
    return (two[first] * one[middle] * letters[last]).astype(np.float32)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The sum of each text's triple vectors; zero for texts without letters.

    Triples are all neighbours whose middle is a letter, with a gap at both ends of the text.
    """
    sums = np.zeros((len(texts), DIMENSIONS))
    waiting: list[tuple[int, np.ndarray]] = []

    def add_up() -> None:
        triples, place = np.unique(np.concatenate([t for _, t in waiting]), return_inverse=True)
        vectors, at = _bound(triples), 0
        for row, own in waiting:
            seen, n = np.unique(place[at : at + len(own)], return_counts=True)
            sums[row] += n.astype(np.float32) @ vectors[seen]
            at += len(own)
        waiting.clear()

    size = 0
    for row, text in enumerate(texts):
        points = np.frombuffer((text.as_py() or "").lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.zeros(len(points) + 2, np.int64)
        codes[1:-1] = np.where(_letters()[points], points, 0)
        triples = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[codes[1:-1] > 0]
        for i in range(0, len(triples), _STEP):
            waiting.append((row, triples[i : i + _STEP]))
            size += len(waiting[-1][1])
            if size >= _STEP:
                add_up()
                size = 0
    if waiting:
        add_up()
    return sums


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their unit-length prototypes."""

    names: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of `lang` and `score`, the cosine with that language (0 to 1).

        Texts that are null or have no letter get `und` and 0. Of equal cosines the first
        language in name order wins.
        """

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            vectors = text_vectors(texts)
            lengths = np.linalg.norm(vectors, axis=1)
            known = (lengths > 0) & bool(self.names)
            cosines = vectors @ (self.prototypes if self.names else np.zeros((1, DIMENSIONS))).T
            best = cosines.argmax(axis=1)
            scores = cosines[np.arange(len(best)), best] / np.maximum(lengths, 1e-9)
            names = np.array([*self.names, UNKNOWN], object)
            return pa.StructArray.from_arrays(
                [
                    pa.array(names[np.where(known, best, len(self.names))], pa.string()),
                    pa.array(np.where(known, np.clip(scores, 0, 1), 0.0)),
                ],
                ["lang", "score"],
            )

        return predicted(text)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed text vectors of each language in a partition."""
    bundles: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        vectors = text_vectors(batch.column("text"))
        for lang in set(langs):
            bundles[lang] = bundles.get(lang, 0) + vectors[langs == lang].sum(axis=0)
    for lang, bundle in bundles.items():
        if bundle.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(bundle)],
                ["lang", "place", "value"],
            )


def fit_languages(
    texts: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Bundle all texts of each language into its prototype; rows without a language are
    left out. One vector per language reaches the driver."""
    rows = texts.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sums = rows.where("lang is not null").mapInArrow(_bundles, "lang string, place long, value double")
    bundles: dict[str, np.ndarray] = {}
    for lang, place, value in sums.groupBy("lang", "place").agg(F.sum("value")).collect():
        bundles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    names = sorted(bundles)
    vectors = np.array([bundles[name] for name in names]).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageModel(names, (vectors / np.maximum(lengths, 1e-9)).astype(np.float32))
