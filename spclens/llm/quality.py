"""A quality classifier: regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm import arrays

FEATURES = (
    "words",
    "word length",
    "capitals",
    "digits",
    "marks",
    "symbols",
    "words ending in several marks",
    "lines",
    "distinct words",
    "words equal to the one before",
)


def _class_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_CAPITALS = _class_table(bytes(range(65, 91)))
_DIGITS = _class_table(b"0123456789")
_MARKS = _class_table(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
# Marks that prose seldom has.
_SYMBOLS = _class_table(b"#$%&*+/<=>@[\\]^_`{|}~")
_LINES = _class_table(b"\n")
_NONE = np.zeros((0, len(FEATURES)))


def text_statistics(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed `FEATURES` per text; shares are taken as logarithms."""
    starts, ends, first = arrays.words(buf, offsets)
    n = np.diff(first)
    row = np.repeat(np.arange(len(n)), n)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, len(n))

    def among_bytes(table: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(table[buf]))[offsets])

    names = arrays.byte_hash(buf).of(starts, ends)
    order = np.lexsort((names, row))
    new = (np.diff(names[order]) != 0) | (np.diff(row[order]) != 0)
    distinct = np.bincount(row[order], np.append(True, new)[: len(row)], len(n))
    again = np.append(False, (np.diff(names) == 0) & (np.diff(row) == 0))[: len(row)]
    several = (ends - starts > 1) & _MARKS[buf[ends - 1]] & _MARKS[buf[np.maximum(ends - 2, 0)]]
    size = np.diff(offsets)
    some_bytes, some_words = size + 20.0, n + 5.0
    shares = [
        among_bytes(_CAPITALS) / some_bytes,
        among_bytes(_DIGITS) / some_bytes,
        among_bytes(_MARKS) / some_bytes,
        among_bytes(_SYMBOLS) / some_bytes,
        per_text(several) / some_words,
        among_bytes(_LINES) / some_bytes,
        distinct / some_words,
        per_text(again) / some_words,
    ]
    lengths = per_text((ends - starts).astype(float)) / some_words
    columns = [np.log1p(n), np.log1p(lengths), *[np.log(x + 0.002) for x in shares]]
    return np.stack(columns, axis=1)


def statistics(text: Column) -> Column:
    """The statistics of each text as an array; null counts as empty."""

    @F.arrow_udf("array<double>")
    def counted(texts: pa.Array) -> pa.Array:
        parts = [text_statistics(buf, offsets) for _, _, buf, offsets in arrays.blocks(texts)]
        places = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate([_NONE, *parts]).ravel()))

    return counted(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Mean, inverse Cholesky factor and log weight of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score_statistics(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 from the difference of the two log densities."""
        logs = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True):
            logs.append(offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def score(self, found: Column) -> Column:
        """A score from 0 to 1 for each text, from its `statistics`."""

        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            return pa.array(self.score_statistics(_matrix(column)))

        return scored(found)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class the sums of 1, x and x x' over a partition, as (label, place, value)."""
    size = len(FEATURES) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        labels = batch.column("label").to_numpy()
        x = np.column_stack([np.ones(len(labels)), _matrix(batch.column("statistics"))])
        for label in (0, 1):
            own = x[labels == label]
            sums[label] += own.T @ own
    places = np.arange(sums.size)
    yield pa.RecordBatch.from_arrays(
        [pa.array(places), pa.array(sums.ravel())], ["place", "value"]
    )


def fit_quality(
    rows: DataFrame, statistics_col: str = "statistics", label_col: str = "label",
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit the classifier to the `statistics` of labelled texts; labels are 0 or 1, others are
    left out. Join labels to statistics, not to texts, which are many times larger.

    Spark sums the moments, so only the class means and covariances reach the driver.
    Each covariance is shrunk towards the diagonal of the pooled one by `shrinkage`. A
    class without rows takes the pooled mean and covariance.
    """
    rows = rows.select(
        F.col(statistics_col).alias("statistics"), F.col(label_col).cast("int").alias("label")
    )
    sums = rows.where("label in (0, 1)").mapInArrow(_moments, "place long, value double")
    size = len(FEATURES) + 1
    moments = np.zeros(2 * size * size)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
        moments[place] = value
    moments = moments.reshape(2, size, size)
    pooled = moments.sum(axis=0)
    fitted = []
    spread = _covariance(pooled)[1].diagonal() + 1e-6
    total = pooled[0, 0]
    for own in moments:
        mean, covariance = _covariance(own if own[0, 0] else pooled)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(spread)
        lower = np.linalg.cholesky(covariance)
        weight = np.log((own[0, 0] + 1) / (total + 2)) - np.log(lower.diagonal()).sum()
        fitted.append((mean, np.linalg.inv(lower), weight))
    means, factors, offsets = (np.array(x) for x in zip(*fitted, strict=True))
    return QualityModel(means, factors, offsets)


def _covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = max(sums[0, 0], 1.0)
    mean = sums[0, 1:] / n
    return mean, sums[1:, 1:] / n - np.outer(mean, mean)
