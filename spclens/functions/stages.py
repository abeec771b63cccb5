"""Chamber names to process stages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spclens.config import CHAMBER_SUBSTRINGS, STAGE_PREFIXES
from spclens.functions.predicates import contains_any


def classify_chamber(
    col: Column, rules: Iterable[tuple[str, tuple[str, ...]]] = STAGE_PREFIXES
) -> Column:
    """Stage of a chamber by case-sensitive name prefix; null when none applies."""
    branches = None
    for stage, prefixes in rules:
        test = reduce(lambda a, b: a | b, [col.startswith(p) for p in prefixes])
        branches = F.when(test, F.lit(stage)) if branches is None else branches.when(
            test, F.lit(stage)
        )
    return branches.otherwise(F.lit(None).cast("string"))


def chamber_in_filter(col: Column, substrings: Iterable[str] = CHAMBER_SUBSTRINGS) -> Column:
    """Whether route flattening keeps the chamber; false for null."""
    return F.coalesce(contains_any(col, substrings), F.lit(False))
