"""Carrying whole input rows through jobs that work on a key and a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spclens.llm.arrays import NO_ID

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python tasks in batches of about `size`, whatever their length.

    By rows alone, a batch of long texts takes many times the memory of one of short
    texts. This sets the session's own bound, and only where it has none.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, size)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of `doc`, `copy`, `text`: the id, a hash that tells rows with a repeated id
    apart, and the text (null: empty). A null id sorts before all others."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.hash(text).alias("copy"),
        text.alias("text"),
    )


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """As `keyed`, with the other input columns in a struct `row`, so no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.hash(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("copy"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*others).alias("row"),
    )


def unpacked(rows: DataFrame, columns: list[str], text_col: str, **new: Column) -> DataFrame:
    """The input columns in their order, text included, then the new ones.

    An input column named like a new one is replaced by it.
    """
    kept = [
        (F.col("text") if c == text_col else F.col(f"row.`{c}`")).alias(c)
        for c in columns
        if c not in new
    ]
    return rows.select(*kept, *[c.alias(name) for name, c in new.items()])


def with_fields(schema: StructType, more: str) -> StructType:
    """`schema` with the columns of a DDL text added."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
