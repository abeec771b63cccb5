"""Reading source tables with their declared schemas.

Two readers are offered: Parquet folders or files (the normal case at scale)
and JDBC (a table name or a bounded sub-query, read in parallel slices). Both
check the stored schema against the declared one before any data is read, and
both turn floating-point NaN into SQL null, because NaN sorts above every
number and would otherwise land in the outermost control zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from spclens.session import path_exists
from spclens.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A source's stored columns or types differ from its declared schema."""


def nan_as_null(col: Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = [
        nan_as_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise when a declared column is missing or has another type.

    Extra stored columns are allowed; column pruning never reads them.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"source {name}: " + "; ".join(problems))


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of a source under a folder: `name.parquet` if present, else `name`.

    Spark's own file system is asked, since a path without a scheme may mean the
    cluster's shared storage.
    """
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base.rstrip('/')}/{name}"


def read_parquet_source(
    spark: SparkSession, path: str, name: str, nan_to_null: bool = True
) -> DataFrame:
    """Read one Parquet source with its declared schema, NaN as null unless asked not to.

    Every read checks the stored schema against the declared one; inferring it
    reads a footer, which costs a small Spark job.
    """
    declared = SCHEMAS[name]
    stored = spark.read.parquet(path)
    check_schema(name, stored.schema, declared)
    df = stored.select(*declared.names)
    return with_nan_as_null(df) if nan_to_null else df


def read_source(spark: SparkSession, base: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """Read source `name` stored under folder `base`."""
    return read_parquet_source(spark, table_path(spark, base, name), name, nan_to_null)


def read_sources(
    spark: SparkSession, base: str, names: Iterable[str], nan_to_null: bool = True
) -> dict[str, DataFrame]:
    """Read several sources of one folder; a failed read raises before any work runs.

    Their schemas are checked at the same time, each by a small Spark job.
    """
    names = list(names)

    def read(name: str) -> DataFrame:
        return read_source(spark, base, name, nan_to_null)

    with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
        tasks = [pool.submit(inheritable_thread_target(spark)(read), name) for name in names]
        return {name: task.result() for name, task in zip(names, tasks, strict=True)}


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational table or a parenthesised sub-query with alias as source `name`.

    With `partition_column` and bounds, Spark issues `num_partitions` range
    queries in parallel instead of one serial fetch. Column names are folded to
    lower case, since many databases report upper-case names.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.load()
    raw = raw.toDF(*[c.lower() for c in raw.columns])
    declared = SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatchError(f"source {name}: missing columns {', '.join(missing)}")
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return with_nan_as_null(typed)
