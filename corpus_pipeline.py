"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns documents. `run` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spclens.llm.decontamination import drop_contaminated
from spclens.llm.jobs import QUALITY_THRESHOLD, quality_model, read_table
from spclens.llm.mixing import mixed
from spclens.llm.near_dedup import drop_near_duplicates
from spclens.llm.quality import statistics
from spclens.llm.rows import bound_batches
from spclens.llm.substring_dedup import remove_repeated_passages
from spclens.session import new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    bound_batches(spark)
    found = statistics(F.col("text"))
    model = quality_model(spark, folder, docs.select("doc_id", found.alias("statistics")))
    return docs.where(model.score(found) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier too; those left empty go."""
    bound_batches(spark)
    cut = remove_repeated_passages(docs)
    cut = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
    return cut.withColumn("n_chars", F.coalesce(length, "n_chars")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    bound_batches(spark)
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixed(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
