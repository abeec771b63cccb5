"""Corpus jobs over a folder of tables: each reads its tables and returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spclens.llm.archives import read_archives, write_archives
from spclens.llm.centroids import cluster_vectors
from spclens.llm.decontamination import find_benchmark_passages
from spclens.llm.extraction import extract_main_text
from spclens.llm.fingerprints import compare_with_edits
from spclens.llm.language import fit_languages
from spclens.llm.mixing import mix_sources
from spclens.llm.near_dedup import near_duplicates
from spclens.llm.phrases import mine_phrases
from spclens.llm.quality import QualityModel, fit_quality, statistics
from spclens.llm.simhash import simhash_groups
from spclens.llm.substring_dedup import remove_repeated_passages
from spclens.llm.suffix_dedup import remove_repeated_strings
from spclens.session import materialize, new_work_folder

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of all training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once 20-word passages stand only where they come first."""
    rows = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, and how many of its words they cover."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, folder: str, rows: DataFrame) -> QualityModel:
    """The quality classifier, fitted to the labelled documents that aren't held out.

    `rows` have `doc_id` and `statistics`.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("label").isin(0, 1))
    return fit_quality(rows.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score from 0 to 1 for each document."""
    docs = read_table(spark, folder, "documents")
    rows = materialize(docs.select("doc_id", statistics(F.col("text")).alias("statistics")))
    score = quality_model(spark, folder, rows).score(F.col("statistics")).alias("score")
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = model.predict(F.col("text")).alias("found")
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found)
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    rows = mix_sources(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document once 100-byte strings stand only where they come first."""
    rows = remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through packaged web archives."""
    archives = new_work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).drop("url", "payload", "record_id", "refers_to_id")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to an edited copy's and to the next one's."""
    rows = compare_with_edits(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    rows = extract_main_text(read_table(spark, folder, "pages"))
    text = F.col("main_text").alias("text")
    return rows.select("page_id", "url", text, F.length("main_text").cast("long").alias("n_chars"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash_groups(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector and a digest of the cluster's centroid."""
    rows = cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return rows.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words hold together most."""
    return mine_phrases(read_table(spark, folder, "documents"))
