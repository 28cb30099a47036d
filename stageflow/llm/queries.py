"""Jobs over a folder of Parquet tables, one for each operator of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm import (
    contamination,
    exact_duplicates,
    fill_in_middle,
    importance,
    language,
    language_model,
    licences,
    near_duplicates,
    packing,
    similar_vectors,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for reading like those labelled as good and not toxic, with their weights."""
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return importance.resample(_table(spark, data_dir, "documents"), good, ["doc_id", "lang", "source"])


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that is a licence notice."""
    return licences.find_licences(_table(spark, data_dir, "documents"), licences.default_notices(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the share of each item found."""
    return contamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of each document when one of equal texts stays."""
    return exact_duplicates.duplicate_groups(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score_texts(_table(spark, data_dir, "documents").withColumn("held_out", held_out), "held_out")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every embedding."""
    return similar_vectors.similar_vectors(_table(spark, data_dir, "embeddings"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle, with digests of the output and of
    the text rebuilt from it."""
    rows = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))
