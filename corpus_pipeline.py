"""Prepare a document corpus for language-model training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``. ``folder`` holds the tables that a stage
needs besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, jobs, mixing, near_dedup, quality
from tidemark.llm.text import documents, stored
from tidemark.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, labels, F.col("source"), F.col("lang"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, run_dir(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, text`` and each row's ``position``. The mix is written in
    training order, but Spark reads files in another, so the position is the
    row's place in the files: sorting by it gives the training order."""
    name = F.col("_metadata.file_name")
    position = F.struct(
        # Part numbers have more than five digits in tables of many files.
        F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("part"),
        name.alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    # Encoding passes the key of a row through as it is.
    encoded = jobs.round_trip(docs.select(F.struct("doc_id", position.alias("position")).alias("doc_id"), "text"))
    return encoded.select("doc_id.doc_id", "ids", "text", "doc_id.position")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the corpus that all stages leave. Sorting by ``position``
    gives the training order."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
