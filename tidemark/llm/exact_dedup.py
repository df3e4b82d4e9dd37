"""Exact deduplication of documents against a persistent digest index.

Two texts are equal when they are identical after all ASCII white space is
deleted. The index holds one row per distinct text, bucketed and sorted by the
SHA-256 digest, so a new batch finds its known texts by a sort-merge anti-join
that leaves the index where it is, and appends only what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import WHITE_SPACE, stored, whole, without


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without its white space."""
    return F.sha2(without(whole(text), WHITE_SPACE), 256)


#: Texts for which one more bucket is worth it; a task reads one bucket.
BUCKET_TEXTS = 1_000_000


def buckets_for(texts: int) -> int:
    """Buckets of an index that is expected to hold this many texts."""
    return max(64, -(-texts // BUCKET_TEXTS))


class DigestIndex:
    """Distinct texts seen so far: ``text_sha256`` and ``keep_id``, the id of
    the document that stands for the text. The files at ``location`` outlive
    the session; opening the same location again continues the index (give the
    same number of buckets, from :func:`buckets_for` the texts expected in all)."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        where = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{where}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        (
            entries.select("text_sha256", "keep_id")
            .repartition(self.buckets, "text_sha256")
            .write.insertInto(self.table)
        )
        self.spark.catalog.refreshTable(self.table)


def resolve(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) which document
    keeps its text, and add the texts that are new to the index.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A text already
    in the index stays with the document that brought it; among new equal
    texts the longest original wins, then the smallest ``doc_id``; a null
    ``doc_id`` wins only over other nulls. ``group_size`` counts the rows of
    this batch with the text. Null texts equal the empty text. Rows repeated
    with one ``doc_id`` get the same decision. Running a batch twice gives the
    same decisions, as a document never loses to itself.
    """
    digests = stored(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("text_sha256"),
            F.char_length(whole(F.col("text"))).alias("n_chars"),
        ),
        "digests",
    )
    groups = digests.groupBy("text_sha256").agg(
        F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    index.append(groups.join(index.read().hint("merge"), "text_sha256", "left_anti"))
    # Stored apart from the index's buckets, so that adaptive execution can
    # split the rows of one very frequent text in the join below.
    entries = stored(
        groups.select("text_sha256", "group_size").join(index.read().hint("merge"), "text_sha256"), "texts"
    )
    return digests.join(entries, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with one row per text, its columns unchanged; texts that other
    documents brought to the index earlier are gone. Of rows that repeat both
    ``doc_id`` and text, one stays."""
    kept = (
        resolve(docs, index)
        .filter("kept")
        .select("text_sha256", _key(F.col("keep_id")).alias("key"))
        .distinct()
    )
    # Digest and id together spread the copies of a frequent text; the final
    # distinct runs on the partitions and order that the join leaves.
    rows = docs.select(
        F.struct("*").alias("row"), text_digest(F.col("text")).alias("text_sha256"), _key(F.col("doc_id")).alias("key")
    )
    return rows.join(kept, ["text_sha256", "key"]).dropDuplicates(["text_sha256", "key"]).select("row.*")


def _key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("string"), F.lit(""))
