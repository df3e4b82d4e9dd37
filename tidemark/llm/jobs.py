"""Corpus jobs over a folder of tables.

Each function takes (spark, folder), reads ``<folder>/documents.parquet`` and
returns one row per document with the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language_model, mixing, near_dedup, packed_ids, phrases, pieces, quality, repeats, rule_voting
from tidemark.llm.text import documents
from tidemark.session import run_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece tokens of each document."""
    return pieces.count_pieces(documents(spark, folder), pieces.load_vocabulary(tokenizer_file(PIECE_MODEL)))


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, with its source as
    host and its language as the path below it."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return quality.classify_quality(documents(spark, folder), labels, F.col("source"), F.col("lang"))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, whether the text fails the two plain
    limits, and whether it is kept: within the limits and more likely good
    than bad by the rules' votes."""
    judged = rule_voting.judge_quality(documents(spark, folder))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *(F.col(c).cast("long").alias(c) for c in counts),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, when, and where they
    stand in the training order."""
    return mixing.plan_mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "positions", "starts"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts, from a new index."""
    docs = documents(spark, folder)
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "digest-index"), exact_dedup.buckets_for(docs.count()))
    return exact_dedup.resolve(docs, index)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text decoded from them."""
    return round_trip(documents(spark, folder))


def round_trip(docs: DataFrame) -> DataFrame:
    vocabulary = pieces.load_vocabulary(tokenizer_file(PIECE_MODEL))
    return pieces.encode_and_decode(docs, vocabulary)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of all documents written to shard files, and each
    document's place, length and checksum as read back from them."""
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as file:
        tokenizer_json = file.read()
    shards = packed_ids.write_shards(documents(spark, folder), run_dir(spark, "token-ids"), tokenizer_json)
    return packed_ids.read_documents(shards)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many repeat an earlier passage, and the
    digest of the text that is left."""
    cleaned = repeats.remove_repeats(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of each document, with a document found similar to it."""
    return near_dedup.near_copies(documents(spark, folder))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a model that learns from six
    sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return language_model.score_documents(documents(spark, folder), held_out)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(documents(spark, folder))
