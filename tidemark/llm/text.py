"""Column expressions on document texts shared by the corpus operators.

A word is a run of characters other than ASCII white space. Null texts count
as empty wherever these expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
#: Words of a block in which distinct words are counted.
BLOCK = 200


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh subfolder of the cluster's shared folder and
    read it back: later jobs start from the files, also when an executor that
    computed some of the rows is gone."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however
    often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words(text: Column) -> Column:
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def distinct_share(tokens: Column) -> Column:
    """Mean share of distinct words in the successive ``BLOCK``-word blocks of
    a text, null without words. Blocks of one length tell repetition alike in
    short and long texts; the last one ends with the text and may overlap the
    one before."""
    n = F.size(tokens)
    last = F.greatest(n - BLOCK, F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(BLOCK))
    distinct = F.transform(starts, lambda i: F.size(F.array_distinct(F.slice(tokens, F.least(i, last) + 1, BLOCK))))
    total = F.aggregate(distinct, F.lit(0).cast("long"), lambda a, x: a + x)
    return total / F.nullif(F.size(starts) * F.least(n, F.lit(BLOCK)), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(whole(text))).cast("long")
