"""Upkeep of the insight history: daily folders, and repair from the topic logs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_WINDOW, WindowSpec
from tidemark.operators import sentiment, windows
from tidemark.operators.lexicon import Lexicon
from tidemark.operators.windows import INSIGHT_COLUMNS
from tidemark.session import run_dir
from tidemark.sources import topics
from tidemark.sources.batch_table import BatchTable, utc_day

#: Means of the same rows, added up in another order, differ by less than this.
TOLERANCE = 1e-9


def compact_history(spark: SparkSession, history: BatchTable) -> DataFrame:
    """Rewrite the batches of the history into one folder per UTC day.

    Returns the history with its ``day``. Run it once a day or so: readers
    open one folder a day instead of one a minute.
    """
    history.compact(spark)
    return history.read(spark).withColumn("day", utc_day("window_start"))


def repair_history(
    history: BatchTable, news_messages: DataFrame, quote_messages: DataFrame, lexicon: Lexicon,
    spec: WindowSpec = DEFAULT_WINDOW,
) -> list[str]:
    """Make the history agree with both topic logs; returns the days that were replaced.

    The stream leaves out records that came after their window had closed. The
    windows are worked out again from the logs, up to where the stream's
    watermark stands at their end, and compared with the history. Only days
    with a missing, doubled or different row are replaced, all in one step.
    Windows that ended before both logs begin are kept, and so are later ones,
    which the stream adds itself. Raises ``TableChanged`` if the stream wrote
    meanwhile: run it again then.
    """
    spark = news_messages.sparkSession
    at = history.snapshot(spark)
    times = topics.decode_news(news_messages, "timestamp"), topics.decode_quotes(quote_messages, "timestamp")
    spans = [d.agg(F.unix_micros(F.max("timestamp")), F.unix_micros(F.min("publish_ts"))).first() for d in times]
    if any(None in span for span in spans):
        return []
    began = F.timestamp_micros(F.lit(max(first for _, first in spans)))
    closed = F.timestamp_micros(F.lit(min(last for last, _ in spans))) - F.expr(f"INTERVAL {spec.watermark}")

    # Stored, since it is compared first and written afterwards.
    path = run_dir(spark, "expected-insights")
    news = topics.decode_news(news_messages, "ticker", "timestamp", "headline")
    quotes = topics.decode_quotes(quote_messages, *windows.QUOTE_FIELDS)
    scored = sentiment.score_text(news, "headline", lexicon)
    insights = windows.insights(scored, quotes, spec, tie_breaker="msg_id")
    insights.filter(F.col("window_end") <= closed).write.mode("errorifexists").parquet(path)
    expected = spark.read.parquet(path)

    held = history.read(spark, at=at)
    days = sorted(str(r[0]) for r in _different_days(held.filter(F.col("window_end") <= closed), expected, began).collect())
    if days:
        chosen = utc_day("window_start").cast("string").isin(*days)
        earlier = held.filter(F.col("window_end") <= began).join(expected, ["ticker", "window_start"], "left_anti")
        later = held.filter(F.col("window_end") > closed)
        rows = reduce(DataFrame.unionByName, [expected, earlier, later]).filter(chosen)
        history.replace_days(rows.select(*INSIGHT_COLUMNS), days, at)
    return days


def _different_days(held: DataFrame, expected: DataFrame, began: Column) -> DataFrame:
    """The days on which ``held`` is not ``expected``, row for row."""
    keys, values = ["ticker", "window_start"], INSIGHT_COLUMNS[2:]
    counted = held.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(f"held_{c}") for c in values])
    both = expected.withColumn("_expected", F.lit(True)).join(counted, keys, "full")
    numbers = {"avg_sentiment", "last_close", "avg_momentum_pct"}
    other = reduce(or_, [~_same(F.col(c), F.col(f"held_{c}"), c in numbers) for c in values])
    contradicted = (
        F.when(F.col("_expected").isNull(), F.col("held_window_end") > began)
        .when(F.col("_n").isNull() | (F.col("_n") > 1), F.lit(True))
        .otherwise(other)
    )
    return both.filter(contradicted).select(utc_day("window_start")).distinct()


def _same(a: Column, b: Column, number: bool) -> Column:
    if not number:
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.abs(a), F.lit(1.0))
    return a.eqNullSafe(b) | F.coalesce(close & ~F.isnan(a) & ~F.isnan(b), F.lit(False))
