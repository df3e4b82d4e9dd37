"""Batch signal jobs over a folder of topic logs and the sentiment lexicon.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a lazy DataFrame; nothing is collected except
the size-checked lexicon.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lexicon as lex
from tidemark.operators import sentiment, windows
from tidemark.session import run_dir
from tidemark.sources import topics
from tidemark.sources.tables import read_table, spread

QUOTE_COLUMNS = ("msg_id", "publish_ts", "ticker", "timestamp", "open", "high", "low", "close", "volume", "momentum_pct")
NEWS_COLUMNS = ("msg_id", "publish_ts", "ticker", "timestamp", "headline", "summary", "publisher", "link")
SCORED_COLUMNS = ("msg_id", "ticker", "timestamp", "headline", "compound", "label")


def merged_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """term, valence, source: the base lexicon overlaid with the finance terms."""
    return lex.lexicon_overlay(read_table(spark, folder, "lexicon_entries"))


def lexicon_terms(spark: SparkSession, folder: str) -> lex.Lexicon | lex.LexiconTable:
    return lex.open_lexicon(merged_lexicon(spark, folder))


def decoded_quotes(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return topics.decode_quotes(spread(read_table(spark, folder, "quote_messages"), "msg_id"), *fields)


def decoded_news(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return topics.decode_news(spread(read_table(spark, folder, "news_messages"), "msg_id"), *fields)


def decode_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote record decoded into typed columns, bad records included."""
    return decoded_quotes(spark, folder).select(*QUOTE_COLUMNS)


def decode_news_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every news record decoded into typed columns, bad records included."""
    return decoded_news(spark, folder).select(*NEWS_COLUMNS)


def scored_news(spark: SparkSession, folder: str, match_phrases: bool = False, shares: bool = False) -> DataFrame:
    """Decoded news with ``compound`` and ``label`` of the headline."""
    return sentiment.score_text(
        decoded_news(spark, folder), "headline", lexicon_terms(spark, folder), match_phrases=match_phrases, shares=shares
    )


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """msg_id, ticker, timestamp, headline, compound, label for every news record."""
    return scored_news(spark, folder).select(*SCORED_COLUMNS)


def score_headlines_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """As score_headlines, with multi-word lexicon terms matched as one token."""
    return scored_news(spark, folder, match_phrases=True).select(*SCORED_COLUMNS)


def sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, negative and neutral shares of each headline next to its compound."""
    return scored_news(spark, folder, shares=True).select(
        "msg_id", "ticker", "timestamp", "headline", "compound", "positive", "negative", "neutral", "label"
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, compound, label: every document scored whole with the headline rules."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    return sentiment.score_text(docs, "text", lexicon_terms(spark, folder)).select("doc_id", "compound", "label")


# Words of the price-direction scorer.
UP_WORDS = frozenset("beats climbs gains higher jumps raises rallies record rises soars surges tops up".split())
DOWN_WORDS = frozenset("cuts down drops falls lower misses plunges probe recall sinks slides slumps warns".split())


def price_direction_scorer():
    """A scorer that needs no lexicon: it weighs words for rising against words for falling prices."""

    def score(text: str) -> float:
        words = re.findall(r"[a-z]+", text.lower())
        up, down = (sum(w in side for w in words) for side in (UP_WORDS, DOWN_WORDS))
        return (up - down) / (up + down) if up + down else 0.0

    return score


def score_with_scorer(spark: SparkSession, folder: str, scorer_factory=price_direction_scorer) -> DataFrame:
    """Headlines scored by a scorer of the caller's in place of the lexicon rules."""
    scored = sentiment.score_with(decoded_news(spark, folder), "headline", scorer_factory)
    return scored.select(*SCORED_COLUMNS)


def lexicon_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """term, valence, source: one row per term, finance entries winning."""
    return merged_lexicon(spark, folder)


def _news_windows(spark: SparkSession, folder: str):
    news = decoded_news(spark, folder, "ticker", "timestamp", "headline")
    return windows.sentiment_windows(sentiment.score_text(news, "headline", lexicon_terms(spark, folder)))


def _quote_windows(spark: SparkSession, folder: str):
    quotes = decoded_quotes(spark, folder, "ticker", "timestamp", "close", "momentum_pct")
    return windows.price_windows(quotes, tie_breaker="msg_id")


def window_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean headline sentiment per ticker over 5-minute windows sliding by 1 minute."""
    return windows.flatten_window(_news_windows(spark, folder))


def window_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Last close and mean momentum per ticker over the same windows."""
    return windows.flatten_window(_quote_windows(spark, folder))


def _fused(spark: SparkSession, folder: str) -> DataFrame:
    return windows.fuse(_news_windows(spark, folder), _quote_windows(spark, folder))


def fused_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed sentiment paired with windowed prices for the same ticker and window."""
    return windows.flatten_window(_fused(spark, folder)).select(*windows.INSIGHT_COLUMNS[:-1])


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """ticker, window_start, score for each fused window."""
    return windows.with_score(windows.flatten_window(_fused(spark, folder))).select("ticker", "window_start", "score")


def composite_signal(spark: SparkSession, folder: str) -> DataFrame:
    """ticker, window_start, signal for each fused window."""
    return windows.to_insights(_fused(spark, folder)).select("ticker", "window_start", "signal")


def insights(spark: SparkSession, folder: str) -> DataFrame:
    """The batch insight table over the quote and news topic logs."""
    return windows.to_insights(_fused(spark, folder))


def quarantine_messages(
    spark: SparkSession, folder: str, table: str, decoder, out: str | None = None
) -> DataFrame:
    """Write failing records of ``table`` (raw bytes and reason) to a quarantine
    folder and return msg_id, publish_ts, reason read back from it."""
    _, failing = topics.split_quarantine(read_table(spark, folder, table), decoder)
    path = out or run_dir(spark, f"quarantine-{table}")
    failing.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("msg_id", "publish_ts", "reason")


def quarantine_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quote records that cannot be placed in any window, with the reason."""
    return quarantine_messages(spark, folder, "quote_messages", topics.decode_quotes)


def quarantine_news_messages(spark: SparkSession, folder: str) -> DataFrame:
    """News records that cannot be placed in any window, with the reason."""
    return quarantine_messages(spark, folder, "news_messages", topics.decode_news)



# SQL (DuckDB) stating the merged lexicon, over a view named lexicon_entries.
LEXICON_OVERLAY_SQL = """
SELECT term, valence, source FROM (
  SELECT term, valence, source,
         row_number() OVER (PARTITION BY term ORDER BY CASE WHEN source = 'finance' THEN 0 ELSE 1 END) AS rn
  FROM lexicon_entries WHERE source IN ('base', 'finance')
) WHERE rn = 1
"""
