"""Batch ingestion jobs: raw API captures to quote and news records.

``quote_ingest`` and ``news_ingest`` are the two publishing jobs: they read
the raw captures with fixed schemas, build the records and write them to a
topic sink (a broker topic, or a folder of the same key/value shape).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.signals import momentum_pct
from tidemark.operators import articles, quotes, sentiment, windows
from tidemark.plans.signals import insights, lexicon_terms
from tidemark.session import run_dir
from tidemark.sources import sinks
from tidemark.sources.tables import read_table, spread


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_polls")


def _prev(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prev_closes")


def watchlist_tickers(spark: SparkSession, folder: str, watchlist_id: int | None = None) -> DataFrame:
    """watchlist_id, position, ticker of one configured watchlist ('default' if no id)."""
    return quotes.watchlist_tickers(read_table(spark, folder, "watchlists"), watchlist_id)


def watchlist_filter(spark: SparkSession, folder: str, watchlist_id: int | None = None) -> DataFrame:
    """Bar rows whose ticker is on the watchlist, matched exactly."""
    items = watchlist_tickers(spark, folder, watchlist_id)
    return quotes.filter_watchlist(_bars(spark, folder), items)


def complete_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with all prices and the volume present."""
    return quotes.complete_bars(_bars(spark, folder))


def latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete bar of each (ticker, poll)."""
    return quotes.latest_bar(_bars(spark, folder))


def previous_close_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """ticker, poll_ts, close, prev_close for each latest bar."""
    joined = quotes.with_previous_close(quotes.latest_bar(_bars(spark, folder)), _prev(spark, folder))
    return joined.select("ticker", "poll_ts", "close", "prev_close")


def quote_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """ticker, poll_ts, momentum_pct of each latest bar against its previous close."""
    joined = previous_close_lookup(spark, folder)
    return joined.select("ticker", "poll_ts", momentum_pct("close", "prev_close").alias("momentum_pct"))


def quote_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Quote records, one per ticker and poll, from raw bars and previous closes."""
    return quotes.quote_snapshots(_bars(spark, folder), _prev(spark, folder))


def quote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed quote records of the snapshots."""
    return sinks.encode_quotes(quote_snapshots(spark, folder))


def quote_ingest(spark: SparkSession, folder: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    """Publish the quote records to the quote topic; returns what the sink holds."""
    sink = sink or sinks.TopicSink("parquet", run_dir(spark, "quote-topic"))
    sink.write_batch(quote_records(spark, folder))
    return sink.read(spark)


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "article_polls"), "fetch_id")


def normalize_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw article of either layout flattened to headline, summary, publisher, link."""
    return articles.normalize_articles(_polls(spark, folder))


def article_uid(spark: SparkSession, folder: str) -> DataFrame:
    """fetch_id, uid of every sighted article."""
    return normalize_articles(spark, folder).select("fetch_id", "uid")


def quarantine_article_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw article rows whose payload is not a JSON object, with the reason."""
    return articles.quarantine_article_payloads(_polls(spark, folder))


def dedup_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The first sighting of every article across all polls and tickers."""
    return articles.dedup_articles(normalize_articles(spark, folder))


def dedup_articles_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The first sighting of every article under each ticker that lists it."""
    return articles.dedup_articles(normalize_articles(spark, folder), per_ticker=True)


def encode_news_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed news records of the deduplicated articles."""
    return sinks.encode_news(dedup_articles(spark, folder))


def news_ingest(
    spark: SparkSession, folder: str, sink: sinks.TopicSink | None = None, rejected: str | None = None
) -> DataFrame:
    """Publish deduplicated news records to the news topic; returns what the sink holds.

    Payloads that are not JSON objects are appended, with the reason, to the
    Parquet table ``rejected`` (by default a new one in the shared folder).
    """
    rejected = rejected or run_dir(spark, "rejected-articles")
    quarantine_article_payloads(spark, folder).write.mode("append").parquet(rejected)
    sink = sink or sinks.TopicSink("parquet", run_dir(spark, "news-topic"))
    sink.write_batch(encode_news_records(spark, folder))
    return sink.read(spark)


def insights_from_raw_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Insight table built end to end from raw bars, previous closes and article lists."""
    news = sentiment.score_text(dedup_articles(spark, folder), "headline", lexicon_terms(spark, folder))
    return windows.insights(news, quote_snapshots(spark, folder))


def watchlist_insights(spark: SparkSession, folder: str, watchlist_id: int | None = None) -> DataFrame:
    """Insight rows of the tickers on one watchlist only."""
    items = watchlist_tickers(spark, folder, watchlist_id)
    return quotes.filter_watchlist(insights(spark, folder), items)



# SQL (DuckDB) stating what the bar and article jobs return, over
# views named like the input tables. Timestamps are given as UTC wall time.

# NaN is tested on the text form: DuckDB's isnan() does not flag the NaN
# values of these files.
COMPLETE_BARS_SQL = """
SELECT ticker, timezone('UTC', poll_ts) AS poll_ts, timezone('UTC', bar_ts) AS bar_ts,
       open, high, low, close, volume
FROM bar_polls
WHERE lower(CAST(open AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(high AS VARCHAR)) NOT LIKE '%nan%'
  AND lower(CAST(low AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
  AND volume IS NOT NULL
"""

LATEST_BAR_SQL = f"""
SELECT ticker, poll_ts, bar_ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, poll_ts
            ORDER BY bar_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC) AS rn
  FROM ({COMPLETE_BARS_SQL}) c
) WHERE rn = 1
"""

PREVIOUS_CLOSE_LOOKUP_SQL = f"""
WITH lb AS ({LATEST_BAR_SQL}),
pc AS (SELECT DISTINCT ticker, trade_date, prev_close FROM prev_closes)
SELECT lb.ticker, lb.poll_ts, lb.close, coalesce(pc.prev_close, lb.close) AS prev_close
FROM lb LEFT JOIN pc ON pc.ticker = lb.ticker AND pc.trade_date = CAST(lb.poll_ts AS DATE)
"""

QUOTE_MOMENTUM_SQL = f"""
SELECT ticker, poll_ts,
       CASE WHEN prev_close = 0 THEN 0.0 ELSE (close - prev_close) / prev_close * 100.0 END AS momentum_pct
FROM ({PREVIOUS_CLOSE_LOOKUP_SQL}) p
"""

QUOTE_SNAPSHOTS_SQL = f"""
WITH lb AS ({LATEST_BAR_SQL}),
pc AS (SELECT DISTINCT ticker, trade_date, prev_close FROM prev_closes),
j AS (
  SELECT lb.*, coalesce(pc.prev_close, lb.close) AS prev
  FROM lb LEFT JOIN pc ON pc.ticker = lb.ticker AND pc.trade_date = CAST(lb.poll_ts AS DATE)
)
SELECT ticker, poll_ts AS timestamp, open, high, low, close, volume,
       CASE WHEN prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100.0 END AS momentum_pct
FROM j
"""

WATCHLIST_TICKERS_SQL = """
SELECT watchlist_id, CAST(pos - 1 AS INTEGER) AS position, ticker FROM (
  SELECT watchlist_id,
         unnest(string_split(tickers, ',')) AS ticker,
         unnest(generate_series(1, len(string_split(tickers, ',')))) AS pos
  FROM watchlists WHERE name = 'default' AND tickers IS NOT NULL
)
"""

WATCHLIST_FILTER_SQL = f"""
SELECT ticker, timezone('UTC', poll_ts) AS poll_ts, timezone('UTC', bar_ts) AS bar_ts,
       open, high, low, close, volume
FROM bar_polls
WHERE ticker IN (SELECT ticker FROM ({WATCHLIST_TICKERS_SQL}) w WHERE ticker <> '')
"""

NORMALIZE_ARTICLES_SQL = """
WITH p AS (
  SELECT fetch_id, ticker, poll_ts, position, payload FROM article_polls
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), a AS (
  SELECT *, CASE WHEN json_type(payload, '$.content') = 'OBJECT' THEN json_extract(payload, '$.content')
                 ELSE json(payload) END AS art
  FROM p
), f AS (
  SELECT fetch_id, ticker, timezone('UTC', poll_ts) AS poll_ts, position,
         CASE WHEN json_type(art, '$.id') = 'VARCHAR' THEN json_extract_string(art, '$.id') END AS aid,
         coalesce(CASE WHEN json_type(art, '$.title') = 'VARCHAR' THEN json_extract_string(art, '$.title') END, '') AS headline,
         coalesce(CASE WHEN json_type(art, '$.summary') = 'VARCHAR' THEN json_extract_string(art, '$.summary') END, '') AS summary,
         coalesce(CASE WHEN json_type(art, '$.provider') = 'OBJECT' AND json_type(art, '$.provider.displayName') = 'VARCHAR'
                       THEN json_extract_string(art, '$.provider.displayName') END, 'unknown') AS publisher,
         coalesce(CASE WHEN json_type(art, '$.canonicalUrl') = 'OBJECT' AND json_type(art, '$.canonicalUrl.url') = 'VARCHAR'
                       THEN json_extract_string(art, '$.canonicalUrl.url') END, '') AS link
  FROM a
)
SELECT fetch_id, ticker, poll_ts, position,
       CASE WHEN aid IS NOT NULL AND aid <> '' THEN aid ELSE headline || ticker END AS uid,
       headline, summary, publisher, link
FROM f
"""

ARTICLE_UID_SQL = f"SELECT fetch_id, uid FROM ({NORMALIZE_ARTICLES_SQL}) n"

DEDUP_ARTICLES_SQL = f"""
SELECT uid, ticker, poll_ts AS timestamp, headline, summary, publisher, link FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY poll_ts, fetch_id) AS rn
  FROM ({NORMALIZE_ARTICLES_SQL}) n
) WHERE rn = 1
"""

DEDUP_ARTICLES_PER_TICKER_SQL = f"""
SELECT uid, ticker, poll_ts AS timestamp, headline, summary, publisher, link FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, ticker ORDER BY poll_ts, fetch_id) AS rn
  FROM ({NORMALIZE_ARTICLES_SQL}) n
) WHERE rn = 1
"""

QUARANTINE_ARTICLE_PAYLOADS_SQL = """
SELECT fetch_id, ticker, timezone('UTC', poll_ts) AS poll_ts,
       CASE WHEN payload IS NULL OR regexp_matches(payload, '^\\s*$') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM article_polls
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
"""
