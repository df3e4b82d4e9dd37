"""The whole pipeline as it is deployed, from raw captures to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_PIPELINE, PipelineConfig
from tidemark.operators import articles, quotes, views
from tidemark.plans.outputs import refresh_dashboard
from tidemark.plans.signals import lexicon_terms
from tidemark.session import run_dir
from tidemark.sources import sinks
from tidemark.sources.tables import read_table, spread
from tidemark.streaming import jobs


def configured_tickers(watchlists: DataFrame, config: PipelineConfig = DEFAULT_PIPELINE) -> DataFrame:
    """The ``ticker`` items of the configured watchlist, or the configured tickers if it is not stored."""
    if watchlists.filter(F.col("name") == F.lit(config.watchlist)).isEmpty():
        return watchlists.sparkSession.createDataFrame([(t,) for t in config.tickers], "ticker string")
    return quotes.watchlist_tickers(watchlists, name=config.watchlist).select("ticker")


def run_pipeline(spark: SparkSession, folder: str, base: str, config: PipelineConfig = DEFAULT_PIPELINE) -> views.Dashboard:
    """Take the captures of ``folder`` through both topics and the insight job to the dashboard.

    Topics, history, checkpoint and dashboard lie under ``base``. Captures of
    tickers that are not configured take no part, also not in deduplication.
    """
    def topic(name: str) -> sinks.TopicSink:
        return sinks.TopicSink("parquet", f"{base}/topics/{name}")

    tickers = configured_tickers(read_table(spark, folder, "watchlists"), config)
    bars, polls = (quotes.filter_watchlist(read_table(spark, folder, t), tickers) for t in ("bar_polls", "article_polls"))
    quote_topic, news_topic, insight_topic = map(topic, (config.quotes_topic, config.news_topic, config.insights_topic))
    quote_topic.write_batch(sinks.encode_quotes(quotes.quote_snapshots(bars, read_table(spark, folder, "prev_closes"))))
    first = articles.dedup_articles(articles.normalize_articles(spread(polls, "fetch_id")))
    news_topic.write_batch(sinks.encode_news(first))

    out = jobs.InsightSinks(f"{base}/history", insight_topic)
    jobs.run_to_end(jobs.start_insights_job(
        sinks.read_records(spark, news_topic), sinks.read_records(spark, quote_topic), lexicon_terms(spark, folder), out,
        f"{base}/checkpoint", jobs.AVAILABLE_NOW, config.window, config.shuffle_partitions,
    ))
    return refresh_dashboard(insight_topic.read(spark), f"{base}/dashboard", config.dashboard_buffer)


def captures_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of the configured tickers, taken through the whole pipeline to the dashboard's cards."""
    return run_pipeline(spark, folder, run_dir(spark, "pipeline")).cards
