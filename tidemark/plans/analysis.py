"""Reports over the topic logs: lexicon against market, watermark lag, daily figures, backtest, reasons of a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_WINDOW, TOPIC_NEWS, TOPIC_QUOTES, WindowSpec
from tidemark.functions.signals import composite_signal
from tidemark.operators import sentiment, windows
from tidemark.operators.asof import latest_before
from tidemark.operators.ranks import nearest_rank
from tidemark.plans import signals
from tidemark.session import run_dir
from tidemark.sources import sinks, topics
from tidemark.sources.batch_table import utc_day
from tidemark.sources.tables import read_table, spread

MINUTE = 60_000_000
IMPACT_SPAN = 5 * MINUTE


def _usable(price: str) -> F.Column:
    return F.col(price).isNotNull() & ~F.isnan(price)


def term_impact(news: DataFrame, quotes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """term, valence, headlines, avg_move_pct: how prices moved after headlines with each term.

    An article counts once, at its first time. Its move is the price change
    from the latest quote of the five minutes before to the latest of the five
    minutes after; articles without both, or with a price of 0 before, are left out.
    """
    placed = news.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    first = placed.groupBy("ticker", "headline", "link").agg(F.min("timestamp").alias("at")).select("ticker", "headline", "at")
    prices = quotes.filter(_usable("close")).select("ticker", "timestamp", "msg_id", "close")
    for name, moment in (("before", F.col("at")), ("after", F.timestamp_micros(F.unix_micros("at") + F.lit(IMPACT_SPAN)))):
        first = latest_before(first, prices, "ticker", moment, "timestamp", "msg_id", "close", IMPACT_SPAN, name)
    moved = first.filter(F.col("after").isNotNull() & (F.col("before") != F.lit(0.0)))
    move = ((F.col("after") - F.col("before")) / F.col("before") * F.lit(100.0)).alias("move_pct")
    found = sentiment.terms_found(moved.select("headline", move), "headline", lexicon)
    stats = found.groupBy("term").agg(F.count(F.lit(1)).alias("headlines"), F.avg("move_pct").alias("avg_move_pct"))
    return lexicon.select("term", "valence").join(stats, "term", "left").select(
        "term", "valence", F.coalesce("headlines", F.lit(0)).alias("headlines"), "avg_move_pct"
    )


def lexicon_term_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How prices moved in the five minutes after headlines with each lexicon term."""
    news = signals.decoded_news(spark, folder, "ticker", "timestamp", "headline", "link")
    quotes = signals.decoded_quotes(spark, folder, "ticker", "timestamp", "close")
    return term_impact(news, quotes, signals.merged_lexicon(spark, folder))


def watermark_lag(lags: DataFrame, delay: int) -> DataFrame:
    """Per topic and ticker: records, late_records, p99_lag_s, max_lag_s of ``lag`` in microseconds."""
    keys = ["topic", "ticker"]
    late = F.count(F.when(F.col("lag") > F.lit(delay), F.lit(1)))
    stats = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), late.alias("late_records"), F.max("lag").alias("_max"))
    return stats.join(nearest_rank(lags, keys, "lag", 99, "_p99"), keys).select(
        *keys, "records", "late_records", (F.col("_p99") / F.lit(1e6)).alias("p99_lag_s"), (F.col("_max") / F.lit(1e6)).alias("max_lag_s")
    )


def ticker_watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far event time trails publish time per topic and ticker, to size the watermark delay."""
    path = run_dir(spark, "topic-lags")
    lag = (F.unix_micros("publish_ts") - F.unix_micros("timestamp")).alias("lag")
    for topic, table in ((TOPIC_QUOTES, "quote_messages"), (TOPIC_NEWS, "news_messages")):
        placed = topics.decode_values(spread(read_table(spark, folder, table), "msg_id"), topics.PLACED_BY)
        placed = placed.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
        placed.select(F.lit(topic).alias("topic"), "ticker", lag).write.mode("append").parquet(path)
    minutes = int(DEFAULT_WINDOW.watermark.split()[0])
    return watermark_lag(spark.read.schema("topic string, ticker string, lag long").parquet(path), minutes * MINUTE)


def daily_report(scored_news: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per ticker and UTC day with news or quotes.

    An article (headline and link) counts once a day however often it was
    sent; the day's signal blends its mean sentiment with the last quote's change.
    """
    def placed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull()).withColumn("day", utc_day("timestamp"))

    keys = ["ticker", "day"]
    once = placed(scored_news).groupBy(*keys, "headline", "link").agg(F.max("compound").alias("compound"))
    news = once.groupBy(*keys).agg(F.count(F.lit(1)).alias("articles"), F.avg("compound").alias("avg_sentiment"))
    order = F.struct("timestamp", "msg_id")
    prices = placed(quotes).groupBy(*keys).agg(
        F.max(F.when(_usable("high"), F.col("high"))).alias("high"),
        F.min(F.when(_usable("low"), F.col("low"))).alias("low"),
        F.max_by("close", order).alias("last_close"),
        F.max_by("momentum_pct", order).alias("change_pct"),
    )
    return news.join(prices, keys, "full").select(
        *keys, F.coalesce("articles", F.lit(0)).alias("articles"), "avg_sentiment", "high", "low", "last_close", "change_pct",
        composite_signal("avg_sentiment", "change_pct").alias("signal"),
    )


def daily_ticker_report(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day figures per ticker: news sentiment, price range, change and signal."""
    quotes = signals.decoded_quotes(spark, folder, "ticker", "timestamp", "high", "low", "close", "momentum_pct")
    return daily_report(signals.scored_news(spark, folder), quotes)


def with_return(insights: DataFrame, price_windows: DataFrame) -> DataFrame:
    """Insights with ``return_pct``: how far the price moved in the window after each.

    NULL if there is no such window, a close is missing or the first one is 0.
    """
    exits = price_windows.select("ticker", F.col("window_start").alias("window_end"), F.col("last_close").alias("exit"))
    entry, leave = F.col("last_close"), F.col("exit")
    priced = _usable("last_close") & _usable("exit") & (entry != F.lit(0.0))
    gain = F.when(priced, (leave - entry) / entry * F.lit(100.0))
    return insights.join(exits, ["ticker", "window_end"], "left").withColumn("return_pct", gain).drop("exit")


def backtest(insights: DataFrame, price_windows: DataFrame) -> DataFrame:
    """How often, and by how much, prices moved the way each signal said in the window after it."""
    hit = (
        F.when(F.col("signal").isin("Bullish", "Strong Bullish"), F.col("return_pct") > 0)
        .when(F.col("signal").isin("Bearish", "Strong Bearish"), F.col("return_pct") < 0)
    )
    return with_return(insights, price_windows).groupBy("signal").agg(
        F.count(F.lit(1)).alias("signals"), F.count("return_pct").alias("priced"),
        F.avg("return_pct").alias("avg_return_pct"), F.avg(hit.cast("double")).alias("hit_rate"),
    )


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the insight history, then test each of its signals on the five minutes that followed."""
    history = sinks.insight_history(run_dir(spark, "backtest-history"))
    history.append(signals.insights(spark, folder))
    return backtest(history.read(spark), signals.window_prices(spark, folder))


def signal_reasons(scored_news: DataFrame, quotes: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """The articles behind each insight row and what each adds to its sentiment.

    An article is a headline with its link. ``share`` is its part of the
    window's mean: its score times its messages, over all messages. Articles
    without a headline score 0 and are listed too.
    """
    placed = scored_news.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    window = F.window("timestamp", spec.duration, spec.slide)
    means = placed.groupBy(window, "ticker").agg(F.avg("compound").alias("avg_sentiment"), F.count(F.lit(1)).alias("_all"))
    fused = windows.flatten_window(windows.fuse(means, windows.price_windows(quotes, spec, tie_breaker="msg_id")))
    signal = composite_signal("avg_sentiment", "avg_momentum_pct").alias("signal")
    articles = windows.flatten_window(
        placed.groupBy(window, "ticker", "headline", "link").agg(F.count(F.lit(1)).alias("messages"), F.max("compound").alias("compound"))
    )
    keys = ["ticker", "window_start"]
    return articles.join(fused.select(*keys, signal, "_all"), keys).select(
        *keys, "signal", "headline", "link", "messages", "compound",
        (F.col("messages") * F.col("compound") / F.col("_all")).alias("share"),
    )


def explain_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Why each ticker got its signal: the articles of every insight row with their shares."""
    # Scored once and stored, as both the means and the articles need the scores.
    path = run_dir(spark, "scored-news")
    signals.scored_news(spark, folder).select("ticker", "timestamp", "headline", "link", "compound").write.parquet(path)
    quotes = signals.decoded_quotes(spark, folder, "ticker", "timestamp", "close", "momentum_pct")
    return signal_reasons(spark.read.parquet(path), quotes)
