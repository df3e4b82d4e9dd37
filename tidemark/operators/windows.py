"""Sliding event-time windows per ticker, and the fused insight table.

Both aggregations group by ``(window, ticker)`` with Spark's ``window``
function: each row is expanded into the windows that contain it (five for
5-minute windows sliding by one minute) and partially aggregated before the
shuffle, so a hot ticker never lands in one task. The two sides are joined
on the very same ``(ticker, window)`` keys they were shuffled by, so the
join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SIGNAL, DEFAULT_WINDOW, SignalSpec, WindowSpec
from tidemark.functions.signals import composite_score, composite_signal

INSIGHT_COLUMNS = (
    "ticker",
    "window_start",
    "window_end",
    "avg_sentiment",
    "last_close",
    "avg_momentum_pct",
    "signal",
)
#: The fields of a quote that its windows are made from.
QUOTE_FIELDS = ("ticker", "timestamp", "close", "momentum_pct")


def _window(spec: WindowSpec, ts: str = "timestamp") -> Column:
    return F.window(F.col(ts), spec.duration, spec.slide)


def _placeable(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())


def sentiment_windows(scored: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, score: str = "compound") -> DataFrame:
    """``(window, ticker, avg_sentiment)``: mean score per ticker and window.

    Every message counts (copies, republished articles, blank headlines
    scored 0). Rows without ticker or timestamp fall in no window.
    """
    return (
        _placeable(scored)
        .groupBy(_window(spec), F.col("ticker"))
        .agg(F.avg(score).alias("avg_sentiment"))
    )


def price_windows(
    quotes: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW,
    tie_breaker: str | None = None,
) -> DataFrame:
    """``(window, ticker, last_close, avg_momentum_pct)`` per ticker and window.

    ``last_close`` is the close at the greatest timestamp (ties broken by the
    greatest ``tie_breaker`` when given), taken as is even when NULL or NaN.
    ``avg_momentum_pct`` averages the non-NULL values; a NaN among them gives
    NaN. Quotes are samples of the latest bar, so they are not deduplicated.
    """
    order = F.col("timestamp") if tie_breaker is None else _tie_broken_order(tie_breaker)
    return (
        _placeable(quotes)
        .groupBy(_window(spec), F.col("ticker"))
        .agg(
            F.max_by("close", order).alias("last_close"),
            F.avg("momentum_pct").alias("avg_momentum_pct"),
        )
    )


def _tie_broken_order(tie_breaker: str) -> Column:
    """One ordering key for (timestamp, tie_breaker) with a bigint tie breaker.

    timestamp_micros * 10^20 + (tie_breaker + 2^63) as decimal(38,0): it
    orders exactly like the pair, and unlike a struct key it keeps the
    aggregation hash-based (a struct key forces a sort-based aggregate).
    """
    micros = F.unix_micros(F.col("timestamp")).cast("decimal(38,0)")
    shifted = F.col(tie_breaker).cast("decimal(20,0)") + F.expr("9223372036854775808BD")
    return micros * F.expr("100000000000000000000BD") + shifted


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c not in ("window", "ticker")]
    return df.select(
        "ticker",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def window_sentiment(scored: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, score: str = "compound") -> DataFrame:
    """ticker, window_start, window_end, avg_sentiment."""
    return flatten_window(sentiment_windows(scored, spec, score))


def window_prices(quotes: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, tie_breaker: str | None = None) -> DataFrame:
    """ticker, window_start, window_end, last_close, avg_momentum_pct."""
    return flatten_window(price_windows(quotes, spec, tie_breaker))


def fuse(news_windows: DataFrame, quote_windows: DataFrame) -> DataFrame:
    """Inner join of the two windowed sides on ticker and the identical window.

    One row per pair; a window with only news or only quotes gives no row.
    """
    return news_windows.join(quote_windows, on=["ticker", "window"], how="inner")


def fused_windows(news_windows: DataFrame, quote_windows: DataFrame) -> DataFrame:
    """ticker, window_start, window_end, avg_sentiment, last_close, avg_momentum_pct."""
    return flatten_window(fuse(news_windows, quote_windows)).select(*INSIGHT_COLUMNS[:-1])


def to_insights(fused: DataFrame, spec: SignalSpec = DEFAULT_SIGNAL) -> DataFrame:
    """The insight schema: flattened window plus the composite signal."""
    flat = flatten_window(fused) if "window" in fused.columns else fused
    return flat.select(
        *INSIGHT_COLUMNS[:-1],
        composite_signal("avg_sentiment", "avg_momentum_pct", spec).alias("signal"),
    )


def with_score(fused: DataFrame, spec: SignalSpec = DEFAULT_SIGNAL) -> DataFrame:
    """Adds ``score``, the weighted blend behind the signal."""
    return fused.withColumn("score", composite_score("avg_sentiment", "avg_momentum_pct", spec))


def insights(
    scored_news: DataFrame,
    quotes: DataFrame,
    window_spec: WindowSpec = DEFAULT_WINDOW,
    signal_spec: SignalSpec = DEFAULT_SIGNAL,
    tie_breaker: str | None = None,
    score: str = "compound",
) -> DataFrame:
    """Batch insight table from scored news and quotes.

    All windows count, including those a stream would not have closed yet.
    """
    fused = fuse(sentiment_windows(scored_news, window_spec, score), price_windows(quotes, window_spec, tie_breaker))
    return to_insights(fused, signal_spec)
