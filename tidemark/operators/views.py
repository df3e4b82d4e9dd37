"""Read-side queries over the insight table: the dashboard's views.

Every ordering is total (ties broken by ticker), so results are repeatable.
Top-N queries use ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-N followed by a merge; nothing gathers the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DASHBOARD_BUFFER
from tidemark.functions.formatting import momentum_text, price_text, sentiment_text
from tidemark.functions.signals import SIGNAL_COLORS, signal_color
from tidemark.operators.windows import INSIGHT_COLUMNS

SUMMARY_COLUMNS = ("ticker", "window_start", "signal", "price_text", "momentum_text", "sentiment_text", "color")


def latest_insights(insights: DataFrame) -> DataFrame:
    """Each ticker's insight row with the greatest window_start."""
    # Text in an aggregate's state makes Spark sort all rows; the signal's place
    # in the list of signals is a number, as all other values are.
    names = F.array(*map(F.lit, SIGNAL_COLORS))
    rows = insights.withColumn("signal", F.array_position(names, F.col("signal")).cast("int"))
    rest = [c for c in INSIGHT_COLUMNS if c not in ("ticker", "window_start")]
    best = rows.groupBy("ticker").agg(
        F.max("window_start").alias("window_start"), *[F.max_by(c, "window_start").alias(c) for c in rest]
    )
    return best.withColumn("signal", F.get(names, F.col("signal") - 1)).select(*INSIGHT_COLUMNS)


def recent_insights(insights: DataFrame, n: int = DASHBOARD_BUFFER) -> DataFrame:
    """The ``n`` most recent rows: window_start descending, then ticker descending."""
    return insights.orderBy(F.col("window_start").desc(), F.col("ticker").desc()).limit(n)


def trend(insights: DataFrame, metric: str) -> DataFrame:
    """ticker, window_start, ``metric`` in ascending window order per ticker.

    No smoothing or gap filling; NULL and NaN values are kept.
    """
    return insights.select("ticker", "window_start", metric).orderBy("ticker", "window_start")


def sentiment_trend(insights: DataFrame) -> DataFrame:
    return trend(insights, "avg_sentiment")


def momentum_trend(insights: DataFrame) -> DataFrame:
    return trend(insights, "avg_momentum_pct")


def signal_feed(insights: DataFrame) -> DataFrame:
    """Every insight row, newest window first, then ticker ascending."""
    return insights.select(*INSIGHT_COLUMNS).orderBy(F.col("window_start").desc(), F.col("ticker").asc())


def signal_summary(insights: DataFrame) -> DataFrame:
    """Display texts and colour of each insight row."""
    return insights.select(
        "ticker",
        "window_start",
        "signal",
        price_text("last_close").alias("price_text"),
        momentum_text("avg_momentum_pct").alias("momentum_text"),
        sentiment_text("avg_sentiment").alias("sentiment_text"),
        signal_color("signal").alias("color"),
    )


def dashboard_cards(insights: DataFrame, n: int = DASHBOARD_BUFFER) -> DataFrame:
    """One card per ticker: its latest row among the ``n`` most recent rows.

    A ticker without a row among those ``n`` has no card, even if it has
    older insights. Cards are ordered by ticker.
    """
    return signal_summary(latest_insights(recent_insights(insights, n))).orderBy("ticker")


@dataclass(frozen=True)
class Dashboard:
    """Everything one dashboard refresh shows, computed from one buffer."""

    cards: DataFrame
    sentiment_trend: DataFrame
    momentum_trend: DataFrame
    feed: DataFrame


def dashboard(buffer: DataFrame) -> Dashboard:
    """Cards, trend series and raw feed over a buffer of recent insight rows."""
    return Dashboard(
        cards=signal_summary(latest_insights(buffer)).orderBy("ticker"),
        sentiment_trend=sentiment_trend(buffer),
        momentum_trend=momentum_trend(buffer),
        feed=signal_feed(buffer),
    )
