"""From raw minute-bar polls and previous closes to quote records.

A quote poller requests the last few 1-minute bars of each watched ticker
every 15 seconds. The newest bar is often still forming (NaN or NULL
fields), so each (ticker, poll) reports its newest *complete* bar, with the
percent change against the previous session close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.signals import momentum_pct

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "poll_ts", "bar_ts", "open", "high", "low", "close", "volume")
SNAPSHOT_COLUMNS = ("ticker", "timestamp", "open", "high", "low", "close", "volume", "momentum_pct")


def watchlist_tickers(watchlists: DataFrame, watchlist_id: int | None = None, name: str = "default") -> DataFrame:
    """watchlist_id, position, ticker: one configured list split on commas.

    Items are kept exactly as typed (no trimming or case folding, empty items
    kept), so joining them with commas gives back the stored string. A NULL
    list or an unknown id gives no rows. Without an id, the list called
    ``name`` is used.
    """
    chosen = (
        watchlists.filter(F.col("watchlist_id") == F.lit(watchlist_id))
        if watchlist_id is not None
        else watchlists.filter(F.col("name") == F.lit(name))
    )
    return chosen.select(
        "watchlist_id", F.posexplode(F.split(F.col("tickers"), ",", -1)).alias("position", "ticker")
    ).select("watchlist_id", F.col("position").cast("int"), "ticker")


def filter_watchlist(df: DataFrame, items: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a watchlist item exactly.

    A left-semi join, so repeated items never repeat rows; empty items match
    nothing. The item list of one watchlist is one stored string, so the
    broadcast side is bounded by a single row.
    """
    keys = items.filter(F.col("ticker").isNotNull() & (F.col("ticker") != F.lit(""))).select(
        F.col("ticker").alias("_item")
    ).distinct()
    return df.join(F.broadcast(keys), df[column] == keys["_item"], "left_semi")


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars whose prices are neither NULL nor NaN and whose volume is not NULL."""
    ok = F.col("volume").isNotNull()
    for c in PRICE_FIELDS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return bars.filter(ok)


def latest_bar(bars: DataFrame) -> DataFrame:
    """The newest complete bar per (ticker, poll_ts).

    Ties on bar_ts go to the greatest close, then volume, open, high, low.
    A grouped max over a struct is combined map-side, so polls of a hot
    ticker never gather in one task before the shuffle.
    """
    ranked = complete_bars(bars).groupBy("ticker", "poll_ts").agg(
        F.max(F.struct("bar_ts", "close", "volume", "open", "high", "low")).alias("_b")
    )
    return ranked.select("ticker", "poll_ts", *[F.col(f"_b.{c}").alias(c) for c in BAR_COLUMNS[2:]])


def utc_date(ts) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def distinct_prev_closes(prev_closes: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date); repeated fetches are identical copies."""
    return prev_closes.dropDuplicates(["ticker", "trade_date"])


def with_previous_close(latest: DataFrame, prev_closes: DataFrame) -> DataFrame:
    """Attach the previous session close of the poll's UTC trading day.

    Falls back to the bar's own close when there is no row or its value is
    NULL (so momentum is 0); a stored 0.0 is kept. The lookup table grows
    with tickers x days, not with polls, so the join is left to the
    optimizer, which broadcasts it when its measured size allows.
    """
    prev = distinct_prev_closes(prev_closes).select(
        F.col("ticker").alias("_pt"), F.col("trade_date").alias("_pd"), F.col("prev_close").alias("_pc")
    )
    joined = latest.join(
        prev,
        (latest["ticker"] == prev["_pt"]) & (utc_date(latest["poll_ts"]) == prev["_pd"]),
        "left",
    )
    return joined.select(*latest.columns, F.coalesce(F.col("_pc"), F.col("close")).alias("prev_close"))


def quote_snapshots(bars: DataFrame, prev_closes: DataFrame) -> DataFrame:
    """Quote records, one per (ticker, poll), with the poll time as event time."""
    withprev = with_previous_close(latest_bar(bars), prev_closes)
    return withprev.select(
        "ticker",
        F.col("poll_ts").alias("timestamp"),
        *PRICE_FIELDS,
        "volume",
        momentum_pct("close", "prev_close").alias("momentum_pct"),
    )
