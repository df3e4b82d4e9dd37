"""Sliding windows, the fused table and the dashboard views."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from conftest import data_dir
from tidemark import schemas
from tidemark.operators import views, windows
from tidemark.plans import signals

T = dt.datetime(2026, 1, 5, 15, 0)
M = dt.timedelta(minutes=1)
NAN = float("nan")


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, ticker string, timestamp timestamp, close double, momentum_pct double")


def test_each_row_falls_in_five_windows(spark):
    q = _quotes(spark, [(1, "A", T + dt.timedelta(seconds=30), 10.0, 1.0), (2, "A", None, 11.0, 2.0),
                        (3, None, T, 12.0, 3.0)])
    got = windows.window_prices(q, tie_breaker="msg_id").orderBy("window_start").collect()
    assert [r.window_start for r in got] == [T - 4 * M, T - 3 * M, T - 2 * M, T - M, T]
    assert all(r.window_end - r.window_start == 5 * M and r.last_close == 10.0 for r in got)


def test_last_close_ties_nan_and_null(spark):
    q = _quotes(spark, [
        (1, "A", T, 10.0, 1.0), (7, "A", T, 20.0, None), (3, "A", T, 30.0, 2.0),
        (1, "B", T, 10.0, NAN), (2, "B", T + M, NAN, 1.0),
        (1, "C", T, None, None),
    ])
    got = {(r.ticker, r.window_start): r for r in windows.window_prices(q, tie_breaker="msg_id").collect()}
    a = got[("A", T)]
    assert a.last_close == 20.0 and a.avg_momentum_pct == 1.5
    b = got[("B", T)]
    assert math.isnan(b.last_close) and math.isnan(b.avg_momentum_pct)
    c = got[("C", T)]
    assert c.last_close is None and c.avg_momentum_pct is None


def test_fuse_is_inner_on_ticker_and_window(spark):
    news = spark.createDataFrame(
        [("A", T, 0.5), ("A", T + 10 * M, 0.1), ("Z", T, 0.0), (None, T, 0.9)], "ticker string, timestamp timestamp, compound double"
    )
    q = _quotes(spark, [(1, "A", T, 10.0, 2.5), (2, "Y", T, 1.0, 1.0), (3, None, T, 1.0, 1.0)])
    got = windows.insights(news, q, tie_breaker="msg_id").collect()
    assert {r.ticker for r in got} == {"A"} and len(got) == 5
    assert all(r.signal == "Strong Bullish" for r in got)  # 0.6 * 0.5 + 0.4 * (2.5 / 5) = 0.5
    assert got[0].avg_sentiment == 0.5 and got[0].avg_momentum_pct == 2.5


def _brute_windows(rows, agg):
    out = {}
    for r in rows:
        if r["ticker"] is None or r["timestamp"] is None:
            continue
        base = pd.Timestamp(r["timestamp"]).floor("min")
        for j in range(5):
            out.setdefault((r["ticker"], base - pd.Timedelta(minutes=j)), []).append(r)
    return {k: agg(v) for k, v in out.items()}


def test_windows_match_brute_force(spark):
    folder = data_dir("sf0.001")
    scored = signals.scored_news(spark, folder).select("ticker", "timestamp", "compound").collect()
    expect = _brute_windows(scored, lambda rs: sum(r["compound"] for r in rs) / len(rs))
    got = {(r.ticker, pd.Timestamp(r.window_start)): r.avg_sentiment for r in signals.window_sentiment(spark, folder).collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)

    quotes = signals.decoded_quotes(spark, folder).select("msg_id", "ticker", "timestamp", "close", "momentum_pct").collect()

    def last_and_mean(rs):
        best = max(rs, key=lambda r: (r["timestamp"], r["msg_id"]))
        moms = [r["momentum_pct"] for r in rs if r["momentum_pct"] is not None]
        return best["close"], (sum(moms) / len(moms) if moms else None)

    expect = _brute_windows(quotes, last_and_mean)
    got = {(r.ticker, pd.Timestamp(r.window_start)): r for r in signals.window_prices(spark, folder).collect()}
    assert set(got) == set(expect)
    for k, (close, mom) in expect.items():
        r = got[k]
        if close is None:
            assert r.last_close is None
        elif math.isnan(close):
            assert math.isnan(r.last_close)
        else:
            assert r.last_close == close
        if mom is None:
            assert r.avg_momentum_pct is None
        elif math.isnan(mom):
            assert math.isnan(r.avg_momentum_pct)
        else:
            assert r.avg_momentum_pct == pytest.approx(mom, rel=1e-9, abs=1e-9)


def test_join_reuses_aggregate_partitioning(spark):
    df = signals.insights(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in text
    # Two aggregation shuffles (one per side) and none added by the join; the
    # other exchanges spread the single-split test inputs over the cores.
    assert text.count("ENSURE_REQUIREMENTS") == 2
    assert "partial_avg" in text and "SortAggregate" not in text


def _insights(spark, rows):
    return spark.createDataFrame(rows, schemas.INSIGHT)


ROWS = [
    ("A", T, T + 5 * M, 0.1, 10.0, 1.0, "Bullish"),
    ("A", T + M, T + 6 * M, None, 11.0, NAN, "Mixed / Neutral"),
    ("B", T + M, T + 6 * M, -0.4, 20.0, -3.0, "Strong Bearish"),
    ("C", T - 10 * M, T - 5 * M, 0.0, 5.0, 0.0, "Mixed / Neutral"),
]


def test_views(spark):
    df = _insights(spark, ROWS)
    latest = {r.ticker: r.window_start for r in views.latest_insights(df).collect()}
    assert latest == {"A": T + M, "B": T + M, "C": T - 10 * M}
    assert {str(r) for r in views.latest_insights(df).collect()} == {str(r) for r in df.collect()[1:]}
    assert "SortAggregate" not in views.latest_insights(df)._jdf.queryExecution().toString()
    recent = [(r.ticker, r.window_start) for r in views.recent_insights(df, 2).collect()]
    assert recent == [("B", T + M), ("A", T + M)]
    feed = [(r.ticker, r.window_start) for r in views.signal_feed(df).collect()]
    assert feed == [("A", T + M), ("B", T + M), ("A", T), ("C", T - 10 * M)]
    trend = views.momentum_trend(df).collect()
    assert [(r.ticker, r.window_start) for r in trend] == [("A", T), ("A", T + M), ("B", T + M), ("C", T - 10 * M)]
    assert math.isnan(trend[1].avg_momentum_pct)
    cards = views.dashboard_cards(df, n=3).collect()
    assert [c.ticker for c in cards] == ["A", "B"]
    assert (cards[1].price_text, cards[1].momentum_text, cards[1].sentiment_text, cards[1].color) == (
        "$20.00", "-3.00%", "-0.40", "#c62828"
    )
    assert cards[0].sentiment_text is None and cards[0].momentum_text is None


def test_empty_buffer_gives_no_cards(spark):
    assert views.dashboard(_insights(spark, [])).cards.count() == 0


def test_repartitioning_changes_nothing(spark):
    from compare import same_rows

    folder = data_dir("sf0.001")
    news = signals.scored_news(spark, folder)
    quotes = signals.decoded_quotes(spark, folder)
    one = windows.insights(news, quotes, tie_breaker="msg_id").collect()
    many = windows.insights(news.repartition(7, "headline"), quotes.repartition(5, "close"), tie_breaker="msg_id")
    ok, msg = same_rows(one, many.collect())
    assert ok, msg


def test_latest_insights_runs_on_a_stream(spark, tmp_path):
    df = _insights(spark, ROWS)
    df.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schemas.INSIGHT).parquet(str(tmp_path / "in"))
    q = views.latest_insights(stream).writeStream.format("memory").queryName("latest_cards").outputMode("complete").start()
    try:
        q.processAllAvailable()
        got = {r.ticker: r.window_start for r in spark.sql("SELECT * FROM latest_cards").collect()}
    finally:
        q.stop()
    assert got == {"A": T + M, "B": T + M, "C": T - 10 * M}
