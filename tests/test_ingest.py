"""Bars, previous closes, watchlists and articles: cases, laws and expected SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from compare import duckdb_rows, same_rows
from conftest import data_dir
from tidemark import schemas
from tidemark.operators import articles, quotes
from tidemark.plans import ingest, signals

UTC = dt.timezone.utc
T = dt.datetime(2026, 1, 5, 15, 0, tzinfo=UTC)
NAN = float("nan")

EXPECTED_SQL = {
    "complete_bars": ingest.COMPLETE_BARS_SQL,
    "latest_bar": ingest.LATEST_BAR_SQL,
    "previous_close_lookup": ingest.PREVIOUS_CLOSE_LOOKUP_SQL,
    "quote_momentum": ingest.QUOTE_MOMENTUM_SQL,
    "quote_snapshots": ingest.QUOTE_SNAPSHOTS_SQL,
    "watchlist_tickers": ingest.WATCHLIST_TICKERS_SQL,
    "watchlist_filter": ingest.WATCHLIST_FILTER_SQL,
    "normalize_articles": ingest.NORMALIZE_ARTICLES_SQL,
    "article_uid": ingest.ARTICLE_UID_SQL,
    "dedup_articles": ingest.DEDUP_ARTICLES_SQL,
    "dedup_articles_per_ticker": ingest.DEDUP_ARTICLES_PER_TICKER_SQL,
    "quarantine_article_payloads": ingest.QUARANTINE_ARTICLE_PAYLOADS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(ingest, name)(spark, path).collect()
    ok, msg = same_rows(got, duckdb_rows(path, EXPECTED_SQL[name]))
    assert ok, msg


def test_lexicon_overlay_matches_expected_sql(spark):
    path = data_dir("sf0.01")
    ok, msg = same_rows(signals.lexicon_overlay(spark, path).collect(), duckdb_rows(path, signals.LEXICON_OVERLAY_SQL))
    assert ok, msg


def _bars(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_POLL)


def test_latest_complete_bar(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        ("A", T, T - 3 * m, 1.0, 1.0, 1.0, 10.0, 5),
        ("A", T, T - 2 * m, 1.0, 1.0, 1.0, 11.0, 5),
        ("A", T, T - m, NAN, NAN, NAN, NAN, None),  # forming bar
        ("B", T, T - m, 1.0, 1.0, 1.0, NAN, 5),  # NaN close alone
        ("C", T, T - m, 1.0, 1.0, 1.0, 3.0, 7),
        ("C", T, T - m, 1.0, 1.0, 1.0, 4.0, 1),  # tie on bar_ts: greatest close
        ("a", T, T - m, 1.0, 1.0, 1.0, 9.0, 1),  # tickers compare exactly
    ]
    got = {r.ticker: r for r in quotes.latest_bar(_bars(spark, rows)).collect()}
    assert set(got) == {"A", "C", "a"}
    assert got["A"].close == 11.0 and got["C"].close == 4.0


def test_previous_close_fallbacks(spark):
    bars = _bars(spark, [("A", T, T, 1.0, 1.0, 1.0, 105.0, 1), ("B", T, T, 1.0, 1.0, 1.0, 50.0, 1),
                         ("C", T, T, 1.0, 1.0, 1.0, 7.0, 1), ("D", T, T, 1.0, 1.0, 1.0, 7.0, 1)])
    day = T.date()
    prev = spark.createDataFrame(
        [("A", day, 100.0), ("A", day, 100.0), ("B", day, None), ("C", day, 0.0), ("D", day - dt.timedelta(days=1), 1.0)],
        schemas.PREV_CLOSE,
    )
    snaps = {r.ticker: r for r in quotes.quote_snapshots(bars, prev).collect()}
    assert len(snaps) == 4
    assert snaps["A"].momentum_pct == 5.0
    assert snaps["B"].momentum_pct == 0.0 and snaps["C"].momentum_pct == 0.0 and snaps["D"].momentum_pct == 0.0
    assert snaps["A"].timestamp == T.replace(tzinfo=None)


def test_previous_close_is_a_broadcast_join(spark):
    plan = ingest.quote_snapshots(spark, data_dir("sf0.001"))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text


def test_watchlist_items_kept_as_typed(spark):
    wl = spark.createDataFrame(
        [(1, "default", "AAPL, msft,,AAPL,", T), (2, "empty", None, T)], schemas.WATCHLIST
    )
    items = [r.ticker for r in quotes.watchlist_tickers(wl).orderBy("position").collect()]
    assert items == ["AAPL", " msft", "", "AAPL", ""]
    assert ",".join(items) == "AAPL, msft,,AAPL,"
    assert quotes.watchlist_tickers(wl, watchlist_id=2).count() == 0
    assert quotes.watchlist_tickers(wl, watchlist_id=99).count() == 0
    bars = _bars(spark, [("AAPL", T, T, 1.0, 1.0, 1.0, 1.0, 1), ("AAPL", T, T, 1.0, 1.0, 1.0, 1.0, 1),
                         (" msft", T, T, 1.0, 1.0, 1.0, 1.0, 1), ("MSFT", T, T, 1.0, 1.0, 1.0, 1.0, 1),
                         ("", T, T, 1.0, 1.0, 1.0, 1.0, 1)])
    kept = [r.ticker for r in quotes.filter_watchlist(bars, quotes.watchlist_tickers(wl)).collect()]
    assert sorted(kept) == [" msft", "AAPL", "AAPL"]


def _polls(spark, rows):
    return spark.createDataFrame(
        [(i, t, T + dt.timedelta(minutes=m), p, payload) for i, (t, m, p, payload) in enumerate(rows)],
        schemas.ARTICLE_POLL,
    )


def test_article_layouts_and_defaults(spark):
    # Made-up article payloads in both layouts.
    rows = [
        ("AAPL", 0, 0, json.dumps({"content": {"id": "a", "title": "T", "provider": {"displayName": "Wire"},
                                               "canonicalUrl": {"url": "u"}}})),
        ("AAPL", 0, 1, json.dumps({"title": "T", "publisher": "Legacy", "link": "l"})),
        ("AAPL", 0, 2, json.dumps({"content": {"id": "b", "provider": "Wire", "canonicalUrl": None}})),
        ("AAPL", 0, 3, json.dumps({"content": {}, "title": "outer"})),
        ("AAPL", 0, 4, json.dumps({"content": {"id": "", "title": None, "summary": 5}})),
        ("AAPL", 0, 5, ""),
        ("AAPL", 0, 6, "null"),
        ("AAPL", 0, 7, "{"),
        ("AAPL", 0, 8, "[1]"),
        ("AAPL", 0, 9, '{"title": "first", "title": "last"}'),
    ]
    got = {r.position: r for r in articles.normalize_articles(_polls(spark, rows)).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 9} and got[9].headline == "last"
    assert (got[0].uid, got[0].headline, got[0].summary, got[0].publisher, got[0].link) == ("a", "T", "", "Wire", "u")
    assert (got[1].uid, got[1].publisher, got[1].link) == ("TAAPL", "unknown", "")
    assert got[2].publisher == "unknown" and got[2].link == ""
    assert got[3].headline == "" and got[3].uid == "AAPL"
    assert got[4].uid == "AAPL" and got[4].summary == ""
    reasons = {r.fetch_id: r.reason for r in articles.quarantine_article_payloads(_polls(spark, rows)).collect()}
    assert reasons == {5: "empty", 6: "not_object", 7: "malformed", 8: "not_object"}


def test_payloads_are_parsed_once(spark):
    polls = _polls(spark, [("AAPL", 0, 0, "{}")]).repartition(2)
    plan = articles.normalize_articles(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_dedup_first_sighting_and_laws(spark):
    a = json.dumps({"content": {"id": "x", "title": "Same"}})
    legacy = json.dumps({"title": "Legacy"})
    rows = [
        ("AAPL", 0, 0, a), ("MSFT", 0, 1, a), ("AAPL", 1, 0, a),
        ("AAPL", 0, 2, legacy), ("MSFT", 0, 3, legacy),
    ]
    norm = articles.normalize_articles(_polls(spark, rows))
    first = {r.uid: r for r in articles.dedup_articles(norm).collect()}
    assert set(first) == {"x", "LegacyAAPL", "LegacyMSFT"}
    assert first["x"].ticker == "AAPL" and first["x"].timestamp == T.replace(tzinfo=None)
    per = articles.dedup_articles(norm, per_ticker=True)
    assert per.count() == 4
    again = articles.dedup_articles(
        first_as_normalized(spark, articles.dedup_articles(norm))
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, articles.dedup_articles(norm).collect()))
    later = _polls(spark, rows + [("AAPL", 30, 0, a)])
    assert sorted(map(tuple, articles.dedup_articles(articles.normalize_articles(later)).collect())) == sorted(
        map(tuple, articles.dedup_articles(norm).collect())
    )


def first_as_normalized(spark, deduped):
    from pyspark.sql import functions as F

    return deduped.select(
        F.monotonically_increasing_id().alias("fetch_id"), "ticker", F.col("timestamp").alias("poll_ts"),
        F.lit(0).alias("position"), "uid", "headline", "summary", "publisher", "link",
    )


def test_raw_capture_insights_have_insight_schema(spark):
    df = ingest.insights_from_raw_captures(spark, data_dir("sf0.001"))
    assert [f.name for f in df.schema.fields] == [f.name for f in schemas.INSIGHT.fields]
    rows = df.collect()
    keys = {(r.ticker, r.window_start) for r in rows}
    assert len(keys) == len(rows)
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=5) for r in rows)
    assert all(not math.isnan(r.avg_sentiment) for r in rows)


def test_watchlist_insights_are_those_of_its_tickers(spark, small):
    items = {r.ticker for r in ingest.watchlist_tickers(spark, small).collect()} - {""}
    rows = [r for r in signals.insights(spark, small).collect() if r.ticker in items]
    ok, message = same_rows(ingest.watchlist_insights(spark, small).collect(), rows)
    assert rows and ok, message
