"""Reports over the topic logs against plain Python on made-up rows and the small tables."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import math
import random

from compare import same_rows
from plain_scorer import LexiconScorer
from pyspark.sql import functions as F

from tidemark.operators.asof import latest_before
from tidemark.operators.ranks import nearest_rank
from tidemark.plans import analysis, signals

T0 = dt.datetime(2026, 1, 5, 15, 0)


def test_latest_before_equals_a_search_per_row(spark):
    random.seed(3)
    def at():  # ties and gaps
        return T0 + dt.timedelta(seconds=random.randrange(-3000, 3000))

    rows = [(random.choice(["A", "A", "B", None]), at(), i, float(i)) for i in range(150)]
    moments = [(i, random.choice(["A", "B", "C", None]), at()) for i in range(150)] + [(500, "A", T0)] * 2
    found = latest_before(
        spark.createDataFrame(moments, "id long, k string, t timestamp"),
        spark.createDataFrame(rows, "key string, at timestamp, n long, v double").withColumnRenamed("key", "k"),
        "k", F.col("t"), "at", "n", "v", 300_000_000, "v",
    )

    def search(k, t):
        near = [(r[1], r[2], r[3]) for r in rows if k is not None and r[0] == k and t - dt.timedelta(minutes=5) < r[1] <= t]
        return max(near)[2] if near else None

    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((*m, search(*m[1:])) for m in moments), key=repr)


def test_nearest_rank_equals_sorting(spark):
    random.seed(5)
    rows = [("hot", random.randrange(-2**61, 2**61)) for _ in range(700)] + [("same", 7)] * 150 + [("one", -3)]
    rows += [("few", v) for v in (-1, 0, 0, 5)] + [("wide", v) for v in (-2**62, 2**62 - 1)]
    groups = collections.defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    for percent in (1, 50, 99, 100):
        got = {r.k: r.p for r in nearest_rank(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", percent, "p").collect()}
        assert got == {k: sorted(v)[math.ceil(len(v) * percent / 100) - 1] for k, v in groups.items()}


def test_watermark_lag_equals_sorting(spark, small):
    groups = collections.defaultdict(list)
    for topic, decoded in (("market-quotes", signals.decoded_quotes(spark, small)), ("market-news", signals.decoded_news(spark, small))):
        for r in decoded.filter("ticker IS NOT NULL AND timestamp IS NOT NULL").select("ticker", "timestamp", "publish_ts").collect():
            groups[topic, r.ticker].append((r.publish_ts - r.timestamp) / dt.timedelta(microseconds=1) / 1e6)
    expected = [
        (*k, len(v), sum(x > 120 for x in v), sorted(v)[math.ceil(len(v) * 99 / 100) - 1], max(v)) for k, v in groups.items()
    ]
    ok, message = same_rows(analysis.ticker_watermark_lag(spark, small).collect(), expected)
    assert ok, message


def test_term_impact_equals_a_search_per_headline(spark, small):
    first, prices = {}, collections.defaultdict(list)
    for r in signals.decoded_news(spark, small).filter("ticker IS NOT NULL AND timestamp IS NOT NULL").collect():
        key = (r.ticker, r.headline, r.link)
        first[key] = min(first.get(key, r.timestamp), r.timestamp)
    for r in signals.decoded_quotes(spark, small).filter("ticker IS NOT NULL AND timestamp IS NOT NULL").collect():
        if r.close is not None and not math.isnan(r.close):
            prices[r.ticker].append((r.timestamp, r.msg_id, r.close))
    for quotes in prices.values():
        quotes.sort()
    span, moves = dt.timedelta(minutes=5), []

    def latest(ticker, t):
        i = bisect.bisect(prices[ticker], (t, math.inf))
        return prices[ticker][i - 1][2] if i and prices[ticker][i - 1][0] > t - span else None

    for (ticker, headline, _), t in first.items():
        before, after = latest(ticker, t), latest(ticker, t + span)
        if before and after is not None:
            moves.append((headline or "", (after - before) / before * 100))
    lexicon = {r.term: r.valence for r in signals.merged_lexicon(spark, small).collect()}
    scorer, hits = LexiconScorer(lexicon), collections.defaultdict(list)
    for headline, move in moves:
        words = " " + " ".join(t[0].lower() for t in scorer.tokens(headline)) + " "
        for term in lexicon:
            if f" {term} " in words:
                hits[term].append(move)
    assert len(moves) > 20 and any(" " in t for t in hits)
    expected = [(t, v, len(hits[t]), sum(hits[t]) / len(hits[t]) if hits[t] else None) for t, v in lexicon.items()]
    ok, message = same_rows(analysis.lexicon_term_impact(spark, small).collect(), expected)
    assert ok, message


def test_daily_report_on_made_up_rows(spark):
    nan = float("nan")
    news = [("A", T0, "up", "l", 0.5), ("A", T0 + dt.timedelta(hours=1), "up", "l", 0.5), ("A", T0, None, None, 0.0), ("B", T0, "x", "", -0.4),
            (None, T0, "x", "", 1.0)]
    quotes = [("A", T0, 1, 3.0, nan, 2.0, 9.0), ("A", T0, 2, nan, 1.0, nan, 5.0), ("C", T0 + dt.timedelta(days=1), 3, None, None, 1.0, None)]
    got = analysis.daily_report(
        spark.createDataFrame(news, "ticker string, timestamp timestamp, headline string, link string, compound double"),
        spark.createDataFrame(quotes, "ticker string, timestamp timestamp, msg_id long, high double, low double, close double, momentum_pct double"),
    )
    day = T0.date()
    ok, message = same_rows(got.collect(), [
        ("A", day, 2, 0.25, 3.0, 1.0, nan, 5.0, "Strong Bullish"),
        ("B", day, 1, -0.4, None, None, None, None, "Mixed / Neutral"),
        ("C", day + dt.timedelta(days=1), 0, None, None, None, 1.0, None, "Mixed / Neutral"),
    ])
    assert ok, message


def test_backtest_on_made_up_rows(spark):
    step, nan = dt.timedelta(minutes=5), float("nan")
    insights = [("A", T0, 10.0, "Bullish"), ("A", T0 + step, 11.0, "Bullish"), ("A", T0 + 2 * step, 9.0, "Bearish"),
                ("B", T0, nan, "Bearish"), ("C", T0, 0.0, "Mixed / Neutral"), ("A", T0 - step, 8.0, "Mixed / Neutral")]
    insights = [(t, end, close, signal) for t, end, close, signal in insights]
    exits = [("A", T0, 11.0), ("A", T0 + step, 9.9), ("A", T0 + 2 * step, 9.0), ("A", T0 - step, 10.0), ("B", T0, 5.0), ("C", T0, 5.0)]
    got = analysis.backtest(
        spark.createDataFrame(insights, "ticker string, window_end timestamp, last_close double, signal string"),
        spark.createDataFrame(exits, "ticker string, window_start timestamp, last_close double"),
    )
    ok, message = same_rows(got.collect(), [
        ("Bullish", 2, 2, 0.0, 0.5), ("Bearish", 2, 1, 0.0, 0.0), ("Mixed / Neutral", 2, 1, 25.0, None),
    ])
    assert ok, message


def test_signal_reasons_add_up_to_the_sentiment(spark, small):
    insights = {(r.ticker, r.window_start): r for r in signals.insights(spark, small).collect()}
    messages = collections.defaultdict(list)
    for r in signals.scored_news(spark, small).filter("ticker IS NOT NULL AND timestamp IS NOT NULL").collect():
        last = r.timestamp.replace(second=0, microsecond=0)
        for back in range(5):
            messages[r.ticker, last - dt.timedelta(minutes=back)].append(r)
    expected = []
    for key, insight in insights.items():
        articles = collections.defaultdict(list)
        for m in messages[key]:
            articles[m.headline, m.link].append(m.compound)
        for (headline, link), scores in articles.items():
            expected.append((*key, insight.signal, headline, link, len(scores), scores[0], sum(scores) / len(messages[key])))
    got = analysis.explain_signals(spark, small).collect()
    ok, message = same_rows(got, expected)
    assert ok, message
    sums = collections.Counter()
    for r in got:
        sums[r.ticker, r.window_start] += r.share
    assert sums.keys() == insights.keys()
    assert all(math.isclose(sums[k], insights[k].avg_sentiment, abs_tol=1e-9) for k in insights)
