"""Side outputs of the streaming jobs: kept articles, rejected records, signal alerts, the deployed chain."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from compare import same_rows
from conftest import data_dir
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import ingest, signals
from tidemark.operators import quotes
from tidemark.sources import sinks
from tidemark.sources.tables import read_table
from tidemark.streaming import dedup, deployment, jobs
from tidemark.streaming.alerts import AlertFeed

T0 = dt.datetime(2026, 1, 5, 15, 0)


def _polls(spark, *sightings):
    """Made-up article lists: (fetch_id, article, minutes after T0)."""
    rows = [(i, "A", T0 + dt.timedelta(minutes=m), 0, json.dumps({"id": a, "title": a})) for i, a, m in sightings]
    return spark.createDataFrame(rows, schemas.ARTICLE_POLL)


def _kept(spark, path):
    rows = dedup.kept_articles(path).read(spark).collect()
    return sorted((r.uid, int((r.timestamp - T0).total_seconds() // 60)) for r in rows)


def test_stream_dedup_over_several_batches(spark, tmp_path):
    polls, kept = str(tmp_path / "polls"), str(tmp_path / "kept")

    def arrive(*sightings):
        _polls(spark, *sightings).coalesce(1).write.mode("append").parquet(polls)

    def run():
        stream = spark.readStream.schema(schemas.ARTICLE_POLL).parquet(polls)
        jobs.run_to_end(jobs.start_article_dedup(stream, kept, str(tmp_path / "checkpoint"), jobs.AVAILABLE_NOW, "60 minutes"))
        return _kept(spark, kept)

    arrive((1, "x", 5), (2, "x", 0), (3, "y", 10))
    assert run() == [("x", 0), ("y", 10)]
    arrive((4, "x", 60), (5, "y", 71), (6, "z", 300))  # x is still known, y was forgotten
    assert run() == [("x", 0), ("y", 10), ("y", 71), ("z", 300)]
    # Long after the newest poll: "late" is first seen 400 minutes behind it; each run is a restart.
    arrive((7, "late", -100), (8, "z", 301))
    assert run() == [("late", -100), ("x", 0), ("y", 10), ("y", 71), ("z", 300)]
    assert run() == [("late", -100), ("x", 0), ("y", 10), ("y", 71), ("z", 300)]


def test_stream_dedup_is_native(spark, tmp_path):
    kept = spark.createDataFrame([], schemas.KEPT_ARTICLE)
    normalized = ingest.normalize_articles(spark, data_dir("sf0.001"))
    plan = dedup.new_articles(normalized, kept)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def _insight(ticker, minute, signal):
    start = T0 + dt.timedelta(minutes=minute)
    return (ticker, start, start + dt.timedelta(minutes=5), 0.0, 1.0, 0.0, signal)


def _alerts(feed, spark):
    rows = feed.alerts.read(spark).orderBy("ticker", "window_start").collect()
    return [(r.ticker, int((r.window_start - T0).total_seconds() // 60), r.previous_signal, r.signal) for r in rows]


def test_alerts_form_a_chain_over_batches_and_replays(spark, tmp_path):
    feed = AlertFeed(str(tmp_path / "feed"))
    first = spark.createDataFrame([_insight("A", 0, "Bullish"), _insight("A", 1, "Bullish"), _insight("B", 1, "Bearish")], schemas.INSIGHT)
    same = spark.createDataFrame([_insight("A", 2, "Bullish")], schemas.INSIGHT)
    third = spark.createDataFrame([_insight("A", 9, "Bearish"), _insight("A", 10, "Bullish"), _insight("B", 9, "Bearish")], schemas.INSIGHT)
    for batch_id, batch in enumerate((first, same, third)):
        for _ in range(2):  # the second call is a replay after a stop
            feed.write_batch(batch, "job", batch_id)
    assert _alerts(feed, spark) == [
        ("A", 0, None, "Bullish"), ("A", 9, "Bullish", "Bearish"), ("A", 10, "Bearish", "Bullish"), ("B", 1, None, "Bearish"),
    ]


def test_a_stop_within_a_batch_writes_each_row_once(spark, tmp_path):
    """The topic fails after the tables were written; the batch is then repeated."""
    base = str(tmp_path)

    class Broken(sinks.TopicSink):
        def write_batch(self, records):
            raise ConnectionError("made up for the test")

    insight = spark.createDataFrame([_insight("A", 0, "Bullish")], schemas.INSIGHT)
    bad = spark.createDataFrame([("market-news", 1, T0, None, bytearray(b""), "not_json")], schemas.REJECTED_MESSAGE)
    rows = insight.select(F.struct("*").alias("insight"), F.lit(None).cast(schemas.REJECTED_MESSAGE).alias("rejected")).unionByName(
        bad.select(F.lit(None).cast(schemas.INSIGHT).alias("insight"), F.struct("*").alias("rejected")))
    sides = {"rejected": f"{base}/rejected", "alerts": f"{base}/alerts"}
    with pytest.raises(ConnectionError):
        jobs.fan_out_batch(jobs.InsightSinks(f"{base}/history", Broken("parquet", f"{base}/topic"), **sides), "job")(rows, 0)
    out = jobs.InsightSinks(f"{base}/history", sinks.TopicSink("parquet", f"{base}/topic"), **sides)
    for _ in range(2):
        jobs.fan_out_batch(out, "job")(rows, 0)
    assert sinks.insight_history(out.history).read(spark).count() == 1
    stored = jobs.rejected_messages(out.rejected).read(spark).collect()
    assert [(r.key, bytes(r.value), r.reason) for r in stored] == [(None, b"", "not_json")]
    assert len(_alerts(AlertFeed(out.alerts), spark)) == 1


def test_side_outputs_of_the_insight_job(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = jobs._run_insights_job(spark, folder, str(tmp_path), rejected=f"{tmp_path}/rejected", alerts=f"{tmp_path}/alerts")
    history = sinks.insight_history(out.history).read(spark)
    ok, message = same_rows(history.collect(), jobs.stream_insights(spark, folder).collect())
    assert ok, message
    expected = []
    for topic, table, job in (("market-quotes", "quote_messages", signals.quarantine_quote_messages),
                              ("market-news", "news_messages", signals.quarantine_news_messages)):
        bad = job(spark, folder).join(read_table(spark, folder, table).drop("publish_ts"), "msg_id")
        expected += [(topic, r.msg_id, r.publish_ts, r.key, r.value, r.reason) for r in bad.collect()]
    ok, message = same_rows(jobs.rejected_messages(out.rejected).read(spark).collect(), expected)
    assert expected and ok, message
    last, chain = {}, []
    for r in history.orderBy("ticker", "window_start").collect():
        if last.get(r.ticker) != r.signal:
            chain.append((r.ticker, r.window_start, r.window_end, last.get(r.ticker), r.signal))
        last[r.ticker] = r.signal
    ok, message = same_rows(AlertFeed(out.alerts).alerts.read(spark).collect(), chain)
    assert chain and ok, message


def test_no_configured_ticker_gives_no_cards(spark, tmp_path):
    config = deployment.PipelineConfig(watchlist="not stored", tickers=("NO SUCH TICKER",))
    assert deployment.run_pipeline(spark, data_dir("sf0.001"), str(tmp_path), config).cards.collect() == []
