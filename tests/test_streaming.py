"""Streaming jobs: watermark scenario, live revisions, restarts and stream/batch agreement."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from tidemark import schemas
from tidemark.operators import lexicon as lex
from tidemark.plans import ingest, signals
from tidemark.sources import sinks
from tidemark.streaming import jobs

UTC = dt.timezone.utc
FINANCE = lex.Lexicon(dict(lex.FINANCE_TERMS))
IDS = itertools.count(1)


def at(hh, mm, ss=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss, tzinfo=UTC)


def _write_step(spark, folder, step, records):
    df = spark.createDataFrame(records, schemas.MESSAGE)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/step-{step:02d}")


# The topic records below are made up for the tests.
def _news(ticker, ts, headline):
    value = sinks_json({"ticker": ticker, "timestamp": ts.isoformat(), "headline": headline,
                        "summary": "", "publisher": "unknown", "link": ""})
    return (next(IDS), ticker.encode(), value, ts)


def _quote(ticker, ts, momentum):
    value = sinks_json({"ticker": ticker, "timestamp": ts.isoformat(), "open": 1.0, "high": 1.0, "low": 1.0,
                        "close": 100.0 + momentum, "volume": 1, "momentum_pct": momentum})
    return (next(IDS), ticker.encode(), value, ts)


def sinks_json(obj):
    import json

    return json.dumps(obj).encode()


def _stream(spark, path):
    return spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(path)


# Headlines standing for the scenario's left-side values 1 and 3 (and 0 for Z).
ONE, THREE = "rally", "soars"


def signals_compound(headline):
    from plain_scorer import LexiconScorer

    return LexiconScorer(lex.FINANCE_TERMS)(headline)


def _exists(spark, path):
    try:
        spark.read.parquet(path)
        return True
    except Exception:
        return False


def _live_rows(spark, path):
    return {r.window_start.strftime("%H:%M"): (r.avg_sentiment, r.avg_momentum_pct)
            for r in jobs.latest_revisions(jobs.insight_revisions(path).read(spark)).collect()}


def test_stream_equals_batch_rows_of_closed_windows(spark):
    folder = data_dir("sf0.001")
    streamed = jobs.stream_insights(spark, folder)
    batch = signals.insights(spark, folder)
    news = signals.decoded_news(spark, folder).filter(F.col("timestamp").isNotNull())
    quotes = signals.decoded_quotes(spark, folder).filter(F.col("timestamp").isNotNull())
    wm = min(news.agg(F.max("timestamp")).first()[0], quotes.agg(F.max("timestamp")).first()[0]) - dt.timedelta(minutes=2)
    closed = batch.filter(F.col("window_end") <= F.lit(wm))
    assert closed.count() > 0
    # Means may differ in the last bit: partial sums are added in another order.
    ok, msg = same_rows(streamed.collect(), closed.collect())
    assert ok, msg
    live = jobs.stream_insights_live(spark, folder)
    ok, msg = same_rows(live.collect(), batch.collect())
    assert ok, msg


def test_restart_equals_uninterrupted_run(spark):
    folder = data_dir("sf0.001")
    restarted = jobs.stream_restart(spark, folder, parts=4, stop_after=2)
    uninterrupted = jobs.stream_restart(spark, folder, parts=4, stop_after=None)
    assert uninterrupted.count() > 0
    ok, msg = same_rows(restarted.collect(), uninterrupted.collect())
    assert ok, msg
    keys = restarted.select("ticker", "window_start")
    assert keys.distinct().count() == keys.count()


def test_changed_partition_count_is_refused(spark, tmp_path):
    checkpoint = str(tmp_path / "cp")
    jobs.guard_partitions(spark, checkpoint)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        with pytest.raises(RuntimeError):
            jobs.guard_partitions(spark, checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    jobs.guard_partitions(spark, checkpoint)


def test_stream_scoring_and_quote_ingest_match_batch(spark):
    folder = data_dir("sf0.001")
    scored = jobs.stream_score_headlines(spark, folder)
    batch = signals.score_headlines(spark, folder)
    assert scored.exceptAll(batch).count() == 0 and batch.exceptAll(scored).count() == 0
    records = jobs.stream_quote_ingest(spark, folder)
    assert records.exceptAll(ingest.quote_records(spark, folder)).count() == 0
    assert ingest.quote_records(spark, folder).exceptAll(records).count() == 0


def test_stream_dedup_bounds(spark):
    folder = data_dir("sf0.01")
    kept = jobs.stream_dedup_articles(spark, folder)
    batch = ingest.dedup_articles(spark, folder)
    assert kept.select("uid").distinct().count() == ingest.normalize_articles(spark, folder).select("uid").distinct().count()
    # The horizon is longer than the tables' span, so the result is the batch one.
    assert kept.exceptAll(batch).count() == 0 and batch.exceptAll(kept).count() == 0
    short = jobs.stream_dedup_articles(spark, folder, horizon="2 minutes")
    assert short.count() >= batch.count()
    assert short.select("uid").distinct().count() == batch.count()


def test_single_topic_streams_equal_closed_batch_windows(spark):
    folder = data_dir("sf0.001")
    for stream_job, batch_job, decoded in (
        (jobs.stream_window_sentiment, signals.window_sentiment, signals.decoded_news),
        (jobs.stream_window_prices, signals.window_prices, signals.decoded_quotes),
    ):
        latest = decoded(spark, folder).filter(F.col("timestamp").isNotNull()).agg(F.max("timestamp")).first()[0]
        closed = batch_job(spark, folder).filter(F.col("window_end") <= F.lit(latest - dt.timedelta(minutes=2)))
        assert closed.count() > 0
        ok, msg = same_rows(stream_job(spark, folder).collect(), closed.collect())
        assert ok, msg


def _window(ticker, close, minute=0, signal="Mixed / Neutral"):
    return (ticker, at(10, minute), at(10, minute + 5), None, close, float("nan"), signal)


def test_unchanged_windows_give_no_revision(spark, tmp_path):
    """The second batch repeats one window as it was and changes the other."""
    path, topic = str(tmp_path / "live"), sinks.TopicSink("parquet", str(tmp_path / "topic"))
    write, table = jobs.revisions_writer(path, topic, "one"), jobs.insight_revisions(path)
    write(spark.createDataFrame([_window("A", 10.0), _window("B", 10.0)], schemas.INSIGHT), 0)
    second = spark.createDataFrame([_window("A", 10.0), _window("B", 11.0)], schemas.INSIGHT)
    write(second, 1)
    assert [(r.ticker, r.last_close, r.revision) for r in table.read_batch(spark, "one").collect()] == [("B", 11.0, 2)]
    assert topic.read(spark).count() == 3
    write(second, 1)  # a replay adds no revision
    assert table.read(spark).count() == 3


def test_a_new_checkpoint_goes_on_with_the_revisions(spark, tmp_path):
    path, topic = str(tmp_path / "live"), sinks.TopicSink("parquet", str(tmp_path / "topic"))
    jobs.revisions_writer(path, topic, "one")(spark.createDataFrame([_window("A", 10.0)], schemas.INSIGHT), 0)
    jobs.revisions_writer(path, topic, "two")(spark.createDataFrame([_window("A", 12.0)], schemas.INSIGHT), 0)
    revisions = jobs.insight_revisions(path).read(spark)
    assert revisions.count() == 2
    assert [r.last_close for r in jobs.latest_revisions(revisions).collect()] == [12.0]
    values = [json.loads(bytes(r.value))["last_close"] for r in topic.read(spark).collect()]
    assert sorted(values) == [10.0, 12.0]


def test_quote_ingest_sees_previous_closes_of_new_days(spark, tmp_path):
    bars, closes = str(tmp_path / "bars"), str(tmp_path / "closes")
    topic = sinks.TopicSink("parquet", str(tmp_path / "topic"))

    def trading_day(n):
        poll = at(15, 0) + dt.timedelta(days=n)
        spark.createDataFrame([("A", poll.date(), 10.0 * (n + 1))], schemas.PREV_CLOSE).write.mode("append").parquet(closes)
        bar = ("A", poll, poll - dt.timedelta(minutes=1), 30.0, 30.0, 30.0, 30.0, 5)
        spark.createDataFrame([bar], schemas.BAR_POLL).write.mode("append").parquet(bars)

    trading_day(0)
    query = jobs.start_quote_ingest(
        spark.readStream.schema(schemas.BAR_POLL).parquet(bars), lambda: spark.read.parquet(closes), topic,
        str(tmp_path / "checkpoint"), {"processingTime": "0 seconds"},
    )
    try:
        query.processAllAvailable()
        trading_day(1)
        query.processAllAvailable()
    finally:
        query.stop()
    momenta = [json.loads(bytes(r.value))["momentum_pct"] for r in topic.read(spark).collect()]
    assert sorted(momenta) == [50.0, 200.0]
