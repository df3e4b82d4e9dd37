"""Streaming jobs over tables that are stored as folders of part files, or hold no rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from tidemark import schemas
from tidemark.plans import ingest, signals
from tidemark.streaming import jobs

START = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)


# The topic records and bars below are made up for the tests.
def _message(n, minute, **fields):
    time = START + dt.timedelta(minutes=minute)
    return n, b"A", json.dumps({"ticker": "A", "timestamp": time.isoformat(), **fields}).encode(), time


def _rows():
    quote = {"open": 1.0, "high": 1.0, "low": 1.0, "volume": 1}
    polls = [START + dt.timedelta(minutes=m) for m in range(6)]
    return {
        "news_messages": [_message(n, 5 * n, headline="shares rally", summary="", publisher="", link="") for n in range(9)],
        "quote_messages": [_message(n, 5 * n, close=10.0 + n, momentum_pct=1.0 * n, **quote) for n in range(9)],
        "lexicon_entries": [],
        "bar_polls": [("A", poll, poll - dt.timedelta(minutes=1), 30.0, 30.0, 30.0, 30.0, 5) for poll in polls],
        "prev_closes": [("A", START.date(), 10.0)],
    }


def _store(spark, folder, empty=False):
    for name, rows in _rows().items():
        table = spark.createDataFrame([] if empty else rows, schemas.TABLES[name])
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    return _store(spark, tmp_path_factory.mktemp("parts"))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _store(spark, tmp_path_factory.mktemp("empty"), empty=True)


def _closed(rows):
    """Rows of the windows that the 2-minute watermark has closed: the last message comes at 10:40."""
    end = START + dt.timedelta(minutes=38)
    return [r for r in rows.collect() if r.window_end.astimezone(dt.timezone.utc) <= end]


def _check(streamed, expected):
    assert expected
    ok, msg = same_rows(streamed.collect(), expected)
    assert ok, msg


def test_insights(spark, parts, empty):
    _check(jobs.stream_insights(spark, parts), _closed(signals.insights(spark, parts)))
    _check(jobs.insights_job(spark, parts), _closed(signals.insights(spark, parts)))
    assert jobs.stream_insights(spark, empty).count() == 0


def test_quote_ingest(spark, parts, empty):
    _check(jobs.stream_quote_ingest(spark, parts), ingest.quote_records(spark, parts).collect())
    assert jobs.stream_quote_ingest(spark, empty).count() == 0


def test_score_headlines(spark, parts, empty):
    _check(jobs.stream_score_headlines(spark, parts), signals.score_headlines(spark, parts).collect())
    assert jobs.stream_score_headlines(spark, empty).count() == 0


def test_window_prices(spark, parts, empty):
    _check(jobs.stream_window_prices(spark, parts), _closed(signals.window_prices(spark, parts)))
    assert jobs.stream_window_prices(spark, empty).count() == 0


def test_window_sentiment(spark, parts, empty):
    _check(jobs.stream_window_sentiment(spark, parts), _closed(signals.window_sentiment(spark, parts)))
    assert jobs.stream_window_sentiment(spark, empty).count() == 0


def test_arriving_logs_are_shared_out(spark, tmp_path):
    """Each range of a log that is stored as one file arrives in several."""
    for name, rows in _rows().items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    out = jobs.run_in_parts(spark, str(tmp_path), parts=2)
    arrived = spark.read.option("recursiveFileLookup", "true").parquet(f"{out.history}/../in/quotes")
    files = {r[0] for r in arrived.select(F.input_file_name()).collect()}
    assert arrived.count() == 9 and all(sum(f"part-{p:04d}/" in f for f in files) > 1 for p in range(2))
