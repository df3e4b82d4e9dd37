"""Decoding topic records and encoding keyed records: tolerance and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import articles
from tidemark.plans import ingest, signals
from tidemark.sources import sinks, topics
from tidemark.sources.tables import read_table

UTC = dt.timezone.utc


def _messages(spark, values):
    rows = [(i, None, v, dt.datetime(2026, 1, 5, 15, 0, tzinfo=UTC)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_quote_decoding_is_tolerant(spark):
    # Made-up quote records, some deliberately malformed.
    values = [
        b'{"ticker": "AAPL", "timestamp": "2026-01-05T15:00:10.123456+00:00", "open": 1.0, "high": 2.0,'
        b' "low": 0.5, "close": 1.5, "volume": 3000000000, "momentum_pct": NaN, "exchange": "X"}',
        b'{"ticker": " AAPL", "timestamp": "2026-01-05T15:00:10Z", "close": "n/a", "volume": 12.5}',
        b'{"ticker": "AAPL", "timestamp": "2026-01-05T25:00:10+00:00", "close": 2.0}',
        b'{"ticker": "AAPL", "timestamp": "05/01/2026", "close": 2.0, "momentum_pct": null}',
        b'{"ticker": "AAPL", "timestamp": "2026-01-05", "close": 2.0}',
        b'{"ticker": "AAPL", "timestamp": "2026-01-05T15:00:10+00:00", "cl',
        b"",
        b"\xff\xfe{}",
        b"[1, 2]",
        b"heartbeat",
        b'{"ticker": "AAPL", "timestamp": "2026-01-05T15:00:10.5-05:00", "close": ""}',
    ]
    rows = {r.msg_id: r for r in topics.decode_quotes(_messages(spark, values)).collect()}
    r0 = rows[0]
    assert r0.ticker == "AAPL" and r0.volume == 3000000000 and math.isnan(r0.momentum_pct)
    assert r0.timestamp == dt.datetime(2026, 1, 5, 15, 0, 10, 123456) and r0.valid_json
    r1 = rows[1]
    assert r1.ticker == " AAPL" and r1.close is None and r1.volume is None and r1.timestamp is not None
    assert rows[2].timestamp is None and rows[2].close == 2.0
    assert rows[3].timestamp is None and rows[3].momentum_pct is None
    assert rows[4].timestamp is None
    for i in (5, 6, 7, 8, 9):
        assert not rows[i].valid_json and rows[i].ticker is None and rows[i].close is None, i
    assert rows[10].timestamp == dt.datetime(2026, 1, 5, 20, 0, 10, 500000) and rows[10].close is None


def test_only_json_decodes(spark):
    # Made-up records: single quotes, and text, braces or values after the object.
    bad = [b"{'ticker': 'AAPL', 'close': 1.5}", b'{"ticker": "AAPL", "close": 1.5} x',
           b'{"ticker": "A"} {"x": 1}', b'{"ticker": "A"}}', b'{"ticker": "A"}, {"x": 1}', b'{"ticker": "A"}] x}', b'{"ticker": "A"},}']
    good = [b'{"ticker": "A", "close": 1.5} \n', b'{"x": {"y": 1}, "ticker": "A", "close": 1.5}', b'{"y": "}", "ticker": "A", "close": 1.5}']
    rows = sorted(topics.decode_quotes(_messages(spark, bad + good)).collect(), key=lambda r: r.msg_id)
    assert [(r.valid_json, r.ticker, r.close) for r in rows] == [(False, None, None)] * len(bad) + [(True, "A", 1.5)] * len(good)


def test_payloads_are_exactly_one_value(spark):
    # Made-up payloads.
    expected = {
        '{"title": "a"} ': None, '{"title": "a"} x': "malformed", '{"title": "a"} {"b": 1}': "malformed",
        '{"title": "a"}}': "malformed", "[1] x": "malformed", "null x": "malformed", "5 5": "malformed", "1,2": "malformed",
        "[1]": "not_object", "null": "not_object", "5": "not_object", " \n": "empty", "": "empty", "{": "malformed",
    }
    payloads = spark.createDataFrame([(p,) for p in expected], "payload string")
    assert {r.payload: r.reason for r in articles.parse_payloads(payloads).collect()} == expected


def test_text_fields_take_json_strings_only(spark):
    # Made-up records whose ticker is a number, an object, a flag, and text that looks like each.
    tickers = ['123', '{"ticker": 1}', "true", '"123"', '"{x}"', '"true"', "null", '5, "x": {"ticker": "q"}']
    values = [f'{{"ticker": {t}, "close": 1.5, "low": NaN}}'.encode() for t in tickers]
    rows = sorted(topics.decode_quotes(_messages(spark, values)).collect(), key=lambda r: r.msg_id)
    assert [r.ticker for r in rows] == [None, None, None, "123", "{x}", "true", None, None]
    assert all(r.valid_json and r.close == 1.5 for r in rows)


def test_news_decoding_resolves_escapes(spark):
    # Made-up news records.
    values = [
        json.dumps({"ticker": "MSFT", "timestamp": "2026-01-05T15:00:00+00:00", "headline": "Café \U0001F680 soars",
                    "summary": None, "publisher": "unknown", "link": "", "sentiment_hint": 1}).encode(),
        b'{"ticker": "MSFT", "timestamp": "not-a-time", "headline": null}',
    ]
    rows = {r.msg_id: r for r in topics.decode_news(_messages(spark, values)).collect()}
    assert rows[0].headline == "Café 🚀 soars" and rows[0].summary is None and rows[0].publisher == "unknown"
    assert rows[1].timestamp is None and rows[1].headline is None and rows[1].valid_json


def test_quarantine_covers_table_once(spark, medium):
    raw = read_table(spark, medium, "quote_messages")
    passing, failing = topics.split_quarantine(raw, topics.decode_quotes)
    assert passing.count() + failing.count() == raw.count()
    assert passing.join(failing, "msg_id").count() == 0
    reasons = {r.reason for r in failing.select("reason").distinct().collect()}
    assert reasons <= {"not_json", "no_ticker", "bad_timestamp"}
    assert failing.filter(F.col("value").isNull() & (F.col("reason") != "not_json")).count() == 0


def test_quote_records_round_trip(spark, small):
    snaps = ingest.quote_snapshots(spark, small)
    records = sinks.encode_quotes(snaps)
    decoded = topics.decode_quotes(records.withColumn("msg_id", F.lit(0)).withColumn("publish_ts", F.current_timestamp()))
    cols = [f.name for f in schemas.QUOTE.fields]
    assert decoded.filter(~F.col("valid_json")).count() == 0
    assert decoded.select(*cols).exceptAll(snaps.select(*cols)).count() == 0
    assert snaps.select(*cols).exceptAll(decoded.select(*cols)).count() == 0
    keys = records.select(F.col("key").cast("string").alias("k"), F.get_json_object(F.col("value").cast("string"), "$.ticker").alias("t"))
    assert keys.filter(F.col("k") != F.col("t")).count() == 0
    sample = records.first().value.decode()
    assert "+00:00" in sample and len(json.loads(sample)) == 8


def test_news_records_round_trip(spark, small):
    news = ingest.dedup_articles(spark, small)
    records = sinks.encode_news(news)
    decoded = topics.decode_news(records.withColumn("msg_id", F.lit(0)).withColumn("publish_ts", F.current_timestamp()))
    cols = [f.name for f in schemas.NEWS.fields]
    assert decoded.select(*cols).exceptAll(news.select(*cols)).count() == 0
    assert news.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_numbers_given_as_strings_are_null(spark):
    # Made-up quote records with special values as JSON strings and as bare tokens.
    values = [
        b'{"ticker": "A", "close": "NaN", "momentum_pct": NaN, "high": "Infinity", "low": -Infinity}',
    ]
    row = topics.decode_quotes(_messages(spark, values)).first()
    assert row.close is None and math.isnan(row.momentum_pct)
    assert row.high is None and row.low == float("-inf")


def test_record_folders_read_as_batch_and_stream(spark, tmp_path, small):
    folder = str(tmp_path / "topic")
    sink = sinks.TopicSink("parquet", folder)
    sink.write_batch(read_table(spark, small, "quote_messages"))
    source = sinks.TopicSink("parquet", folder)
    batch = sinks.read_records(spark, source, stream=False)
    assert batch.count() == read_table(spark, small, "quote_messages").count()
    stream = sinks.read_records(spark, source)
    assert stream.isStreaming
    seen = topics.decode_quotes(stream).select("msg_id", "ticker", "close")
    query = seen.writeStream.format("memory").queryName("record_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("record_folder").count() == batch.count()


def test_values_are_parsed_once(spark, small):
    # The NULL-ticker filter and the join keys must not pull the parse into a pushed-down filter.
    plan = signals.window_prices(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(ticker") == 1


def test_print_rows_shows_every_row_untruncated(spark, capsys):
    from tidemark.streaming.jobs import print_rows

    print_rows(spark.range(50).selectExpr("id", "repeat('x', 100) AS text"))
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 51 and all(line.endswith("x" * 100) for line in lines[1:])
