"""Late-row report, document scoring, dashboard refresh and quarantine tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import data_dir
from tidemark import schemas
from plain_scorer import LexiconScorer
from tidemark.plans import signals
from tidemark.streaming.late import late_row_report

UTC = dt.timezone.utc


def at(hh, mm, ss=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss, tzinfo=UTC)


def _msg(i, ts, publish, ticker="A", news=False):
    body = {"ticker": ticker, "timestamp": ts.isoformat()}
    body.update({"headline": "rally"} if news else {"close": 1.0, "momentum_pct": 0.0})
    return (i, ticker.encode(), json.dumps(body).encode(), publish)


def test_late_rows_against_hand_computed_watermarks(spark):
    # Made-up arrivals: batch = publish minute; watermark = min over topics of
    # (greatest event time of earlier batches) - 2 minutes.
    quotes = [
        _msg(1, at(10, 0, 10), at(10, 0, 20)),
        _msg(2, at(10, 9, 0), at(10, 9, 5)),
        _msg(3, at(10, 6, 30), at(10, 10, 1)),   # late: watermark at 10:10 is 10:07
        _msg(4, at(10, 1, 0), at(10, 11, 0)),    # all of its windows closed
    ]
    news = [
        _msg(11, at(10, 8, 0), at(10, 8, 10), news=True),
        _msg(12, at(10, 9, 30), at(10, 9, 40), news=True),
    ]
    q = spark.createDataFrame(quotes, schemas.MESSAGE)
    n = spark.createDataFrame(news, schemas.MESSAGE)
    rows = {r.msg_id: r for r in late_row_report(q, n).collect()}
    assert rows[1].watermark is None and rows[1].status == "on_time"
    # Batch 10:10 saw quotes up to 10:09 and news up to 10:09:30 before it.
    assert rows[3].watermark == dt.datetime(2024, 1, 1, 10, 7)
    # 10:06:30 lies in the windows starting 10:02 to 10:06; only 10:02's ends by 10:07.
    starts = [dt.datetime(2024, 1, 1, 10, 6 - j) for j in range(5)]
    closed = sum(1 for s in starts if s + dt.timedelta(minutes=5) <= dt.datetime(2024, 1, 1, 10, 7))
    assert rows[3].windows_closed == closed == 1 and rows[3].late and rows[3].status == "partly_counted"
    assert rows[4].status == "dropped" and rows[4].windows_counted == 0
    assert rows[12].watermark is not None and not rows[12].late


def test_documents_scored_whole(spark):
    folder = data_dir("sf0.001")
    terms = signals.lexicon_terms(spark, folder).terms
    scorer = LexiconScorer(terms)
    got = {r.doc_id: r.compound for r in signals.score_documents(spark, folder).collect()}
    docs = signals.read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for d in docs:
        assert got[d.doc_id] == pytest.approx(scorer(d.text), abs=1e-4 + 1e-12), d.doc_id


def test_quarantine_tables_keep_raw_bytes(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "q")
    reasons = signals.quarantine_messages(spark, folder, "quote_messages", signals.topics.decode_quotes, out)
    stored = spark.read.parquet(out)
    assert stored.count() == reasons.count() > 0
    assert set(stored.columns) >= {"msg_id", "publish_ts", "reason", "key", "value"}


def test_scorer_replaces_the_lexicon_rules(spark):
    folder = data_dir("sf0.001")
    by_length = signals.score_with_scorer(spark, folder, lambda: lambda text: min(len(text) / 100, 1.0)).collect()
    assert by_length and all(r.compound == min(len(r.headline or "") / 100, 1.0) for r in by_length)
    score = signals.price_direction_scorer()
    # Made-up headlines.
    assert [score(t) for t in ("Acme soars, RISES", "Acme gains as Bolt falls and sinks", "Acme", "")] == [1.0, -1 / 3, 0.0, 0.0]
    built_in = {r.msg_id: r.compound for r in signals.score_headlines(spark, folder).collect()}
    rows = signals.score_with_scorer(spark, folder).collect()
    assert all(r.compound == score(r.headline or "") for r in rows)
    assert any(r.compound != built_in[r.msg_id] for r in rows)


def test_publishing_jobs_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.plans import ingest
    from tidemark.sources import topics

    folder = data_dir("sf0.001")
    cols = [f.name for f in schemas.QUOTE.fields]
    records = ingest.quote_ingest(spark, folder)
    decoded = topics.decode_quotes(records.withColumn("msg_id", F.lit(0)).withColumn("publish_ts", F.current_timestamp()))
    snaps = ingest.quote_snapshots(spark, folder)
    assert decoded.select(*cols).exceptAll(snaps).count() == 0 and snaps.exceptAll(decoded.select(*cols)).count() == 0
    news_cols = [f.name for f in schemas.NEWS.fields]
    folder = data_dir("sf0.01")
    news = ingest.news_ingest(spark, folder, rejected=str(tmp_path / "rejected"))
    rejected = ingest.quarantine_article_payloads(spark, folder)
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == rejected.count() > 0
    back = topics.decode_news(news.withColumn("msg_id", F.lit(0)).withColumn("publish_ts", F.current_timestamp()))
    first = ingest.dedup_articles(spark, folder).select(*news_cols)
    assert back.select(*news_cols).exceptAll(first).count() == 0 and first.exceptAll(back.select(*news_cols)).count() == 0


def test_insights_job_history_equals_append_stream(spark):
    from compare import same_rows

    from tidemark.streaming import jobs

    folder = data_dir("sf0.001")
    ok, msg = same_rows(jobs.insights_job(spark, folder).collect(), jobs.stream_insights(spark, folder).collect())
    assert ok, msg
