"""Batch tables: one-time appends, rewrites by day, stops half way; repair of the insight history."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark import schemas
from tidemark.operators.lexicon import Lexicon
from tidemark.plans.history import compact_history, repair_history
from tidemark.sources.sinks import insight_history

NAN = float("nan")


def _row(ticker, day, minute=0, close=1.0):
    start = dt.datetime(2026, 1, day, 15, minute, 0, 1)
    return (ticker, start, start + dt.timedelta(minutes=5), None, close, NAN, "Bullish")


def _df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.INSIGHT)


def _held(table, spark):
    return sorted((r.ticker, r.window_start.day) for r in table.read(spark).collect())


def test_batches_count_once_also_after_rewrites(spark, tmp_path):
    table = insight_history(str(tmp_path / "history"))
    assert table.read(spark).count() == 0 and not table.compact(spark)
    assert table.append(_df(spark, _row("A", 5), _row("B", 6)), "job", 0)
    assert not table.append(_df(spark, _row("A", 5), _row("B", 6)), "job", 0)
    assert table.append(_df(spark, _row("A", 5)), "other", 0)
    assert not table.append(_df(spark), "job", 1)
    rows = compact_history(spark, table).collect()
    assert sorted((r.ticker, str(r.day)) for r in rows) == [("A", "2026-01-05")] * 2 + [("B", "2026-01-06")]
    assert all(r.window_start.microsecond == 1 and r.avg_sentiment is None and r.avg_momentum_pct != r.avg_momentum_pct for r in rows)
    at = table.snapshot(spark)
    assert [p.day for p in at.parts] == ["2026-01-05", "2026-01-06"]
    assert not table.compact(spark) and table.snapshot(spark) == at
    # A replay of the last batch, then a batch for a day that exists.
    assert not table.append(_df(spark, _row("A", 5), _row("B", 6)), "job", 0)
    assert table.append(_df(spark, _row("C", 6)), "job", 2)
    assert [r.ticker for r in table.read_batch(spark, "job", 2).collect()] == ["C"]
    assert table.compact(spark) and len(table.snapshot(spark).parts) == 2
    assert _held(table, spark) == [("A", 5), ("A", 5), ("B", 6), ("C", 6)]
    assert [r.ticker for r in table.read(spark, dt.datetime(2026, 1, 6)).orderBy("ticker").collect()] == ["B", "C"]


# The topic records below are made up for the test.
def _message(i, ts, **fields):
    value = json.dumps({"ticker": "A", "timestamp": ts.isoformat() + "+00:00", **fields}).encode()
    return (i, b"A", value, ts)


def test_repair_replaces_only_days_that_differ(spark, tmp_path):
    at = [dt.datetime(2026, 1, d, 15, 30) for d in (5, 6, 7)]
    news = spark.createDataFrame([_message(i, t, headline="rally") for i, t in enumerate(at)], schemas.MESSAGE)
    quotes = spark.createDataFrame([_message(i, t, close=2.0, momentum_pct=1.0) for i, t in enumerate(at)], schemas.MESSAGE)
    lexicon = Lexicon({"rally": 2.0})
    table = insight_history(str(tmp_path / "history"))
    # Kept: a window from before the logs and one after their end. Wrong: a row that no record supports.
    table.append(_df(spark, _row("OLD", 2), _row("NEXT", 8), _row("WRONG", 6)), "job", 0)
    assert repair_history(table, news, quotes, lexicon) == ["2026-01-05", "2026-01-06"]
    days = [("A", 5)] * 5 + [("A", 6)] * 5 + [("NEXT", 8), ("OLD", 2)]
    assert _held(table, spark) == days
    assert repair_history(table, news, quotes, lexicon) == []
    # One day with a doubled row; the other days keep their folders.
    folders = {p.folder for p in table.snapshot(spark).parts}
    table.append(table.read(spark).filter("ticker = 'A' AND day(window_start) = 5").limit(1), "job", 1)
    assert repair_history(table, news, quotes, lexicon) == ["2026-01-05"]
    assert _held(table, spark) == days and len(folders & {p.folder for p in table.snapshot(spark).parts}) == len(folders) - 1
