"""The table of minute bars: newest values win in any order, unchanged days stay, restarts lose nothing."""

from __future__ import annotations

import datetime as dt
import random

from compare import same_rows

from tidemark import schemas
from tidemark.streaming import bars

T0 = dt.datetime(2026, 1, 5, 23, 57)
MINUTE = dt.timedelta(minutes=1)


def polled(seed: int) -> list[tuple]:
    """Made-up polls around midnight: repeated, unfinished, incomplete and tied bars."""
    rng = random.Random(seed)
    rows = []
    for poll in range(12):
        for ticker in ("A", "a", "B"):
            for back in range(4):
                at = T0 + MINUTE * (poll - back)
                price = rng.choice([1.0, 2.0, 3.0])
                close = rng.choice([price, price, price, None, float("nan")])
                rows.append((ticker, T0 + MINUTE * poll + dt.timedelta(seconds=20), at, price, price, price, close, rng.randrange(3)))
    return rows + rows[:40]


def newest(rows: list[tuple]) -> list[tuple]:
    best = {}
    for ticker, poll, at, o, h, low, close, volume in rows:
        if close is not None and close == close:
            best[ticker, at] = max(best.get((ticker, at), (dt.datetime.min,)), (poll, close, volume, o, h, low))
    return [(t, at, o, h, low, c, v, poll, poll >= at + MINUTE) for (t, at), (poll, c, v, o, h, low) in best.items()]


def test_bars_do_not_depend_on_batches(spark, tmp_path):
    rows = polled(1)
    for name, parts in (("one", 1), ("three", 3), ("seven", 7)):
        shuffled = random.Random(parts).sample(rows, len(rows))
        table = bars.minute_bars(str(tmp_path / name))
        for part in range(parts):
            bars.merge_bars(table, spark.createDataFrame(shuffled[part::parts], schemas.BAR_POLL))
        ok, message = same_rows(table.read(spark).collect(), newest(rows))
        assert ok, message


def test_only_days_with_a_changed_bar_are_rewritten(spark, tmp_path):
    rows, table = polled(2), bars.minute_bars(str(tmp_path / "bars"))

    def merge(rows):
        return bars.merge_bars(table, spark.createDataFrame(rows, schemas.BAR_POLL))

    assert merge(rows) == ["2026-01-05", "2026-01-06"]
    before = {p.day: p.folder for p in table.snapshot(spark).parts}
    assert merge(rows) == []
    # An older poll, and a newer one that is incomplete.
    assert merge([("A", T0 - MINUTE, T0, 9.0, 9.0, 9.0, 9.0, 9), ("A", T0 + 60 * MINUTE, T0, 9.0, 9.0, 9.0, None, 9)]) == []
    assert merge([("A", T0 + 60 * MINUTE, T0, 9.0, 9.0, 9.0, 9.0, 9), rows[-1]]) == ["2026-01-05"]
    after = {p.day: p.folder for p in table.snapshot(spark).parts}
    assert after["2026-01-06"] == before["2026-01-06"] and after["2026-01-05"] != before["2026-01-05"]
    assert table.read(spark).filter("ticker = 'A' AND close = 9").count() == 1


def test_restarted_stream_gives_the_same_table(spark, tmp_path):
    rows, polls = polled(3), str(tmp_path / "polls")
    for part in range(3):
        spark.createDataFrame(rows[part::3], schemas.BAR_POLL).coalesce(1).write.mode("append").parquet(polls)
        stream = spark.readStream.schema(schemas.BAR_POLL).option("maxFilesPerTrigger", "1").parquet(polls)
        query = bars.start_bar_history(stream, str(tmp_path / "bars"), str(tmp_path / "checkpoint"), {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    ok, message = same_rows(bars.minute_bars(str(tmp_path / "bars")).read(spark).collect(), newest(rows))
    assert ok, message
