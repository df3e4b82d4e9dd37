"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "quote_messages",
    "news_messages",
    "article_polls",
    "bar_polls",
    "prev_closes",
    "watchlists",
    "lexicon_entries",
    "events",
    "documents",
)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(_key(r)))


def same_rows(spark_rows, ref_rows, rel: float = 1e-9) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(ref_rows)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"column counts differ: {x} vs {y}"
        for u, w in zip(x, y):
            if u[0] == "f" and w[0] == "f":
                if not math.isclose(u[1], w[1], rel_tol=rel, abs_tol=1e-9):
                    return False, f"value differs: {x} vs {y}"
            elif u != w:
                return False, f"value differs: {x} vs {y}"
    return True, "ok"
