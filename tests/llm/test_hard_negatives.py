"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tile string, rank int"


def vectors(seed: int, n: int = 240, width: int = 20) -> list[tuple]:
    """Made-up vectors in a few directions, some of them equal, and odd rows."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre = draw.choice(centres)
        rows.append((i, [c + draw.gauss(0, 0.3) for c in centre], draw.randint(0, 2)))
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)]
    odd = [(2000, None, 1), (2001, rows[0][1], None), (2002, [float("nan")] * width, 1), (2003, [None] * width, 1),
           (2004, [float("inf")] * width, 1), (2005, [], 0), (2006, rows[0][1][:5], 1), rows[3]]
    return [(*r, "t", 1) for r in rows + odd]


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    scaled = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label, *_ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a in (i for i in scaled if i % every == 0):
        score = {i: sum(x * y for x, y in zip(scaled[a][1], v)) for i, (_, v) in scaled.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and scaled[i][0] == scaled[a][0]][:5]:
            near = [i for i in order if scaled[i][0] != scaled[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("small_tiles", [False, True])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, small_tiles):
    if small_tiles:
        monkeypatch.setattr(hard_negatives, "TILE_ROWS", 20)
        monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    rows = vectors(5)
    given = spark.createDataFrame(rows, SCHEMA)
    # Components as the table holds them, rounded to floats.
    rows = [tuple(r) for r in given.collect()]
    got = hard_negatives.mine(given, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == expected


def test_large_components_keep_exact_scores(spark):
    rows = [(i, [100_000.0 + i, -99_000.5, float(i)], i % 2, "t", 1) for i in range(30)]
    given = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(given, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force([tuple(r) for r in given.collect()], 5)


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
