"""Momentum, labels, composite score and signal, display texts."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tidemark.functions import formatting, signals

NAN = float("nan")

# (sentiment, momentum, expected score, expected signal)
COMPOSITE_CASES = [
    (0.0, 0.0, 0.0, "Mixed / Neutral"),
    (0.0, 1.25, 0.1, "Bullish"),
    (0.0, -1.25, -0.1, "Bearish"),
    (0.25, 2.5, 0.35, "Strong Bullish"),
    (-0.25, -2.5, -0.35, "Strong Bearish"),
    (0.5, -2.5, 0.09999999999999998, "Mixed / Neutral"),
    (0.0, 50.0, 0.4, "Strong Bullish"),
    (1.0, -50.0, 0.19999999999999996, "Bullish"),
    (0.9, None, None, "Mixed / Neutral"),
    (0.9, NAN, None, "Mixed / Neutral"),
    (None, 5.0, None, "Mixed / Neutral"),
    (NAN, 5.0, None, "Mixed / Neutral"),
]


def test_composite_cases(spark):
    df = spark.createDataFrame([(s, m) for s, m, _, _ in COMPOSITE_CASES], "s double, m double")
    got = df.select(
        signals.composite_score("s", "m").alias("score"), signals.composite_signal("s", "m").alias("signal")
    ).collect()
    for (s, m, score, signal), row in zip(COMPOSITE_CASES, got):
        assert row.signal == signal, (s, m)
        if score is None:
            assert row.score is None
        else:
            assert row.score == score, (s, m, row.score)


def test_momentum_and_label(spark):
    df = spark.createDataFrame(
        [(105.0, 100.0), (5.0, 0.0), (5.0, None), (NAN, 100.0), (100.0, NAN)], "c double, p double"
    )
    got = [r[0] for r in df.select(signals.momentum_pct("c", "p")).collect()]
    assert got[0] == 5.0 and got[1] == 0.0 and got[2] == 0.0
    assert math.isnan(got[3]) and math.isnan(got[4])
    labels = spark.createDataFrame([(0.15,), (-0.15,), (0.1499,), (-0.1499,), (None,)], "c double")
    assert [r[0] for r in labels.select(signals.sentiment_label("c")).collect()] == [
        "bullish", "bearish", "neutral", "neutral", "neutral",
    ]


@settings(max_examples=30, deadline=None)
@given(
    st.floats(-1, 1, allow_nan=False),
    st.floats(-100, 100, allow_nan=False),
    st.floats(0, 0.5, allow_nan=False),
)
def test_signal_is_monotone(spark, s, m, bump):
    order = ["Strong Bearish", "Bearish", "Mixed / Neutral", "Bullish", "Strong Bullish"]
    df = spark.createDataFrame([(s, m), (s + bump, m), (s, m + bump * 10)], "s double, m double")
    got = [order.index(r[0]) for r in df.select(signals.composite_signal("s", "m")).collect()]
    assert got[1] >= got[0] and got[2] >= got[0]


def test_display_texts_round_exact_binary_half_away(spark):
    vals = [192.375, 1.005, 0.125, 2.675, -0.005, 0.0, -0.0, -0.001, 1.25, -0.5, 0.1, None, NAN]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(
        formatting.price_text("x"), formatting.momentum_text("x"), formatting.sentiment_text("x")
    ).collect()
    from decimal import ROUND_HALF_UP, Decimal

    for v, row in zip(vals, got):
        if v is None or math.isnan(v):
            assert tuple(row) == (None, None, None)
            continue
        q = Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
        body = f"{abs(q):.2f}"
        sign = "-" if q < 0 else "+"
        assert row[0] == "$" + ("-" if q < 0 else "") + body, (v, row)
        assert row[1] == f"{sign}{body}%", (v, row)
        assert row[2] == f"{sign}{body}", (v, row)
    assert got[0][0] == "$192.38" and got[1][0] == "$1.00" and got[2][0] == "$0.13"


@settings(max_examples=40, deadline=None)
@given(st.floats(-1e6, 1e6, allow_nan=False))
def test_display_text_matches_exact_decimal(spark, v):
    from decimal import ROUND_HALF_UP, Decimal

    row = spark.createDataFrame([(v,)], "x double").select(formatting.sentiment_text("x")).first()
    q = Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert row[0] == f"{'-' if q < 0 else '+'}{abs(q):.2f}"


@pytest.mark.parametrize(
    "signal,color",
    [
        ("Strong Bullish", "#0f9d58"),
        ("Bullish", "#66bb6a"),
        ("Mixed / Neutral", "#9e9e9e"),
        ("Bearish", "#ef5350"),
        ("Strong Bearish", "#c62828"),
        ("Something else", "#9e9e9e"),
        (None, "#9e9e9e"),
    ],
)
def test_signal_colors(spark, signal, color):
    df = spark.createDataFrame([(signal,)], "s string")
    assert df.select(signals.signal_color(F.col("s"))).first()[0] == color
