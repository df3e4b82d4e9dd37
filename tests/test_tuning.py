"""Tuned signal weights against numpy, and the learned headline scorer on held-out headlines."""

from __future__ import annotations

import collections
import datetime as dt
import random

import numpy as np
import pytest
from compare import same_rows

from tidemark.operators import headline_model
from tidemark.plans import signals, tuning

T0 = dt.datetime(2026, 1, 5, 15, 0)


def fit(rows, weight):
    if len(rows) < 2:
        return None
    s, m, y = np.array(rows).T
    x = weight * s + (1 - weight) * np.clip(m / 5, -1, 1)
    return None if np.ptp(x) < 1e-9 or np.ptp(y) < 1e-9 else float(np.corrcoef(x, y)[0, 1])


def test_tuned_weights_equal_a_search_over_all_earlier_rows(spark):
    random.seed(4)
    nan, inf = float("nan"), float("inf")
    days = collections.defaultdict(list)
    days[0] = [(0.5, 1.0, 2.0)]  # one row fits nothing
    days[1] = [(0.3, 2.0, 1.0)] * 3  # constant
    for day in range(2, 7):
        for _ in range(40):
            s, m = random.uniform(-1, 1), random.uniform(-9, 9)
            days[day].append((s, m, s * (day - 2) * 1.5 + max(-1, min(1, m / 5)) + random.gauss(0, 0.1)))
    rows = [(T0 + dt.timedelta(days=d), *r) for d, held in days.items() for r in held]
    rows += [(T0, nan, 1.0, 1.0), (T0, 1.0, None, 1.0), (T0, 1.0, 1.0, inf), (T0 + dt.timedelta(days=9), 1.0, 1.0, None)]
    priced = spark.createDataFrame(rows, "window_start timestamp, avg_sentiment double, avg_momentum_pct double, return_pct double")

    expected, earlier = [], []
    for day, test in sorted(days.items()):
        fits = {k: fit(earlier, k / 10) for k in range(11)}
        known = [f for f in fits.values() if f is not None]
        tied = [k for k, f in fits.items() if not known or (f is not None and f >= max(known) - 1e-9)]
        best = min(tied, key=lambda k: (abs(k - 6), k))
        expected.append((T0.date() + dt.timedelta(days=day), len(earlier), best / 10, len(test), fit(test, best / 10), fit(test, 0.6)))
        earlier += test
    assert len({r[2] for r in expected}) > 2
    ok, message = same_rows(tuning.tune_weights(priced).collect(), expected)
    assert ok, message


def test_equal_fits_take_the_weight_nearest_to_the_default(spark):
    # Sentiment and clamped momentum are the same number, so every weight fits alike.
    rows = [(T0 + dt.timedelta(days=d), v, v * 5, v * 2) for d in (0, 1) for v in (-0.5, 0.1, 0.4)]
    got = tuning.tune_weights(spark.createDataFrame(rows, "window_start timestamp, avg_sentiment double, avg_momentum_pct double, return_pct double"))
    assert {r.weight for r in got.collect()} == {0.6}


def test_scorer_judges_headlines_it_has_not_seen(spark, medium, tmp_path):
    path = str(tmp_path / "model")
    rows = tuning.train_headline_scorer(spark, medium, path).collect()
    assert len(rows) == len({r.headline for r in rows}) and all(r.headline.strip() for r in rows)
    for label, sign in (("bullish", 1), ("bearish", -1)):
        held_out = [r.compound * sign > 0 for r in rows if r.rule_label == label]
        assert len(held_out) > 200 and np.mean(held_out) >= 0.9

    # A model trained without the headline gives the same score.
    model = headline_model.load_model(spark, path)
    for r in [r for r in rows if r.rule_label != "neutral"][::60]:
        counts = np.zeros_like(model.counts)
        for other in rows:
            if other.rule_label != "neutral" and other.headline != r.headline:
                counts[headline_model.CLASSES.index(other.rule_label), [*headline_model.slots_of(other.headline), headline_model.SLOTS]] += 1
        assert headline_model.HeadlineModel(counts).compound(r.headline) == pytest.approx(r.compound, abs=1e-12)

    # The saved scorer takes the place of the rules in the scoring job.
    scored = signals.score_with_scorer(spark, medium, model.scorer).collect()
    assert all(r.compound == model.compound(r.headline or "") for r in scored)
    assert model.compound("") == model.compound(" \n") == 0.0


def test_scorer_without_both_kinds_of_examples(spark, tmp_path):
    headlines = spark.createDataFrame([("up we go", "bullish"), ("still up", "bullish"), ("down", "bearish"), ("?!", "neutral")], "headline string, rule_label string")
    for name, rows, expected in (("one", headlines.filter("rule_label != 'bearish'"), {0.0}), ("none", headlines.limit(0), set())):
        headline_model.train(rows).write.parquet(str(tmp_path / name))
        judged = headline_model.judge(rows, headline_model.load_model(spark, str(tmp_path / name)))
        assert {r.compound for r in judged.collect()} == expected
    headline_model.train(headlines).write.parquet(str(tmp_path / "both"))
    judged = {r.headline: r.compound for r in headline_model.judge(headlines, headline_model.load_model(spark, str(tmp_path / "both"))).collect()}
    # Without its only bearish headline the scorer has nothing to tell apart.
    assert judged["down"] == 0.0 and judged["?!"] == 0.0 and judged["still up"] > 0
