"""Sentiment scoring: rule cases, native expressions against the per-string scorer."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import lexicon as lex
from tidemark.operators import sentiment
from plain_scorer import LexiconScorer
from tidemark.plans import signals
from tidemark.sources.tables import read_table

FINANCE = lex.Lexicon(dict(lex.FINANCE_TERMS))

# (text, compound with finance terms only)
CASES = [
    (None, 0.0),
    ("", 0.0),
    (" \t\n ", 0.0),
    ("Apple beats estimates and raises guidance for next quarter", 0.0),
    ("Tesla shares plunge after recall announcement", -0.7783),
    ("Company reports flat earnings, in line with expectations", 0.0),
    ("rally", 0.4588),
    ("not rally", -0.357),
    ("very rally", 0.5095),
    ("Stocks RALLY", 0.5766),
    ("rally!", 0.5093),
    ("rally but plunge", -0.6369),
]


def _score(spark, texts, lexicon=FINANCE, **kw):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    out = sentiment.score_text(df, "text", lexicon, **kw).orderBy("id")
    return out.collect()


def test_rule_cases(spark):
    rows = _score(spark, [t for t, _ in CASES])
    for (text, expected), row in zip(CASES, rows):
        assert row.compound == pytest.approx(expected, abs=1e-12), text
    assert rows[0].label == "neutral" and rows[4].label == "bearish" and rows[6].label == "bullish"


def test_blank_text_shares(spark):
    rows = _score(spark, [None, "  ", "a b"], shares=True)
    assert [(r.positive, r.negative, r.neutral) for r in rows[:2]] == [(0.0, 0.0, 1.0), (0.0, 0.0, 1.0)]
    assert rows[2].compound == 0.0


def test_phrases_match_as_one_token(spark):
    rows = _score(spark, ["Apple beats estimates and raises guidance for next quarter"], match_phrases=True)
    assert rows[0].compound == pytest.approx(0.8481, abs=1e-12)
    # Without any multi-word match the result equals the plain scorer.
    plain = _score(spark, ["Tesla shares plunge after recall"], match_phrases=True)
    assert plain[0].compound == pytest.approx(-0.7783, abs=1e-12)


def test_phrase_matching_is_greedy_and_case_blind(spark):
    # "beat estimates" and "short squeeze" both present; upper-case phrase words.
    terms = dict(lex.FINANCE_TERMS)
    scorer = LexiconScorer(terms, match_phrases=True)
    texts = ["SHORT SQUEEZE lifts shares", "not beat estimates", "record profit record revenue!", "very Short squeeze"]
    rows = _score(spark, texts, match_phrases=True)
    for t, r in zip(texts, rows):
        assert r.compound == pytest.approx(scorer(t), abs=1e-4 + 1e-12), t


WORDS = [
    "rally", "RALLY", "plunge", "Plunges", "very", "VERY", "extremely", "slightly", "barely", "not", "never",
    "without", "don't", "isn't", "but", "BUT", "fraud", "bankruptcy", "merger", "sell-off", "upgrade",
    "shares", "the", "a", "I", "!!", "?", "beats", "estimates", "short", "squeeze", "record", "profit",
    "…", "—", "(rally)", "'plunge'", "rally,", "x", "“bullish”", "ＲＡＬＬＹ", "Ünited", "🚀",
]
SEPARATORS = [" ", "  ", "\t", " ", " ", "\n", " ! ", " ?? ", "? ? ? ?"]


@st.composite
def texts(draw):
    n = draw(st.integers(0, 14))
    parts = []
    for _ in range(n):
        parts.append(draw(st.sampled_from(WORDS)))
        parts.append(draw(st.sampled_from(SEPARATORS)))
    return "".join(parts)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts(), min_size=1, max_size=8), st.booleans())
def test_native_scorer_agrees_with_per_string_scorer(spark, batch, phrases):
    scorer = LexiconScorer(lex.FINANCE_TERMS, match_phrases=phrases)
    rows = _score(spark, batch, match_phrases=phrases, shares=True)
    for text, row in zip(batch, rows):
        c, p, n, u = scorer.scores(text)
        assert row.compound == pytest.approx(c, abs=1e-4 + 1e-12), text
        assert -1.0 <= row.compound <= 1.0
        assert (row.positive, row.negative, row.neutral) == pytest.approx((p, n, u), abs=1e-3 + 1e-12), text


def test_real_headlines_agree(spark, small):
    terms = signals.lexicon_terms(spark, small)
    scored = signals.scored_news(spark, small).select("headline", "compound").collect()
    scorer = LexiconScorer(terms.terms)
    assert scored
    for row in scored:
        assert row.compound == pytest.approx(scorer(row.headline), abs=1e-4 + 1e-12), row.headline


def test_lexicon_overlay_finance_wins(spark):
    entries = spark.createDataFrame(
        [("crash", -2.9, "base"), ("crash", -3.2, "finance"), ("good", 1.8, "base"), ("odd", 9.0, "other"),
         ("good", 1.8, "base")],
        "term string, valence double, source string",
    )
    got = {r.term: (r.valence, r.source) for r in lex.lexicon_overlay(entries).collect()}
    assert got == {"crash": (-3.2, "finance"), "good": (1.8, "base")}


def test_lexicon_overlay_laws(spark, small):
    merged = signals.lexicon_overlay(spark, small)
    terms = [r.term for r in merged.collect()]
    assert len(terms) == len(set(terms))
    finance = read_table(spark, small, "lexicon_entries").filter("source = 'finance'")
    assert finance.select("term", "valence", "source").subtract(merged).count() == 0


def test_lexicons_of_any_size_score_alike(spark, medium):
    """20,001 terms and more stay a table; made-up terms that no text holds change no score."""
    small = signals.merged_lexicon(spark, medium).select("term", "valence")
    filler = spark.range(lex.MAX_EMBEDDED_TERMS + 1).selectExpr("concat('zzq', id) AS term", "1.0D AS valence")
    large = lex.open_lexicon(small.unionByName(filler))
    assert isinstance(large, lex.LexiconTable)
    news = signals.decoded_news(spark, medium, "ticker", "headline")
    made_up = [("A", h) for h in (None, "", "x", "RALLY but short squeeze!!", "Record  profit, record profit not fraud", "\\E (rally)")]
    news = news.select("ticker", "headline").unionByName(spark.createDataFrame(made_up, "ticker string, headline string"))
    for phrases in (False, True):
        one, other = (sentiment.score_text(news, "headline", x, match_phrases=phrases, shares=True) for x in (lex.open_lexicon(small), large))
        assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_pluggable_scorer(spark):
    df = spark.createDataFrame([("rally",), (None,)], "text string")

    def factory():
        return lambda t: 0.5 if t else -0.25

    got = [r.compound for r in sentiment.score_with(df, "text", factory).collect()]
    assert got == [0.5, -0.25]


def test_default_path_runs_no_python(spark, small):
    plan = signals.insights(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_real_headlines_agree_with_phrases(spark, small):
    terms = signals.lexicon_terms(spark, small)
    scored = signals.scored_news(spark, small, match_phrases=True).select("headline", "compound").collect()
    scorer = LexiconScorer(terms.terms, match_phrases=True)
    assert any(" " in t for t in terms.terms)
    for row in scored:
        assert row.compound == pytest.approx(scorer(row.headline), abs=1e-4 + 1e-12), row.headline


def test_merge_with_builtin_finance_terms(spark):
    base = spark.createDataFrame([("rally", 1.0), ("good", 1.9)], "term string, valence double")
    merged = {r.term: r.valence for r in lex.merge_lexicons(base, lex.finance_terms(spark)).collect()}
    assert merged["rally"] == 2.0 and merged["good"] == 1.9 and len(merged) == len(lex.FINANCE_TERMS) + 1


def test_large_lexicon_uses_buckets_and_agrees(spark):
    import random

    rng = random.Random(7)
    # A made-up lexicon, large enough to be split into hash buckets.
    words = [f"w{i}" for i in range(3000)] + list(lex.FINANCE_TERMS)
    terms = {w: round(rng.uniform(-4, 4), 1) or 0.5 for w in words}
    big = lex.Lexicon(terms)
    vocab = words[:50] + ["very", "not", "but", "the", "W7", "x"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) + rng.choice(["", "!", "??"]) for _ in range(40)]
    scorer = LexiconScorer(terms)
    rows = _score(spark, texts, lexicon=big)
    for text, row in zip(texts, rows):
        assert row.compound == pytest.approx(scorer(text), abs=1e-4 + 1e-12), text
