"""Lexicon-based sentiment scoring of a text column, as native Spark expressions.

The rules (a VADER-style scorer restricted to a caller's lexicon):

1. NULL or blank text scores 0.0 (label neutral, shares 0/0/1).
2. Split on white space; strip ASCII punctuation from token ends unless
   fewer than 3 characters would remain; drop 1-character tokens.
3. A token's valence is the lexicon value of its lower-cased form, else 0.
4. If some but not all tokens are upper case, an upper-case lexicon token
   gains 0.733 in magnitude.
5. Each of the 3 preceding tokens that is not itself in the lexicon
   (weights 1, 0.95, 0.9 by distance) modifies the valence: 'very' and
   'extremely' add 0.293 in magnitude (plus 0.733 when upper case as in
   rule 4), 'slightly' and 'barely' subtract it; 'not', 'never', 'without'
   or any token containing "n't" multiply it by -0.74.
6. Valences before the first 'but' are halved, those after it x1.5.
7. Sum; a non-zero sum moves away from zero by 0.292 per '!' (at most 4),
   plus 0.18 per '?' when there are 2-3 of them, or 0.96 for more.
8. compound = s / sqrt(s^2 + 15), rounded to 4 places.

Optionally (``match_phrases=True``) multi-word lexicon terms are matched
left to right, longest first, and merged into one token before rule 3.
NLTK's idiom, 'least' and 'kind of' special cases are not applied.

Everything is built from ``split``, ``transform``, ``filter`` and
``aggregate`` over one row's tokens, so scoring is stateless, partitions
with the data and needs no Python worker. The lexicon is embedded in the
plan: a small one as a map behind a hash-set IN test, a large one (above a
few hundred terms) as many small maps bucketed by the token's hash. A lexicon
too large for that stays a table; each text is joined with the terms it holds.
Other models go through :func:`score_with`.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import DEFAULT_LABEL, LabelSpec
from tidemark.functions.signals import sentiment_label
from tidemark.operators.lexicon import Lexicon, LexiconTable

# White space as Python's str.split() sees it.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION = r"[!-/:-@\[-`{-~]"
PUNCTUATION_CHARS = tuple("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")

# Modifier words and constants of the scoring rules.
BOOSTERS = ("very", "extremely")
DAMPENERS = ("slightly", "barely")
NEGATORS = ("not", "never", "without")
NEGATOR_SUFFIX = "n't"
BOOSTER_INCR = 0.293
CAPS_INCR = 0.733
NEGATION_SCALAR = -0.74
LOOKBACK_WEIGHTS = (1.0, 0.95, 0.9)
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_INCR = 0.292
EXCLAMATION_MAX = 4
QUESTION_INCR = 0.18
QUESTION_MAX_INCR = 0.96
NORMALIZE_ALPHA = 15.0

# Private-use markers for phrase merging (Unicode noncharacters).
_OPEN, _CLOSE, _JOIN = "\ufdd0", "\ufdd1", "\ufdd2"


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(f"^{WHITESPACE}*$")


def tokens(text: Column) -> Column:
    """Rule 2: the scored tokens of ``text`` as an array column."""
    raw = F.filter(F.split(text, f"{WHITESPACE}+"), lambda t: F.length(t) > 0)

    def strip(t: Column) -> Column:
        edge = F.left(t, F.lit(1)).isin(*PUNCTUATION_CHARS) | F.right(t, F.lit(1)).isin(*PUNCTUATION_CHARS)
        s = F.regexp_replace(t, f"^{PUNCTUATION}+|{PUNCTUATION}+$", "")
        return F.when(~edge, t).when(F.length(s) <= 2, t).otherwise(s)

    return F.filter(F.transform(raw, strip), lambda t: F.length(t) > 1)


def _escape(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def merge_phrases(toks: Column, phrases: list[str]) -> Column:
    """Merge runs of tokens that spell a multi-word term into one token.

    Left-to-right, longest match first, tokens never reused; words of a
    merged token are joined by a private marker. Matching is on the
    lower-cased forms (case-insensitive regex over the space-joined tokens).
    """
    if not phrases:
        return toks
    alternation = "|".join(_escape(p) for p in phrases)
    return _merged(toks, F.lit(f"(?iu)(?<![^ ])(?:{alternation})(?![^ ])"))


def _merged(toks: Column, pattern: Column) -> Column:
    joined = F.array_join(toks, " ")
    marked = F.regexp_replace(joined, pattern, F.lit(f"{_OPEN}$0{_CLOSE}"))
    glued = F.regexp_replace(marked, f" (?=[^{_OPEN}{_CLOSE}]*{_CLOSE})", _JOIN)
    merged = F.split(F.regexp_replace(glued, f"[{_OPEN}{_CLOSE}]", ""), " ")
    return F.when(F.size(toks) == 0, toks).when(F.instr(marked, _OPEN) == 0, toks).otherwise(merged)


def _merge_found_phrases(toks: Column) -> Column:
    """As :func:`merge_phrases`, for the multi-word terms among the row's own ``_found`` terms."""
    phrases = F.filter(F.map_keys("_found"), lambda t: F.contains(t, F.lit(" ")))
    longest = F.array_sort(F.transform(phrases, lambda t: F.struct(-F.size(F.split(t, " ")), -F.length(t), t.alias("t"))))
    quoted = F.transform(longest, lambda p: F.concat(F.lit("\\Q"), F.replace(p["t"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))
    pattern = F.concat(F.lit("(?iu)(?<![^ ])(?:"), F.array_join(quoted, "|"), F.lit(")(?![^ ])"))
    return F.when(F.coalesce(F.size(phrases), F.lit(0)) <= 0, toks).otherwise(_merged(toks, pattern))


def _is_upper(t: Column) -> Column:
    return (F.upper(t) == t) & (F.lower(t) != t)


# Above this many terms the lexicon is split into hash buckets of about
# BUCKET_SIZE terms each, so a lookup scans one small map, not all terms.
BUCKET_THRESHOLD = 256
BUCKET_SIZE = 8


def _lexicon_lookup(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A function from a lower-cased token to its valence (NULL if absent).

    Map lookups scan the map's keys. A small lexicon is one map behind an IN
    over its terms (planned as a hash set), so only lexicon tokens scan it; a
    large one is split into small maps and each token reads the one bucket
    that Spark's ``hash`` of the token selects.
    """
    terms = list(lexicon.terms)
    if not terms:
        return lambda low: F.lit(None).cast("double")
    if len(terms) <= BUCKET_THRESHOLD:
        lex = _lexicon_map(lexicon)
        return lambda low: F.when(low.isin(*terms), F.try_element_at(lex, low))
    n = len(terms) // BUCKET_SIZE + 1
    spark = SparkSession.getActiveSession()
    listed = F.explode(F.from_json(F.lit(json.dumps(terms)), "array<string>")).alias("term")
    ids = spark.range(1).select(listed).select("term", F.pmod(F.hash("term"), F.lit(n)).alias("b")).collect()
    buckets: list[dict[str, float]] = [{} for _ in range(n)]
    for row in ids:
        buckets[row["b"]][row["term"]] = float(lexicon.terms[row["term"]])
    # One JSON text literal, parsed once when the optimizer folds constants.
    maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")
    return lambda low: F.try_element_at(F.get(maps, F.pmod(F.hash(low), F.lit(n))), low)


def _lexicon_map(lexicon: Lexicon) -> Column:
    """The lexicon as one map literal: a JSON text parsed once when the
    optimizer folds constants (one expression, cheap to build)."""
    if not lexicon.terms:
        return F.create_map().cast("map<string,double>")
    return F.from_json(F.lit(json.dumps({t: float(v) for t, v in lexicon.terms.items()})), "map<string,double>")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _amplifier(text: Column) -> Column:
    ex = F.least(_count_char(text, "!"), F.lit(EXCLAMATION_MAX)).cast("double") * F.lit(EXCLAMATION_INCR)
    qm = _count_char(text, "?")
    qa = (
        F.when(qm <= 1, F.lit(0.0))
        .when(qm <= 3, qm.cast("double") * F.lit(QUESTION_INCR))
        .otherwise(F.lit(QUESTION_MAX_INCR))
    )
    return ex + qa


def terms_found(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``df`` once for each term of ``lexicon`` among its text's tokens, with ``term`` and ``valence``.

    A term of several words matches consecutive tokens; upper or lower case
    does not matter; a repeated term counts once. Tokens are joined with the
    lexicon, which may have any size.
    """
    low = F.transform(tokens(F.coalesce(F.col(text_col), F.lit(""))), F.lower)
    lengths = lexicon.filter(F.col("term").isNotNull()).select(F.size(F.split("term", " "))).distinct().collect()
    runs = [F.col("_low")] + [_runs("_low", n) for (n,) in sorted(lengths) if n > 1]
    listed = df.withColumn("_low", low).withColumn("term", F.explode(F.array_distinct(F.concat(*runs)))).drop("_low")
    return listed.join(lexicon.filter(F.col("valence").isNotNull()).select("term", "valence"), "term")


def _runs(toks: str, n: int) -> Column:
    """Every ``n`` consecutive tokens, joined by spaces."""
    run = F.transform(F.sequence(F.lit(1), F.size(toks) - F.lit(n - 1)), lambda i: F.array_join(F.slice(toks, i, n), " "))
    return F.when(F.size(toks) >= n, run).otherwise(F.array().cast("array<string>"))


def _with_found(df: DataFrame, text_col: str, lexicon: DataFrame, match_phrases: bool) -> DataFrame:
    """Adds ``_found``: the lexicon terms in the text as a map from term to valence.

    Only the terms found travel, keyed by a digest of the text, and equal texts share them.
    """
    if not match_phrases:
        lexicon = lexicon.filter(~F.contains("term", F.lit(" ")))
    digest = F.sha2(F.col(text_col).cast("binary"), 256).alias("_digest")
    found = terms_found(df.select(digest, text_col), text_col, lexicon)
    held = found.groupBy("_digest").agg(F.map_from_entries(F.collect_set(F.struct("term", "valence"))).alias("_found"))
    return df.select("*", digest).join(held, "_digest", "left").drop("_digest")


def _token_valences(df: DataFrame, text_col: str, lexicon: Lexicon | LexiconTable, match_phrases: bool) -> DataFrame:
    """Adds ``_vals`` (per-token valences after rules 3-6) and ``_amp``."""
    cols = df.columns
    if isinstance(lexicon, LexiconTable) and df.isStreaming:
        lexicon = lexicon.embedded()
    if isinstance(lexicon, LexiconTable):
        df, terms = _with_found(df, text_col, lexicon.table, match_phrases), None
    else:
        terms = tuple(lexicon.terms.items())
    stages = _valence_stages(text_col, terms, match_phrases, _context_key())
    # Columns each projection carries over from the one before it.
    found = ["_found"] if terms is None else []
    carried = (found, [*found, "_tok"], ["_tok", "_low"], ["_tok", "_low", "_val", "_up", "_but"], [])
    staged = df
    for carry, stage in zip(carried, stages):
        staged = staged.select(*cols, *carry, *stage)
    return staged


def _context_key() -> int:
    from pyspark import SparkContext

    return id(SparkContext._active_spark_context)


@functools.lru_cache(maxsize=64)
def _valence_stages(text_col: str, terms: tuple | None, match_phrases: bool, context: int) -> tuple:
    """The projections that score ``text_col``, built once per lexicon (None: the rows' ``_found``).

    Building the token expressions issues thousands of calls to the JVM, so
    they are cached; the returned Columns are plain expressions and can be
    used in any number of queries.
    """
    toks = tokens(F.col(text_col))
    if terms is None:
        toks = _merge_found_phrases(toks) if match_phrases else toks
        lookup = functools.partial(F.try_element_at, F.col("_found"))
    else:
        lexicon = Lexicon(dict(terms))
        toks = merge_phrases(toks, lexicon.phrases) if match_phrases else toks
        lookup = _lexicon_lookup(lexicon)
    blank_tokens = F.array().cast("array<string>")
    stage0 = [F.when(is_blank(F.col(text_col)), blank_tokens).otherwise(toks).alias("_tok")]
    stage1 = [F.transform("_tok", lambda t: F.lower(F.replace(t, F.lit(_JOIN), F.lit(" ")))).alias("_low")]
    if match_phrases:
        upper = F.transform("_tok", lambda t: F.forall(F.split(t, _JOIN), _is_upper))
    else:
        upper = F.transform("_tok", lambda t, i: (F.upper(t) == t) & (F.get(F.col("_low"), i) != t))
    stage2 = [
        F.transform("_low", lookup).alias("_val"),
        upper.alias("_up"),
        F.array_position("_low", "but").cast("int").alias("_but"),
    ]
    n_up = F.size(F.filter("_up", lambda u: u))
    stage3 = [((n_up > 0) & (n_up < F.size("_tok"))).alias("_capdiff")]

    low, val, up, capdiff, but = (F.col(c) for c in ("_low", "_val", "_up", "_capdiff", "_but"))
    w1, w2, w3 = LOOKBACK_WEIGHTS

    def at(i: Column) -> Column:
        v0 = F.get(val, i)
        caps = F.when(v0 > F.lit(0.0), v0 + F.lit(CAPS_INCR)).otherwise(v0 - F.lit(CAPS_INCR))
        start = F.when(F.get(up, i) & capdiff, caps).otherwise(v0)

        def step(acc: Column, j: Column) -> Column:
            p = i - j
            pl = F.get(low, p)
            direction = (
                F.when(pl.isin(*BOOSTERS), F.lit(1.0))
                .when(pl.isin(*DAMPENERS), F.lit(-1.0))
                .otherwise(F.lit(0.0))
            )
            base = F.when(F.get(up, p) & capdiff, F.lit(BOOSTER_INCR) + F.lit(CAPS_INCR)).otherwise(
                F.lit(BOOSTER_INCR)
            )
            weight = F.when(j == 1, F.lit(w1)).when(j == 2, F.lit(w2)).otherwise(F.lit(w3))
            scaled = F.when(j == 1, base).otherwise(base * weight)
            signed = F.when(acc < F.lit(0.0), -direction).otherwise(direction) * scaled
            boosted = F.when(direction != F.lit(0.0), acc + signed).otherwise(acc)
            negator = pl.isin(*NEGATORS) | F.contains(pl, F.lit(NEGATOR_SUFFIX))
            after = F.when(negator, boosted * F.lit(NEGATION_SCALAR)).otherwise(boosted)
            applies = (i >= j) & F.get(val, p).isNull()
            return F.when(applies, after).otherwise(acc)

        v = F.aggregate(F.sequence(F.lit(1), F.lit(3)), start, step)
        factor = (
            F.when(but == F.lit(0), F.lit(1.0))
            .when(i + F.lit(1) < but, F.lit(BUT_BEFORE))
            .when(i + F.lit(1) > but, F.lit(BUT_AFTER))
            .otherwise(F.lit(1.0))
        )
        return F.when(v0.isNull(), F.lit(0.0)).otherwise(
            F.when(factor == F.lit(1.0), v).otherwise(v * factor)
        )

    stage4 = [
        F.transform("_tok", lambda t, i: at(i)).alias("_vals"),
        _amplifier(F.col(text_col)).alias("_amp"),
    ]
    return (stage0, stage1, stage2, stage3, stage4)


def _compound(vals: Column, amp: Column) -> Column:
    s = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
    pushed = F.when(s > F.lit(0.0), s + amp).when(s < F.lit(0.0), s - amp).otherwise(s)
    norm = pushed / F.sqrt(pushed * pushed + F.lit(NORMALIZE_ALPHA))
    clamped = F.greatest(F.least(norm, F.lit(1.0)), F.lit(-1.0))
    return F.round(clamped, 4)


def score_text(
    df: DataFrame,
    column: str,
    lexicon: Lexicon | LexiconTable,
    match_phrases: bool = False,
    shares: bool = False,
    label_spec: LabelSpec = DEFAULT_LABEL,
    prefix: str = "",
) -> DataFrame:
    """Add ``compound`` and ``label`` (and optionally the three shares) for ``column``.

    Output columns are named ``<prefix>compound``, ``<prefix>label`` and, with
    ``shares``, ``<prefix>positive``, ``<prefix>negative``, ``<prefix>neutral``.
    """
    staged = _token_valences(df, column, lexicon, match_phrases)
    vals, amp = F.col("_vals"), F.col("_amp")
    blank = is_blank(F.col(column))
    compound = F.when(blank, F.lit(0.0)).otherwise(_compound(vals, amp))
    out = staged.withColumn(f"{prefix}compound", compound)
    out = out.withColumn(f"{prefix}label", sentiment_label(F.col(f"{prefix}compound"), label_spec))
    if shares:
        pos = F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + F.lit(1.0)).otherwise(F.lit(0.0)))
        neg = F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x < 0, x - F.lit(1.0)).otherwise(F.lit(0.0)))
        neu = F.size(F.filter(vals, lambda x: x == F.lit(0.0))).cast("double")
        out = out.withColumn("_pos", pos).withColumn("_neg", neg).withColumn("_neu", neu)
        p, n, u = F.col("_pos"), F.col("_neg"), F.col("_neu")
        p2 = F.when(p > F.abs(n), p + amp).otherwise(p)
        n2 = F.when(p < F.abs(n), n - amp).otherwise(n)
        out = out.withColumn("_pos", p2).withColumn("_neg", n2)
        p, n = F.col("_pos"), F.col("_neg")
        total = p + F.abs(n) + u
        empty = F.size(vals) == 0
        out = out.select(
            "*",
            F.when(blank, F.lit(0.0)).when(empty, F.lit(0.0)).otherwise(F.round(F.abs(p / total), 3)).alias(f"{prefix}positive"),
            F.when(blank, F.lit(0.0)).when(empty, F.lit(0.0)).otherwise(F.round(F.abs(n / total), 3)).alias(f"{prefix}negative"),
            F.when(blank, F.lit(1.0)).when(empty, F.lit(0.0)).otherwise(F.round(F.abs(u / total), 3)).alias(f"{prefix}neutral"),
        ).drop("_pos", "_neg", "_neu")
    return out.drop("_vals", "_amp")


# ---------------------------------------------------------------------------
# Pluggable scorers through an Arrow-batched pandas UDF.
# ---------------------------------------------------------------------------

Scorer = Callable[[str], float]


def score_with(
    df: DataFrame,
    column: str,
    scorer_factory: Callable[[], Scorer],
    output: str = "compound",
    label_spec: LabelSpec = DEFAULT_LABEL,
) -> DataFrame:
    """Score ``column`` with a caller-supplied scorer instead of the lexicon rules.

    ``scorer_factory`` is called once per Python worker (not per batch or
    row) and must return a function ``str -> float`` in [-1, 1]. NULL text
    is passed as "". Input moves to Python in Arrow batches; use this for a
    model or lexicon that cannot be expressed natively.
    """

    @F.pandas_udf(T.DoubleType())
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = scorer_factory()
        for texts in batches:
            yield pd.Series([float(scorer(t)) for t in texts.fillna("")], dtype="float64")

    out = df.withColumn(output, _score(F.col(column)))
    return out.withColumn("label", sentiment_label(F.col(output), label_spec))
