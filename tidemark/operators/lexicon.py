"""Sentiment lexicons: merging a base lexicon with finance terms.

A lexicon is a ``(term, valence[, source])`` DataFrame. Terms are lower
case: single tokens, hyphenated tokens, or multi-word phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = "base"
FINANCE = "finance"

# Up to this many terms a lexicon is embedded in the query plan; a larger one
# stays a table that the texts' tokens are joined with.
MAX_EMBEDDED_TERMS = 20000

# Built-in finance terms and their valences, on the -4..+4 scale of VADER.
FINANCE_TERMS = {
    "beat estimates": 3.0,
    "beats estimates": 3.0,
    "beat expectations": 3.0,
    "misses estimates": -3.0,
    "missed estimates": -3.0,
    "guidance cut": -3.2,
    "raised guidance": 3.2,
    "raises guidance": 3.2,
    "bullish": 2.5,
    "bearish": -2.5,
    "short squeeze": 2.0,
    "sell-off": -2.3,
    "selloff": -2.3,
    "rally": 2.0,
    "plunge": -2.8,
    "plunges": -2.8,
    "soars": 2.6,
    "surges": 2.4,
    "downgrade": -2.2,
    "downgraded": -2.2,
    "upgrade": 2.2,
    "upgraded": 2.2,
    "layoffs": -2.4,
    "buyback": 1.8,
    "bankruptcy": -3.6,
    "record profit": 3.0,
    "record revenue": 3.0,
    "recall": -2.0,
    "lawsuit": -1.8,
    "antitrust": -1.6,
    "acquisition": 1.2,
    "merger": 1.0,
    "default": -3.0,
    "fraud": -3.4,
}


def finance_terms(spark) -> DataFrame:
    """The built-in finance terms as a lexicon DataFrame (source 'finance')."""
    rows = [(t, float(v), FINANCE) for t, v in FINANCE_TERMS.items()]
    return spark.createDataFrame(rows, "term string, valence double, source string")


def lexicon_overlay(entries: DataFrame) -> DataFrame:
    """One row per term: the 'finance' entry if there is one, else the 'base' one.

    Rows with any other source are ignored. Partial aggregation collapses
    repeated entries before the shuffle.
    """
    ranked = entries.filter(F.col("source").isin(BASE, FINANCE)).select(
        "term",
        F.struct(
            F.when(F.col("source") == F.lit(FINANCE), F.lit(1)).otherwise(F.lit(0)).alias("rank"),
            "valence",
            "source",
        ).alias("entry"),
    )
    best = ranked.groupBy("term").agg(F.max("entry").alias("entry"))
    return best.select("term", F.col("entry.valence").alias("valence"), F.col("entry.source").alias("source"))


def merge_lexicons(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Terms of ``base`` not in ``overlay``, plus all of ``overlay``."""
    keep = base.select("term", "valence").join(overlay.select("term"), "term", "left_anti")
    return keep.unionByName(overlay.select("term", "valence"))


@dataclass(frozen=True)
class Lexicon:
    """A lexicon materialised for embedding into scoring expressions."""

    terms: dict[str, float]

    @property
    def phrases(self) -> list[str]:
        """Multi-word terms, longest (in words, then characters) first."""
        multi = [t for t in self.terms if " " in t]
        return sorted(multi, key=lambda t: (-len(t.split(" ")), -len(t), t))


@dataclass(frozen=True)
class LexiconTable:
    """A lexicon of any size, left as a ``(term, valence)`` table of unique terms."""

    table: DataFrame

    def embedded(self) -> Lexicon:
        """All terms on the driver, for streams, whose plans cannot join them by token."""
        return Lexicon(_checked(self.table.select("term", "valence").collect()))


def open_lexicon(lexicon: DataFrame, max_embedded: int = MAX_EMBEDDED_TERMS) -> Lexicon | LexiconTable:
    """A lexicon for the scorer: embedded if it has at most ``max_embedded`` terms.

    ``lexicon`` must have unique terms (as :func:`lexicon_overlay` gives).
    Scores do not depend on the form.
    """
    rows = lexicon.select("term", "valence").limit(max_embedded + 1).collect()
    return Lexicon(_checked(rows)) if len(rows) <= max_embedded else LexiconTable(lexicon)


def _checked(rows) -> dict[str, float]:
    terms: dict[str, float] = {}
    for r in rows:
        if r["term"] is None or r["valence"] is None:
            continue
        if r["term"] in terms:
            raise ValueError(f"term {r['term']!r} appears twice; merge the lexicon first")
        terms[r["term"]] = float(r["valence"])
    return terms
