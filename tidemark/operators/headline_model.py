"""A headline scorer learned from labelled headlines.

Naive Bayes over words and word pairs, kept as counts: in how many bullish and
how many bearish headlines each occurs. Counts add up across tasks in one
aggregation, and taking one headline's own counts off again gives the model
trained without it, so every headline can be judged by a model that has not
seen it, without training again.

Words and pairs are hashed into a fixed number of slots, so the model has the
same bounded size whatever the number of headlines.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sentiment import is_blank

#: Slots for words and pairs; one more counts the headlines themselves.
SLOTS = 1 << 20
#: Weight, in headlines, of the belief that a word says nothing.
PRIOR = 1.0

WORD = re.compile(r"[^\W_]+")
CLASSES = ("bullish", "bearish")


def slots_of(text: str) -> list[int]:
    """The slots of a text's words and pairs of neighbours, each once.

    Words up to the last "but" are kept apart from those after it, which carry
    the point of the sentence.
    """
    words = WORD.findall(text.lower())
    turn = max((i for i, w in enumerate(words) if w == "but"), default=-1)
    marked = [f"{w} <" if i <= turn else w for i, w in enumerate(words)]
    found = marked + [f"{a} {b}" for a, b in zip(marked, words[1:])]
    return sorted({zlib.crc32(f.encode("utf-8", "surrogatepass")) % SLOTS for f in found})


@dataclass(frozen=True)
class HeadlineModel:
    """``counts[c, s]``: headlines of class ``c`` with slot ``s``; the last slot counts all of them."""

    counts: np.ndarray

    def compound(self, text: str, known_as: str | None = None) -> float:
        """From -1 (bearish) to 1 (bullish); 0.0 for texts without words and for a model that lacks a class.

        ``known_as`` is the label under which ``text`` was learned: its own
        counts are taken off first.
        """
        slots = slots_of(text)
        if not slots:
            return 0.0
        counts = self.counts[:, [*slots, SLOTS]].astype("float64")
        if known_as in CLASSES:
            counts[CLASSES.index(known_as)] -= 1.0
        seen, totals = counts[:, :-1], counts[:, -1:]
        if totals.min() <= 0:
            return 0.0
        share = PRIOR / totals.sum()
        rates = np.log(seen / totals + share)
        # The mean, not the sum: neighbouring words and pairs repeat the same evidence.
        return float(np.tanh((rates[0] - rates[1]).mean()))

    def scorer(self) -> Callable[[str], float]:
        """The model as a scorer for ``score_with``; pass this method as the factory."""
        return self.compound


def labelled_headlines(scored: DataFrame) -> DataFrame:
    """headline, rule_label: every different headline that is not blank, once."""
    named = scored.filter(~is_blank(F.col("headline")))
    return named.groupBy("headline").agg(F.max("label").alias("rule_label"))


def train(headlines: DataFrame) -> DataFrame:
    """slot, bullish, bearish: the counts of a model, at most ``SLOTS`` + 1 rows.

    Learns from the bullish and bearish rows of ``headlines`` (headline, rule_label).
    """

    @F.pandas_udf("array<int>")
    def slots(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[*slots_of(t), SLOTS] for t in batch])

    examples = headlines.filter(F.col("rule_label").isin(*CLASSES))
    found = examples.select("rule_label", F.explode(slots("headline")).alias("slot"))
    return found.groupBy("slot").agg(*[F.count_if(F.col("rule_label") == c).alias(c) for c in CLASSES])


def load_model(spark: SparkSession, path: str) -> HeadlineModel:
    """The model saved under ``path`` by writing the rows of ``train`` as Parquet."""
    rows = spark.read.parquet(path).toPandas()
    counts = np.zeros((len(CLASSES), SLOTS + 1), dtype="int32")
    for i, name in enumerate(CLASSES):
        counts[i, rows["slot"]] = rows[name]
    return HeadlineModel(counts)


def judge(headlines: DataFrame, model: HeadlineModel) -> DataFrame:
    """Adds ``compound``: each headline's score by the model without that headline."""

    @F.pandas_udf("double")
    def unseen(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, labels in parts:
            yield pd.Series([model.compound(t, known) for t, known in zip(texts, labels)], dtype="float64")

    return headlines.withColumn("compound", unseen("headline", "rule_label"))
