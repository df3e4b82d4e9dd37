"""Quality classifier with evidence from the site around a document.

A logistic model on text measures gives each document its own probability of
being good. Hosts and the paths under them then say how good their documents
usually are. A host with few documents tells little, so its rate is shrunk
toward the rate of all hosts, and a path's rate toward that of its host; how
strongly follows from how much hosts differ (empirical Bayes). The final
probability combines the document's evidence with the rate of its path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WHITE_SPACE, distinct_share, let, stored, whole, without, words

#: Labelled documents that the logistic model is fitted on, at most.
TRAINING_ROWS = 20_000

MEASURES = {
    "symbols": "least(n_symbols / n_words, 1)",
    "upper_case": "n_upper / n_chars",
    "repeats": "1 - distinct_share",
    "punctuation": "least(n_marks / n_words, 1)",
    "word_length": "least(n_chars / n_words, 30) / 10",
    "short": "1 / n_words",
}


def text_measures(text: Column) -> Column:
    """Struct of the measures of a text, each between 0 and about 3; all 0
    for a text without words."""
    text = whole(text)
    counts = let(
        words(text),
        lambda w: F.struct(F.size(w).alias("n_words"), distinct_share(w).alias("distinct_share")),
    )
    return F.struct(
        counts.alias("w"),
        F.length(without(text, WHITE_SPACE)).alias("n_chars"),
        (F.length(text) - F.length(without(text, "#*$%&|<>{}[]\\^~=_@"))).alias("n_symbols"),
        (F.length(text) - F.length(without(text, "!?;:"))).alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
    )


@dataclass(frozen=True)
class LogisticModel:
    weights: dict[str, float]
    intercept: float

    def logit(self) -> Column:
        return sum((F.col(k) * w for k, w in self.weights.items()), F.lit(self.intercept))


def fit_logistic(rows: list[tuple], names: list[str], ridge: float = 1.0, steps: int = 25) -> LogisticModel:
    """Ridge-penalised logistic regression by Newton's method; each row holds
    the measures and then the label. Without both labels the model says what
    the labels' rate says, whatever the text."""
    data = np.array(rows, dtype=float).reshape(-1, len(names) + 1)
    x, y = np.c_[data[:, :-1], np.ones(len(data))], data[:, -1]
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    if 0 < y.sum() < len(y):
        penalty = np.diag([ridge] * len(names) + [0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
            w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - penalty @ w), -5, 5)
    return LogisticModel(dict(zip(names, map(float, w[:-1]))), float(w[-1]))


def site_rates(scored: DataFrame) -> DataFrame:
    """Shrunk rate of good documents for each path: ``host, path, rate,
    typical``, from ``host, path, p``. ``typical`` is the rate of all hosts.
    Null hosts and paths are groups of their own."""
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    typical, host_strength = _spread(hosts)
    _, path_strength = _spread(paths)
    host_rates = hosts.select(
        F.col("host").alias("h"), ((F.col("good") + host_strength * typical) / (F.col("n") + host_strength)).alias("host_rate")
    )
    return paths.join(host_rates, F.col("host").eqNullSafe(F.col("h"))).select(
        "host",
        "path",
        ((F.col("good") + path_strength * F.col("host_rate")) / (F.col("n") + path_strength)).alias("rate"),
        F.lit(typical).alias("typical"),
    )


def _spread(groups: DataFrame) -> tuple[float, float]:
    """Mean rate over all documents, and the prior strength in documents: the
    beta distribution whose variance is what the groups' rates vary beyond
    chance."""
    rate = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("good").alias("good"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * rate * rate).alias("squares"),
        F.count("*").alias("groups"),
    ).first()
    if not row["n"]:
        return 0.5, 1.0
    mean = min(max(row["good"] / row["n"], 1e-3), 1 - 1e-3)
    noise = mean * (1 - mean) * row["groups"] / row["n"]
    between = max(row["squares"] / row["n"] - mean * mean - noise, 1e-6)
    return mean, max(mean * (1 - mean) / between - 1, 1.0)


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text`` and what ``host``
    and ``path`` use) from labelled examples (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id, host, path, text_quality, site_rate, quality, good``:
    the probability from the text alone, the path's shrunk rate, the combined
    probability, and whether it is at least a half. At most ``training_rows``
    labelled documents, drawn by a hash of their id, fit the text model; rates
    use all documents. A text without words is not good and has quality 0.
    Labels that are null or of unknown documents are ignored.
    """
    found = docs.select("doc_id", host.alias("host"), path.alias("path"), text_measures(F.col("text")).alias("m"))
    flat = found.select("doc_id", "host", "path", "m.w.*", "m.n_chars", "m.n_symbols", "m.n_marks", "m.n_upper")
    measured = stored(
        flat.select(
            "doc_id",
            "host",
            "path",
            "n_words",
            *(F.when(F.col("n_words") > 0, F.expr(e)).otherwise(0.0).cast("double").alias(k) for k, e in MEASURES.items()),
        ),
        "text-measures",
    )
    names = list(MEASURES)
    sample = (
        labels.filter("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
        .join(measured.filter("n_words > 0"), F.col("id") == F.col("doc_id"))
        .orderBy(F.xxhash64("id"), "id", *names, "label")
        .limit(training_rows)
        .select(*names, "label")
    )
    model = fit_logistic(sample.collect(), names)
    scored = measured.withColumn("logit", model.logit()).withColumn(
        "p", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-F.col("logit")))).otherwise(0.0)
    )
    # One row per path. Stored, so that Spark broadcasts it only if it is small.
    rates = stored(site_rates(scored), "site-rates").withColumnsRenamed({"host": "h", "path": "q"})
    shift = F.log(F.col("rate") / (1 - F.col("rate"))) - F.log(F.col("typical") / (1 - F.col("typical")))
    quality = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-F.col("logit") - shift))).otherwise(0.0)
    return (
        scored.join(rates, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
        .withColumn("quality", quality)
        .select("doc_id", "host", "path", F.col("p").alias("text_quality"), F.col("rate").alias("site_rate"), "quality", (F.col("quality") >= 0.5).alias("good"))
    )


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """The rows of ``docs`` that the classifier finds good, columns unchanged.
    Rows that repeat a ``doc_id`` stay if one of them is good."""
    good = classify_quality(docs, labels, host, path).filter("good").select(F.col("doc_id").alias("good_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    return rows.join(good, F.col("key").eqNullSafe(F.col("good_id")), "left_semi").select("row.*")
