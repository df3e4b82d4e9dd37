"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes to keep the document, votes
to reject it, or abstains. How far each rule can be trusted is not set by hand:
expectation-maximisation over the votes of all documents estimates how often
every rule casts each vote on good documents and on each kind of bad ones. A
document's quality is then its posterior probability of being good.

Everything runs on built-in expressions. The estimation works on counts of
vote patterns, at most ``3 ** len(RULES)`` rows whatever the corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WHITE_SPACE, distinct_share, let, stored, whole, without, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

KEEP, ABSTAIN, REJECT = 1, 0, -1
GOOD = "good"
#: Expected votes of a rule on the kind of bad documents that it was written
#: for, and how many documents this expectation counts as.
OWN_KIND = {KEEP: 0.01, ABSTAIN: 0.01, REJECT: 0.98}
OWN_WEIGHT = 100


@dataclass(frozen=True)
class Rule:
    """Rejects at or above ``reject``, keeps at or below ``keep``, and
    abstains between them or when the measure is null."""

    name: str
    measure: str
    keep: float
    reject: float

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return F.when(value >= self.reject, REJECT).when(value <= self.keep, KEEP).otherwise(ABSTAIN).cast("int")


RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", keep=0.02, reject=0.25),
    Rule("upper_case", "n_upper / nullif(word_chars, 0)", keep=0.2, reject=0.5),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", keep=0.15, reject=0.2),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", keep=0.3, reject=0.5),
    Rule("few_distinct_words", "1 - distinct_share", keep=0.6, reject=0.85),
    Rule("long_words", "word_chars / nullif(n_words, 0)", keep=12, reject=20),
)


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur at least twice
    in the text, the first occurrence included. Windows are compared by their
    64-bit hash."""
    starts = F.sequence(F.lit(0), F.size(tokens) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i + 1, width)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + width - F.greatest(i, a["end"])).alias("n"), (i + width).alias("end")),
            lambda a: a["n"],
        )

    some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(tokens) < width, 0).otherwise(some)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, one row per row of
    ``docs``. A null text has no words."""
    text = whole(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(without(x, WHITE_SPACE)) > 0)
    by_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            distinct_share(w).alias("distinct_share"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_lines = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    )
    found = docs.select(
        "doc_id",
        by_words.alias("w"),
        by_lines.alias("l"),
        F.length(without(text, WHITE_SPACE)).alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
    )
    return found.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_upper")


@dataclass(frozen=True)
class VoteModel:
    """Shares of good documents and of each kind of bad ones, and for each
    kind and rule the probability of each vote."""

    shares: dict[str, float]
    votes: dict[str, dict[str, dict[int, float]]]

    def accuracy(self, rule: str) -> float:
        """Probability that a document is bad when the rule rejects it."""
        rejected = {kind: share * self.votes[kind][rule][REJECT] for kind, share in self.shares.items()}
        return 1 - rejected[GOOD] / sum(rejected.values())

    def posterior(self) -> Column:
        """Probability that a document with these vote columns is good."""
        likelihood = {}
        for kind, share in self.shares.items():
            terms = F.lit(math.log(share))
            for rule, p in self.votes[kind].items():
                vote = F.col(rule)
                terms += F.when(vote == KEEP, math.log(p[KEEP])).when(vote == REJECT, math.log(p[REJECT])).otherwise(math.log(p[ABSTAIN]))
            likelihood[kind] = F.exp(terms)
        return likelihood[GOOD] / sum(likelihood.values(), F.lit(0.0))


def fit_votes(votes: DataFrame, names: list[str], rounds: int = 50) -> VoteModel:
    """Estimate the vote model by expectation-maximisation.

    Bad documents are bad for different reasons, so each rule has its own kind
    of bad document. That rule is expected to reject it (``OWN_KIND``), which
    counts as ``OWN_WEIGHT`` documents beside the data and ties the kind to its
    rule also when few documents are of it. Elsewhere a small prior count keeps
    every probability above zero. Without documents the starting values are
    returned.
    """
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in votes.groupBy(*names).count().collect()]
    kinds = [GOOD, *names]
    shares = {k: 0.8 if k == GOOD else 0.2 / len(names) for k in kinds}
    table = {k: {n: OWN_KIND if k == n else {KEEP: 0.9, ABSTAIN: 0.098, REJECT: 0.002} for n in names} for k in kinds}
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        mass = {k: {n: {v: OWN_WEIGHT * p if k == n else 0.01 for v, p in OWN_KIND.items()} for n in names} for k in kinds}
        sums = {k: 0.01 for k in kinds}
        for pattern, count in patterns:
            joint = {k: shares[k] * math.prod(table[k][n][v] for n, v in zip(names, pattern)) for k in kinds}
            scale = count / sum(joint.values())
            for k, p in joint.items():
                sums[k] += p * scale
                for n, v in zip(names, pattern):
                    mass[k][n][v] += p * scale
        shares = {k: m / sum(sums.values()) for k, m in sums.items()}
        for k in kinds:
            for n in names:
                table[k][n] = {v: m / sum(mass[k][n].values()) for v, m in mass[k][n].items()}
    return VoteModel(shares, table)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures, votes and posterior ``quality`` of every row of ``docs``
    (``doc_id``, ``text``). Texts without words get no votes."""
    votes = {r.name: r.vote() for r in rules}
    measured = stored(measures(docs).withColumns(votes), "rule-votes")
    model = fit_votes(measured, list(votes))
    return measured.withColumn("quality", model.posterior())
