"""Document log-likelihood under a recurrent language model.

The vocabulary is every word of the training documents. The most frequent
words have their own weights in the network. The rest fall into groups by their
last letters: the network predicts the group, and a word's share of its group
follows its count in the training documents. Probabilities of all known words
and of one unknown word per group add up to 1.

Training passes once over all training documents. Tasks train copies of the
network on their part of the data, and the copies are averaged; this is done in
``ROUNDS`` rounds, each over another part of the documents, so that every round
starts from what all tasks learned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.gated_network import log_likelihood, new_network, train
from tidemark.llm.spans import lower_ascii, mix, span_hashes, text_slices, word_spans
from tidemark.llm.text import stored

WORDS = 512
GROUPS = 32
ROUNDS = 3
#: Word counts that every task holds, at most. Rarer words are looked up by a join.
HELD_COUNTS = 1_000_000
END = np.uint64(0)


def _tokens(texts: pa.Array):
    """For runs of rows: word hashes with an end after each text, group of each
    word by its last two bytes, and tokens per row."""
    for _, bounds, data in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, counts = word_spans(bounds, data)
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        tail = data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(ends - 2, starts)]
        groups = (mix(tail) % np.uint64(GROUPS)).astype(np.int64)
        yield np.insert(hashes, counts[1:], END), np.insert(groups, counts[1:], 0), np.diff(counts) + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word, tail_group, count`` over ``text``: 64-bit hash of each
    lower-cased word, or 0 for the end of a text, and how often it comes."""

    def count(batches):
        for batch in batches:
            parts = list(_tokens(batch["text"]))
            if parts:
                words, first, counts = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                groups = np.concatenate([p[1] for p in parts])[first]
                yield pa.record_batch([words.view(np.int64), groups.astype(np.int32), counts], ["word", "tail_group", "count"])

    found = docs.select("text").mapInArrow(count, "word long, tail_group int, count long")
    return found.groupBy("word").agg(F.first("tail_group").alias("tail_group"), F.sum("count").alias("count"))


class Lexicon:
    """Counts of the frequent words and totals of all, small enough for every
    task: at most ``HELD_COUNTS`` words whatever the corpus."""

    def __init__(self, counts: DataFrame):
        spread = counts.groupBy("count").agg(F.count("*").alias("words"))
        row = counts.agg(F.sum("count"), F.count("*")).first()
        self.tokens, self.distinct = row[0] or 0, row[1]
        above = spread.withColumn("power", F.floor(F.log2("count") * 8)).groupBy("power").agg(F.sum("words").alias("words"), F.min("count").alias("least"))
        self.least, held = 1 << 62, 0
        for r in sorted(above.collect(), key=lambda r: -r["power"]):
            held += r["words"]
            if held > HELD_COUNTS:
                break
            self.least = r["least"]
        table = counts.filter(F.col("count") >= self.least).toArrow()
        words = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], table["count"].to_numpy()[order]
        groups = table["tail_group"].to_numpy()[order]
        ranked = np.lexsort((self.words, -self.counts, self.words != END))
        top = ranked[:WORDS]
        self.ids = (WORDS + groups).astype(np.int32)
        self.ids[top] = np.arange(len(top))
        # Weight of each group: its words' counts, one more for each, and one for an unknown word.
        totals = {r["tail_group"]: r["n"] for r in counts.groupBy("tail_group").agg(F.sum(F.col("count") + 1).alias("n")).collect()}
        self.group_weight = np.array([totals.get(g, 0) + 1.0 for g in range(GROUPS)])
        np.subtract.at(self.group_weight, groups[top], self.counts[top] + 1.0)
        own = np.zeros(WORDS)
        own[: len(top)] = self.counts[top]
        self.start = np.append(own, self.group_weight - 1)

    def look_up(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network id and count of each token; a count of 0 is not held here."""
        if not len(self.words):
            return np.where(words == END, 0, WORDS + groups).astype(np.int32), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.ids[at], np.where(words == END, 0, WORDS + groups)).astype(np.int32), np.where(held, self.counts[at], 0)


def fit_network(docs: DataFrame, lexicon: Lexicon, key: Column) -> dict[str, np.ndarray]:
    """Train on every text of ``docs`` once; ``key`` deals the rows out to the
    rounds."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(lexicon)
    weights = new_network(WORDS, GROUPS, lexicon.start)
    names = list(weights)
    for turn in range(ROUNDS):

        def learn(batches, start=weights):
            parts = [(shared.value.look_up(w, g)[0], n) for b in batches for w, g, n in _tokens(b["text"])]
            if parts:
                ids, sizes = (np.concatenate(x) for x in zip(*parts))
                begins = np.zeros(len(ids), bool)
                begins[np.cumsum(sizes) - sizes] = True
                learned = train(start, ids, begins)
                flat = np.concatenate([learned[k].reshape(-1) for k in names])
                yield pa.record_batch([[int(sizes[0] + len(ids)) % 64], [len(ids)], [(flat * len(ids)).tobytes()]], ["part", "weight", "sums"])

        def add_up(batches):
            weight, sums = 0, 0.0
            for batch in batches:
                for w, s in zip(batch["weight"].to_pylist(), batch["sums"].to_pylist()):
                    weight, sums = weight + w, sums + np.frombuffer(s, np.float32).astype(np.float64)
            if weight:
                yield pa.record_batch([[weight], [sums.tobytes()]], ["weight", "sums"])

        own = docs.filter(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == turn).select("text")
        # At most 64 sums reach the driver, each as large as the network.
        sums = own.mapInArrow(learn, "part long, weight long, sums binary").repartition(64, "part")
        found = sums.mapInArrow(add_up, "weight long, sums binary").collect()
        if found:
            flat = sum(np.frombuffer(r["sums"], np.float64) for r in found) / sum(r["weight"] for r in found)
            ends = np.cumsum([weights[k].size for k in names])[:-1]
            weights = {k: p.reshape(weights[k].shape).astype(np.float32) for k, p in zip(names, np.split(flat, ends))}
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``) that are not
    ``held_out`` and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: tokens are words and one end per text; known ones come in the
    training texts, which have ``train_tokens``; ``score`` is the log10
    probability of the text under the network and ``base_score`` that under
    add-one smoothed word counts. Null texts are empty: their end is scored.
    Each row is scored by itself, also when ids repeat or are null.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = marked.filter("not held_out")
    counts = stored(count_words(training), "word-counts")
    lexicon = Lexicon(counts)
    weights = fit_network(training, lexicon, F.col("doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights))

    def score(batches):
        for batch in batches:
            held, weights = shared.value
            parts = [(*held.look_up(w, g), w, n) for w, g, n in _tokens(batch["text"])]
            if not parts:
                continue
            ids, found, words, sizes = (np.concatenate(x) for x in zip(*parts))
            row = np.repeat(np.arange(len(sizes)), sizes)
            by_count = np.log10(found + 1.0)
            rare = ids >= WORDS
            inside = np.where(rare, by_count - np.log10(held.group_weight[np.where(rare, ids - WORDS, 0)]), 0.0)
            network = log_likelihood(weights, ids, sizes) / np.log(10) + np.bincount(row, inside, len(sizes))
            missing = (found == 0) & (words != END)
            places = np.concatenate([[0], np.cumsum(np.bincount(row, missing, len(sizes)))]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    sizes,
                    np.bincount(row, found > 0, len(sizes)).astype(np.int64),
                    np.bincount(row, by_count, len(sizes)),
                    network,
                    pa.ListArray.from_arrays(pa.array(places), pa.array(words[missing].view(np.int64))),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "counted", "network", "missing"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = marked.mapInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, counted double, network double, missing array<long>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = counts.filter(F.col("count") < lexicon.least).select("word", "count")
    looked_up = (
        scored.select("row", F.explode("missing").alias("word"))
        .join(rare, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_counted"))
    )
    more = F.coalesce("more_counted", F.lit(0.0))
    base = F.lit(float(np.log10(lexicon.tokens + lexicon.distinct + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * base).alias("base_score"),
        (F.col("network") + more).alias("score"),
    )
