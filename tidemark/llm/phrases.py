"""Phrases of two or three words that belong together, for every language.

Words are known by ids, 64-bit hashes of language and word that are checked to
be distinct. Phrases are counted in three passes over the texts: words, pairs of
frequent words, and triples whose two pairs are frequent. No phrase can be
frequent unless its parts are, so nothing is lost. Each pass after the first gets
a bitmap of fixed size that tells which parts may be frequent.

Each task counts in a trie over word ids: a first word leads to a hash container
with the rest of its phrases, and a container that grows too large bursts into
one for each next word. When the trie is full, its largest subtrees leave as
sorted runs, cut by prefix, and the runs of each prefix partition are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.spans import lower_ascii, mix, seeded_hashes, text_slices, word_spans
from tidemark.llm.text import stored

LEAST_COUNT = 10
#: Language of documents without one.
NO_LANGUAGE = "und"
#: A phrase goes if a longer one holds it at least this often, in percent.
HELD_PERCENT = 50
#: Entries of a container before it bursts, and of a trie before subtrees leave.
BURST = 50_000
FULL = 1_000_000
#: Bits of the bitmap of frequent parts (8 MB), whatever the corpus.
SIEVE_BITS = 2**26
#: Bytes of runs that one task merges.
MERGE_BYTES = 64_000_000
#: Parts of a language that are ranked apart before its phrases are ranked together.
RANK_PARTS = 64

_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[[9, 32]] = True
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True

RUNS = "part int, ids binary, counts binary"


class PhraseTrie:
    """Counts of phrases of ``width`` word ids, two or three. A container of more
    than ``burst_at`` phrases bursts."""

    def __init__(self, width: int, burst_at: int):
        self.width, self.burst_at = width, burst_at
        #: First word -> container of the rest, or for a burst one next word -> container.
        self.children: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.sizes: dict[int, int] = {}
        self.size = 0

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct phrases, one in each column, in order of their ids."""
        heads = np.flatnonzero(np.append(True, ids[0, 1:] != ids[0, :-1])) if ids.shape[1] else []
        rest = ids[1].tolist() if self.width == 2 else list(zip(ids[1].tolist(), ids[2].tolist()))
        counts = counts.tolist()
        for word, a, b in zip(ids[0, heads].tolist(), heads, [*heads[1:], len(counts)]):
            container = self.children.setdefault(word, {})
            before = self.sizes.get(word, 0)
            if word in self.burst:
                grown = 0
                for (second, third), n in zip(rest[a:b], counts[a:b]):
                    inner = container.setdefault(second, {})
                    grown += third not in inner
                    inner[third] = inner.get(third, 0) + n
            else:
                for key, n in zip(rest[a:b], counts[a:b]):
                    container[key] = container.get(key, 0) + n
                grown = len(container) - before
                if self.width == 3 and len(container) > self.burst_at:
                    self._burst(word)
            self.sizes[word] = before + grown
            self.size += grown

    def _burst(self, word: int) -> None:
        node: dict[int, dict] = {}
        for (second, third), n in self.children[word].items():
            node.setdefault(second, {})[third] = n
        self.children[word] = node
        self.burst.add(word)

    def take(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until at most ``left`` phrases remain, and
        return their phrases and counts."""
        columns: list[list[int]] = [[] for _ in range(self.width)]
        counts: list[int] = []
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.size <= left:
                break
            container, size = self.children.pop(word), self.sizes.pop(word)
            self.size -= size
            columns[0] += [word] * size
            if word in self.burst:
                self.burst.discard(word)
                for second, inner in container.items():
                    columns[1] += [second] * len(inner)
                    columns[2] += inner.keys()
                    counts += inner.values()
            else:
                for column, ids in zip(columns[1:], [container.keys()] if self.width == 2 else zip(*container.keys())):
                    column += ids
                counts += container.values()
        return np.array(columns, np.uint64).reshape(self.width, -1), np.array(counts, np.int64)


def _summed(ids: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order of their ids, with their counts added up."""
    if not ids.shape[1]:
        return ids, np.zeros(0, np.int64)
    order = np.lexsort(ids[::-1])
    ids = ids[:, order]
    heads = np.flatnonzero(np.append(True, (ids[:, 1:] != ids[:, :-1]).any(0)))
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return ids[:, heads], np.add.reduceat(counts, heads)


def _language_seeds(langs: pa.Array, seed: int) -> np.ndarray:
    encoded = langs.dictionary_encode()
    names = encoded.dictionary.to_pylist()
    hashes = [int.from_bytes(hashlib.blake2b(f"{seed} {name}".encode(), digest_size=8).digest(), "little") for name in names]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy(zero_copy_only=False)]


def _words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple]:
    """Runs of rows with their first row, lower-cased bytes, word spans, words
    before each row, word ids and the number of the piece that each word is in."""
    seeds = _language_seeds(batch["lang"], seed)
    for row, bounds, data in text_slices(batch["text"]):
        data = lower_ascii(data)
        ends_piece = _ENDS_PIECE[data]
        data[ends_piece | _ENDS_WORD[data]] = 32
        starts, ends, before = word_spans(bounds, data)
        cut = np.append(ends_piece, False)
        cut[bounds[:-1]] = True
        own = np.repeat(seeds[row : row + len(bounds) - 1], np.diff(before))
        yield row, data, starts, ends, before, seeded_hashes(data, starts, ends, own), np.cumsum(cut)[starts]


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """``id, lang, word, n`` of every word. ``texts`` has ``lang`` and ``text``."""
    full = FULL

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        words: dict[int, tuple[str, str]] = {}

        def emptied() -> pa.RecordBatch:
            ids = np.fromiter(counts.keys(), np.uint64, len(counts)).view(np.int64)
            langs, texts = zip(*map(words.__getitem__, counts)) if counts else ((), ())
            out = pa.record_batch([pa.array(ids), pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(counts.values(), pa.int64())], ["id", "lang", "word", "n"])
            counts.clear()
            words.clear()
            return out

        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, data, starts, ends, before, ids, _ in _words(batch, seed):
                distinct, at, n = np.unique(ids, return_index=True, return_counts=True)
                raw, rows = data.tobytes(), row + np.searchsorted(before, at, "right") - 1
                for word, k, i, a, b in zip(distinct.tolist(), n.tolist(), rows.tolist(), starts[at].tolist(), ends[at].tolist()):
                    if word in counts:
                        counts[word] += k
                    else:
                        counts[word] = k
                        words[word] = langs[i], raw[a:b].decode("utf-8", "replace")
                if len(counts) > full:
                    yield emptied()
        yield emptied()

    found = texts.mapInArrow(tally, "id long, lang string, word string, n long")
    # Dealt out by id, so that equal ids of different words meet as well.
    return found.repartition("id").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def _sieve(rows: DataFrame, place: Column) -> np.ndarray:
    """Bitmap of the places of all rows; its size doesn't depend on them."""
    placed = rows.select(place.bitwiseAND(SIEVE_BITS - 1).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    blocks = placed.groupBy(F.shiftright("place", 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(SIEVE_BITS // 64, np.int64)
    out[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return out.view(np.uint64)


def _in_sieve(sieve: np.ndarray, places: np.ndarray) -> np.ndarray:
    places = places & np.uint64(64 * len(sieve) - 1)
    return (sieve[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def _pair_place(first, second):
    """Place of a pair in the bitmap, for numpy arrays."""
    return first ^ (second >> np.uint64(20))


def count_phrases(texts: DataFrame, seed: int, width: int, sieve: np.ndarray, parts: int) -> DataFrame:
    """``first, second[, third], n`` of the frequent phrases of ``width`` words
    whose parts ``sieve`` lets through: words for pairs, pairs for triples."""
    burst_at, full = BURST, FULL

    def runs(trie: PhraseTrie, left: int) -> Iterator[pa.RecordBatch]:
        ids, counts = trie.take(left)
        prefix = ids[0].copy()
        for rest in ids[1:]:
            # The subtree of a very common word is cut by the leading bits of the next.
            prefix = mix(prefix + (rest >> np.uint64(60)))
        part = (prefix % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((*ids[::-1], part))
        ids, counts, part = ids[:, order], counts[order].astype(np.uint32), part[order]
        found, heads = np.unique(part, return_index=True)
        for p, a, b in zip(found.tolist(), heads, [*heads[1:], len(part)]):
            columns = [pa.array([p], pa.int32()), pa.array([ids[:, a:b].tobytes()]), pa.array([counts[a:b].tobytes()])]
            yield pa.record_batch(columns, ["part", "ids", "counts"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(width, burst_at)
        for batch in batches:
            for *_, ids, pieces in _words(batch, seed):
                last = width - 1
                fine = _in_sieve(sieve, ids if width == 2 else _pair_place(ids[:-1], ids[1:]))
                at = np.flatnonzero(fine[:-1] & fine[1:])
                at = at[pieces[at] == pieces[at + last]]
                trie.add(*_summed(np.stack([ids[at + k] for k in range(width)])))
                if trie.size > full:
                    yield from runs(trie, full // 2)
        yield from runs(trie, 0)

    names = ["first", "second", "third"][:width]

    def merge(group: pa.Table) -> pa.Table:
        ids = np.concatenate([np.frombuffer(r.as_py(), np.uint64).reshape(width, -1) for r in group["ids"]], 1)
        counts = np.concatenate([np.frombuffer(r.as_py(), np.uint32) for r in group["counts"]]).astype(np.int64)
        ids, counts = _summed(ids, counts)
        often = counts >= LEAST_COUNT
        return pa.table([*(pa.array(c[often].view(np.int64)) for c in ids), pa.array(counts[often])], [*names, "n"])

    packed = texts.mapInArrow(tally, RUNS)
    return packed.groupBy("part").applyInArrow(merge, ", ".join(f"{c} long" for c in [*names, "n"]))


def _score(a: str, left: str, right: str) -> Column:
    whole = "CAST({} AS DECIMAL(19, 0))".format
    return F.expr(f"({whole(a)} * {whole(a)} * 1000000BD) DIV ({whole(left)} * {whole(right)})")


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    one = words.select(F.col("id").alias("first"), "lang", F.col("word").alias("head"), F.col("n").alias("l"))
    two = words.select(F.col("id").alias("second"), F.col("word").alias("tail"), F.col("n").alias("r"))
    named = pairs.withColumnRenamed("n", "a").join(one, "first").join(two, "second")
    return named.withColumn("score", _score("a", "l", "r")).withColumn("phrase", F.concat_ws(" ", "head", "tail"))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores of both cuts: after the first word, and before the last."""
    start = pairs.select("first", "second", "lang", "phrase", F.col("l").alias("l1"), F.col("a").alias("l2"))
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), "tail", F.col("a").alias("r1"), F.col("r").alias("r2"))
    named = triples.withColumnRenamed("n", "a").join(start, ["first", "second"]).join(end, ["second", "third"])
    cuts = named.withColumn("s1", _score("a", "l1", "r1")).withColumn("s2", _score("a", "l2", "r2"))
    later = F.col("s2") < F.col("s1")
    pick = lambda name, k: F.when(later, F.col(f"{name}2")).otherwise(F.col(f"{name}1")).alias(k)
    return cuts.select("lang", F.concat_ws(" ", "phrase", "tail").alias("phrase"), "a", pick("l", "l"), pick("r", "r"), pick("s", "score"))


def mine_phrases(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``. Letters A to Z count in lower case, and a
    phrase never runs across ``. , ; : ! ?`` or a line break. ``a`` is how often
    the phrase stands in the language's texts, ``l`` and ``r`` how often the two
    parts do that it falls into most easily, ``n`` the number of all words, and
    ``score`` is a * a / (l * r) in millionths, rounded down. Phrases of fewer than
    ``LEAST_COUNT`` occurrences are left out, and so are pairs of words that stand
    inside one triple at least ``HELD_PERCENT`` percent of the time.

    Null texts are empty and a null ``lang`` counts as ``NO_LANGUAGE``. Repeated rows
    count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    for seed in count():
        words = stored(count_words(texts, seed), "phrase-words")
        if words.groupBy("id").count().filter("count > 1").isEmpty():
            break
    total = words.agg(F.sum("n")).first()[0] or 0
    least_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = lambda width: max(least_parts, total * (8 * width + 4) // MERGE_BYTES)

    frequent = words.filter(F.col("n") >= LEAST_COUNT)
    pairs = stored(count_phrases(texts, seed, 2, _sieve(frequent, F.col("id")), parts(2)), "phrase-pairs")
    place = F.col("first").bitwiseXOR(F.shiftrightunsigned("second", 20))
    triples = stored(count_phrases(texts, seed, 3, _sieve(pairs, place), parts(3)), "phrase-triples")

    scored = _scored_pairs(pairs, frequent)
    inside = triples.select("n", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"))
    held = inside.groupBy("p.first", "p.second").agg(F.max("n").alias("held"))
    alone = scored.join(held, ["first", "second"], "left").filter(
        F.col("held").isNull() | (100 * F.col("held") < HELD_PERCENT * F.col("a"))
    )
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    found = alone.select(*columns).unionByName(_scored_triples(triples, scored).select(*columns))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = first.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = ranked.filter(F.col("rank") <= top).join(sizes, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
