"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is the multiset of its runs of ``SHINGLE`` words. BagMinHash gives
it a signature: every shingle owns a Poisson process over its multiplicity and
over the signature's places, and each place keeps the earliest point that
falls on it. Two signatures agree at a place with exactly the probability of
the weighted Jaccard similarity. Multiplicities are cut into ranges that double
in size, each with a process of its own, so frequent shingles cost little more
than rare ones, and a process stops as soon as its next point comes too late
for every place.

Signatures are cut into bands. Documents that share a band are compared in
full, but not all with all. Each band has a hub, the member that shares most
bands with others: each document is compared with its best hub first, then with
the hubs of its other bands. Documents that the links found so far join are not
compared again, so no class is cut short by that, and a large group of copies
costs about one comparison per document. Where a small band still holds
several groups, their members are compared. In a large one they are compared if
they share one of their rarest shingles, as similar ones must: two texts that
differ from a common original in too many places share only what everyone there
shares. Short bitmaps of the shingles then rule out nearly all pairs that differ
in too many of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.spans import mix, ragged, span_hashes, text_slices, window_hashes, word_spans
from tidemark.llm.text import stored

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, one pair in 80,000 shares no band.
BANDS, BAND_ROWS = 48, 7
#: Distinct shingles that are signed together; bounds a task's memory.
SIGNED_SHINGLES = 300_000
#: Members of a band that may all be compared with one another; in larger bands
#: rare shingles tell which pairs can be similar, with the same links found.
FEW_MEMBERS = 40
#: Shingles that are ranked together; bounds a task's memory.
RANKED_SHINGLES = 1_000_000
#: Counters that shingles are hashed to, to tell rare from common ones.
COUNTERS = 1 << 18
#: 64-bit words of the bitmap that tells how much two sets differ at least.
BITMAP_WORDS = 16

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array):
    """For runs of rows: first row, row and hash of each distinct shingle, its
    count, and two hashes of each row's word sequence. A text of fewer than
    ``SHINGLE`` words is one shingle, a text without words has none."""
    for row, bounds, data in text_slices(texts):
        starts, ends, counts = word_spans(bounds, data)
        words = span_hashes(data, starts, ends)
        found, at = window_hashes(words, counts, SHINGLE)
        rows = np.searchsorted(counts, at, "right") - 1
        whole = np.stack([_row_hash(words, counts, k) for k in (1, 2)], axis=1)
        sizes = np.diff(counts)
        short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
        rows, found = np.concatenate([rows, short]), np.concatenate([found, whole[short, 0]])
        order = np.lexsort((found, rows))
        rows, found = rows[order], found[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[: len(rows)])
        yield row, rows[first], found[first], np.diff(first, append=len(rows)), whole, sizes


def _row_hash(words: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    place = np.arange(len(words)) - np.repeat(counts[:-1], np.diff(counts))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place.astype(np.uint64) * _STEP * _U(2 * seed + 1)), out=sums[1:])
    return mix(sums[counts[1:]] - sums[counts[:-1]] + np.diff(counts).astype(np.uint64))


def bag_min_hash(n: int, rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``n`` multisets, ``size`` floats each; infinite for an
    empty one."""
    signature = np.full(n * size, np.inf)
    ranges = [np.ceil(np.log2(weights)).astype(np.int64) + 1]
    element = np.repeat(np.arange(len(rows)), ranges[0])
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges[0]) - ranges[0], ranges[0])
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    rows, weights = rows[element], weights[element]
    seed = mix(hashes[element] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(element))
    drawn = 0
    while len(rows):
        # The fewer processes are left, the more points are drawn at a time.
        points = int(np.clip(200_000 // len(rows), 1, 64))
        random = mix(seed[:, None] + np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP)
        waits = -np.log(((random >> _U(11)).astype(np.float64) + 0.5) / 2.0**53) / (width * size)[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        random = mix(random ^ _STEP)
        place = (random % _U(size)).astype(np.int64)
        mark = low[:, None] + (random >> _U(32)).astype(np.float64) / 2.0**32 * width[:, None]
        inside = np.floor(mark) < weights[:, None]
        np.minimum.at(signature, ((rows * size)[:, None] + place)[inside], times[inside])
        latest = signature.reshape(n, size).max(axis=1)
        time, drawn = times[:, -1], drawn + points
        left = time <= latest[rows]
        rows, weights, seed, low, width, time = (x[left] for x in (rows, weights, seed, low, width, time))
    return signature.reshape(n, size)


def _signed(doc_ids: pa.Array, parts: list[tuple]) -> pa.RecordBatch:
    """Rows of ``signatures`` for successive runs of shingled rows."""
    start = parts[0][0]
    rows = np.concatenate([p[0] - start + p[1] for p in parts])
    found, weights = np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts])
    whole, filled = np.concatenate([p[4] for p in parts]), np.concatenate([p[5] for p in parts]) > 0
    signed = bag_min_hash(len(filled), rows, found, weights, BANDS * BAND_ROWS)
    bits = signed[filled].view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bits), 1))
    for k in range(BAND_ROWS):
        bands = mix(bands * _STEP + bits[:, :, k])
    places = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(places), pa.array(bands.reshape(-1).view(np.int64)))
    keys = [pa.array(whole[:, k].copy().view(np.int64)) for k in (0, 1)]
    sizes = np.bincount(rows, weights, len(filled)).astype(np.int32)
    return pa.record_batch(
        [doc_ids.slice(start, len(filled)), *keys, pa.array(sizes), lists], ["doc_id", "text_a", "text_b", "size", "bands"]
    )


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, text_a, text_b, size, bands``: two hashes of the word sequence,
    the number of shingles and a hash of each band; no bands for texts without
    words."""

    def sign(batches):
        for batch in batches:
            held: list[tuple] = []
            for part in shingles(batch["text"]):
                held.append(part)
                if sum(len(p[1]) for p in held) >= SIGNED_SHINGLES:
                    yield _signed(batch["doc_id"], held)
                    held = []
            if held:
                yield _signed(batch["doc_id"], held)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(sign, "doc_id long, text_a long, text_b long, size int, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id, bag``: one hash for each occurrence of a shingle, the second
    occurrence another than the first, so that multisets compare as sets."""

    def collect(batches):
        for batch in batches:
            for row, rows, found, weights, _, sizes in shingles(batch["text"]):
                each = np.repeat(found, weights)
                copy = ragged(np.zeros(len(weights), np.int64), weights).astype(np.uint64)
                counts = np.bincount(rows, weights, len(sizes)).astype(np.int64)
                places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                bags = pa.ListArray.from_arrays(pa.array(places), pa.array(mix(each + copy * _STEP).view(np.int64)))
                yield pa.record_batch([batch["doc_id"].slice(row, len(sizes)), bags], ["id", "bag"])

    return docs.select("doc_id", "text").mapInArrow(collect, "id long, bag array<long>")


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are similar enough."""
    left = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
    return joined.filter(F.col("shared") >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - F.col("shared"))).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every row of ``docs`` (integer ``doc_id``,
    ``text``): ``doc_id, class_id, links, partner``. ``class_id`` is the
    smallest ``doc_id`` that similar documents, or chains of them, lead to;
    ``links`` counts the other texts that this one was found similar to, and
    ``partner`` is a document with the same words or one of those.

    Texts with the same words are one class and are compared once. Null texts
    and texts without words are alone, and so are rows with a null ``doc_id``,
    whose ``class_id`` is null. Rows that repeat a ``doc_id`` count as one
    document. Documents that a chain of links joins are not compared again, so
    ``links`` counts the links found, not all there are.
    """
    signed = stored(signatures(docs), "signatures")
    known = signed.filter("doc_id is not null and size(bands) > 0")
    texts = stored(
        known.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    shared = stored(_with_hubs(texts.select("id", "size", F.explode("bands").alias("band"))), "shared-bands")
    needed = shared.select("id").distinct()
    bags = stored(
        shingle_sets(docs.join(needed, F.col("doc_id") == F.col("id"), "left_semi")).dropDuplicates(["id"]), "shingle-sets"
    )
    # Each step is for the links that the groups so far leave open: every document
    # with its best hub, with the hub of each band, with other groups.
    best = F.max_by("hub", F.struct("hub_score", -F.col("hub")))
    nearest = shared.groupBy("id").agg(best.alias("b")).filter("id <> b").withColumnRenamed("id", "a")
    links = stored(_similar(nearest, bags), "similar-pairs")
    grouped = components(links)
    links, grouped = _linked(links, grouped, _with_hub_of_each_band(shared, grouped), bags)
    no_bitmap = F.lit(None).cast("array<long>")
    mixed = stored(_in_mixed(shared.withColumns({"place": F.lit(0), "bitmap": no_bitmap}), grouped), "mixed-bands")
    crowded = mixed.filter(F.col("members") > FEW_MEMBERS).select("id").distinct()
    keys = stored(rare_shingles(stored(bags.join(crowded, "id", "left_semi"), "crowded-sets")), "rare-shingles")
    few = _pairs(mixed.filter(F.col("members") <= FEW_MEMBERS))
    links, grouped = _linked(links, grouped, few.union(_pairs(_in_mixed(keys, grouped))).distinct(), bags)
    ends = links.union(links.select("b", "a")).distinct().groupBy("a").agg(F.count("*").alias("links"), F.min("b").alias("similar"))
    classes = texts.select("text_a", "text_b", "id").join(grouped, "id", "left").join(ends.withColumnRenamed("a", "id"), "id", "left").select(
        "text_a", "text_b", "id", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "similar"
    )
    partner = F.when(F.col("doc_id") != F.col("id"), F.col("id")).otherwise(F.col("similar")).alias("partner")
    of_known = known.select("doc_id", "text_a", "text_b").join(classes, ["text_a", "text_b"]).select("doc_id", "class_id", "links", partner)
    alone = signed.filter("doc_id is null or size(bands) = 0").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(None).cast("long").alias("partner")
    )
    return of_known.union(alone)


def _linked(links: DataFrame, grouped: DataFrame, open_pairs: DataFrame, bags: DataFrame):
    """``links`` with the similar ones among ``open_pairs``, and their groups."""
    found = stored(_similar(stored(open_pairs, "open-pairs"), bags), "similar-pairs")
    if found.isEmpty():
        return links, grouped
    links = links.union(found)
    return links, components(links)


def _with_hubs(members: DataFrame) -> DataFrame:
    """``members`` (``id, size, band``) of bands with two members or more, with
    each band's ``hub`` and ``hub_score``: the member that meets most others
    over all its bands, and how many."""
    counts = members.groupBy("band").agg(F.count("*").alias("met")).filter("met > 1")
    met = stored(members.join(counts, "band"), "met-in-bands")
    scores = met.groupBy("id").agg(F.sum("met").alias("score"))
    best = F.max(F.struct("score", (-F.col("id")).alias("id")))
    hubs = met.select("id", "band").join(scores, "id").groupBy("band").agg(best.alias("best"))
    hubs = hubs.select("band", (-F.col("best.id")).alias("hub"), F.col("best.score").alias("hub_score"))
    return met.drop("met").join(hubs, "band")


def _with_hub_of_each_band(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Members of a band with its hub, where they are in two groups."""
    hubs = grouped.select(F.col("id").alias("hub"), F.col("component").alias("hub_group"))
    placed = shared.filter("id <> hub").select("id", "hub").distinct().join(grouped, "id", "left").join(hubs, "hub", "left")
    apart = placed.filter(F.coalesce("component", "id") != F.coalesce("hub_group", "hub"))
    return apart.select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _in_mixed(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """``band, id, size, place, bitmap, group, largest, members`` for members of bands that hold
    more than one group; ``largest`` is the group with most members there and
    ``members`` the number of all."""
    placed = members.join(grouped, "id", "left").select(
        "band", "id", "size", "place", "bitmap", F.coalesce("component", "id").alias("group")
    )
    sizes = placed.groupBy("band", "group").count()
    mixed = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups"), F.sum("count").alias("members"))
        .filter("groups > 1")
    )
    return placed.join(mixed.select("band", F.col("most.group").alias("largest"), "members"), "band")


def _pairs(mixed: DataFrame) -> DataFrame:
    """Members of all groups of a band but the largest, each with the members of
    other groups."""
    names = {"id": "a", "group": "group_a", "size": "size_a", "place": "place_a", "bitmap": "bitmap_a"}
    small = mixed.filter("group <> largest").select("band", *(F.col(k).alias(v) for k, v in names.items()))
    # Multisets whose sizes differ more than this cannot be similar enough.
    near = F.least("size", "size_a") >= SIMILARITY * F.greatest("size", "size_a")
    # From the first shared shingle on, both must hold all that they have to share.
    must_share = F.ceil(SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("size_a")) - 1e-6)
    near &= F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a")) >= must_share
    # Each bit that differs stands for a shingle, or more, that only one of them has.
    bits = (F.bit_count(F.get("bitmap", F.lit(k)).bitwiseXOR(F.get("bitmap_a", F.lit(k)))) for k in range(BITMAP_WORDS))
    may_differ = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size") + F.col("size_a")) + 1e-6
    near &= F.col("bitmap").isNull() | (sum(bits, F.lit(0)) <= may_differ)
    pairs = small.join(mixed, "band").filter("group_a <> group and (group = largest or group_a < group)").filter(near)
    return pairs.select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b"))


def _flat(bags: pa.Array):
    """First row, row sizes and values of successive runs of ``bags``."""
    ends = np.cumsum(bags.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(bags):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + RANKED_SHINGLES, "right")))
        part = bags.slice(row, stop - row)
        yield row, np.diff(ends[row:stop], prepend=done), part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        row = stop


def _bitmaps(n: int, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Bitmaps of ``n`` sets: a bit is on if an odd number of the set's hashes
    fall on it, so what two sets share never makes their bitmaps differ."""
    bitmaps = np.zeros((n, BITMAP_WORDS), np.uint64)
    bit = hashes >> _U(32)
    word = (bit // _U(64) % _U(BITMAP_WORDS)).astype(np.int64)
    np.bitwise_xor.at(bitmaps.reshape(-1), rows * BITMAP_WORDS + word, _U(1) << bit % _U(64))
    return bitmaps


def rare_shingles(bags: DataFrame) -> DataFrame:
    """``id, size, band, place, bitmap``: the shingles of which any two similar enough
    sets of ``bags`` share at least one, how many of the set come before each, and
    the set's bitmap.

    With the shingles of all sets in one order, the first one that two sets share
    has at least as many from there on in either set as they share in all. A set
    of ``n`` shares ``SIMILARITY * n`` or more with any similar one, so the others
    and one more are enough. Rare shingles come first, so few sets meet by chance.
    The order comes from a fixed number of counters; shingles that share a counter
    only count as more common than they are.
    """

    def count(batches):
        for batch in batches:
            for _, _, found in _flat(batch["bag"]):
                counter, times = np.unique(found % _U(COUNTERS), return_counts=True)
                yield pa.record_batch([pa.array(counter.astype(np.int32)), pa.array(times)], ["counter", "times"])

    counted = bags.select("bag").mapInArrow(count, "counter int, times long").groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(COUNTERS, np.int64)
    times[counted["counter"].to_numpy()] = counted["times"].to_numpy()
    shared_times = bags.sparkSession.sparkContext.broadcast(times)

    def rank(batches):
        for batch in batches:
            for row, sizes, found in _flat(batch["bag"]):
                common = shared_times.value[found % _U(COUNTERS)]
                rows = np.repeat(np.arange(len(sizes)), sizes)
                bitmaps = _bitmaps(len(sizes), rows, found).view(np.int64)
                order = np.lexsort((found, common, rows))
                place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found, met = found[order], common[order] > 1
                first = sizes - np.ceil(SIMILARITY * sizes - 1e-6).astype(np.int64) + 1
                at = np.flatnonzero(met & (place < first[rows]))
                ids = batch["id"].take(pa.array(row + rows[at]))
                columns = [sizes[rows[at]].astype(np.int32), found[at].view(np.int64), place[at].astype(np.int32)]
                ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * BITMAP_WORDS)
                bitmap = pa.ListArray.from_arrays(ends, pa.array(bitmaps[rows[at]].reshape(-1)))
                yield pa.record_batch([ids, *map(pa.array, columns), bitmap], ["id", "size", "band", "place", "bitmap"])

    return bags.select("id", "bag").mapInArrow(rank, "id long, size int, band long, place int, bitmap array<long>")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, its columns unchanged: the one with
    the class's smallest ``doc_id``. Of rows that repeat a ``doc_id`` one
    stays; rows with a null ``doc_id`` stay, one for each text."""
    kept = near_copies(docs).filter("doc_id = class_id").select(F.col("doc_id").cast("string").alias("key")).distinct()
    nameless = F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), nameless).alias("key"))
    marked = rows.join(kept.withColumn("kept", F.lit(True)), "key", "left")
    return marked.filter("kept or row.doc_id is null").dropDuplicates(["key"]).select("row.*")
