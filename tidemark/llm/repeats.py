"""Removal of passages that repeat across or within documents.

A passage repeats when a window of ``WINDOW`` words also starts earlier: in a
document with a smaller id, or before it in the same document. The search
goes by fixed-block anchors. Every document's text is cut into blocks of
``BLOCK`` words, half a window, so any repeated window holds a whole block of
its earlier copy. The blocks are the index, and every run of ``BLOCK`` words
of every document probes it. Around each hit the windows are compared in full,
which extends the hit to the longest exact repeat.

Hashes travel, not texts, and each task first settles what repeats among its
own documents and sends one occurrence on. So a passage that very many
documents share stays spread out, and no pairs of documents are ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import mix, ragged, span_hashes, text_slices, window_hashes, word_spans

WINDOW = 20
BLOCK = 10
#: Bytes of text whose windows are compared in one part; bounds a task's memory.
PART_BYTES = 32 << 20

#: Occurrences of window hashes, packed: for each document its id and number
#: of occurrences, then all hashes and the steps between word positions.
#: ``settled`` marks occurrences that are already known to be hits, and
#: ``origin`` the documents that were read together.
PACKED = "part int, origin long, settled boolean, docs binary, counts binary, hashes binary, steps binary"
#: Hits go back packed in the same way, one row for each origin and part.
PACKED_HITS = "origin long, docs binary, places binary"
HITS = "doc_id long, places array<int>"


def _planes(steps: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the high ones are mostly zero and
    compress away in the shuffle."""
    return steps.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _pack(origin: int, settled: bool, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Occurrences, which stand in order of document, as one row per part."""
    order = np.argsort(part, kind="stable")
    docs, places, hashes, part = docs[order], places[order], hashes[order], part[order]
    rows = []
    for p, a, b in zip(found := np.unique(part), np.searchsorted(part, found), np.searchsorted(part, found, "right")):
        first = np.append(True, docs[a + 1 : b] != docs[a : b - 1])
        steps = np.diff(places[a:b], prepend=0)
        steps[first] = places[a:b][first]
        heads = np.flatnonzero(first)
        counts = np.diff(heads, append=b - a).astype(np.int32)
        own = b"" if settled else hashes[a:b].tobytes()
        rows.append((int(p), origin, settled, docs[a:b][first].astype(np.int64).tobytes(), counts.tobytes(), own, _planes(steps)))
    names = ["part", "origin", "settled", "docs", "counts", "hashes", "steps"]
    kinds = [pa.int32(), pa.int64(), pa.bool_(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)


def _unpack(row: dict, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word position and hash of each occurrence."""
    counts = np.frombuffer(row["counts"], np.int32)
    steps = np.frombuffer(row["steps"], np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1)
    # Rows that repeat an id step backwards; sums modulo 2**32 allow for that.
    walked = np.cumsum(steps, dtype=np.uint32)
    heads = np.cumsum(counts) - counts
    places = (walked - np.repeat(walked[heads] - steps[heads], counts)).astype(np.int64)
    return np.repeat(np.frombuffer(row["docs"], np.int64), counts), places, np.frombuffer(row["hashes"], kind)


def _packed_hits(origins: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(origins, kind="stable")
    docs, places = docs[order], places[order].astype(np.int32)
    found, heads = np.unique(origins[order], return_index=True)
    cuts = list(zip(heads, np.append(heads[1:], len(order))))
    packed = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (docs, places)]
    return pa.record_batch([pa.array(found, pa.int64()), *packed], ["origin", "docs", "places"])


def _by_document(group: pa.Table) -> pa.Table:
    """One row for each document from all hits of an origin."""
    docs = np.frombuffer(b"".join(group["docs"].to_pylist()), np.int64)
    places = np.frombuffer(b"".join(group["places"].to_pylist()), np.int32)
    order = np.argsort(docs, kind="stable")
    found, heads = np.unique(docs[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(docs)), pa.int32()), pa.array(places[order]))
    return pa.table([pa.array(found), lists], ["doc_id", "places"])


def _anchor_hits(docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Runs that occur more than once and stand at a block start somewhere."""
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return ((counts > 1) & (np.bincount(back, places % BLOCK == 0) > 0))[back]


def _later_hits(docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """All but the earliest occurrence of each window."""
    order = np.lexsort((places, docs, hashes))
    same = np.zeros(len(order), bool)
    h, d, p = hashes[order], docs[order], places[order]
    same[1:] = h[1:] == h[:-1]
    # An occurrence equal to the first in document and place is the first.
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    later[order] = same & ((d != d[head]) | (p != p[head]))
    return later


def _spread(
    parts: int, kind: type, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray, local: np.ndarray, sent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Rows for the exchange: occurrences to compare, and settled hits."""
    part = (hashes[sent] % np.uint64(parts)).astype(np.int64)
    origin = int(mix(np.unique(docs).view(np.uint64)).sum().view(np.int64))
    yield _pack(origin, False, docs[sent], places[sent], (hashes[sent] >> np.uint64(64 - 8 * kind().itemsize)).astype(kind), part)
    yield _pack(origin, True, docs[local], places[local], hashes[local], np.full(int(local.sum()), origin % parts))


def _matched(packed: DataFrame, kind: type, hit: Callable) -> DataFrame:
    """Hits per document from packed occurrences, compared part by part."""

    def match(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        fresh = [(r["origin"], *_unpack(r, kind)) for r in rows if not r["settled"]]
        settled = [(r["origin"], *_unpack(r, kind)[:2]) for r in rows if r["settled"]]
        out = [_packed_hits(np.full(len(docs), origin), docs, places) for origin, docs, places in settled]
        if fresh:
            docs, places, hashes = (np.concatenate(x) for x in list(zip(*fresh))[1:])
            origins = np.repeat([f[0] for f in fresh], [len(f[1]) for f in fresh])
            found = hit(docs, places, hashes)
            out.append(_packed_hits(origins[found], docs[found], places[found]))
        return pa.Table.from_batches(out)

    hits = packed.groupBy("part").applyInArrow(match, PACKED_HITS).groupBy("origin").applyInArrow(_by_document, HITS)
    return hits.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))


def _words(batch: pa.RecordBatch):
    """Runs of rows with their ids and words."""
    ids = batch["key"].to_numpy(zero_copy_only=False)
    for row, bounds, data in text_slices(batch["text"]):
        starts, ends, counts = word_spans(bounds, data)
        yield slice(row, row + len(bounds) - 1), ids[row : row + len(bounds) - 1], data, starts, ends, counts


def _marked(batch: pa.RecordBatch, rows: slice, counts: np.ndarray) -> np.ndarray:
    """Whether each word of these rows is in the row's ``places``."""
    lists = batch["places"].slice(rows.start, rows.stop - rows.start)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    places = lists.flatten().to_numpy(zero_copy_only=False)
    at = places + np.repeat(counts[:-1], sizes)
    out = np.zeros(int(counts[-1]) + 1, np.int64)
    out[at[at < np.repeat(counts[1:], sizes)]] = 1
    return out


def remove_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Remove every word inside a window that also starts earlier.

    Returns ``doc_id, n_words, n_removed, text`` for every row of ``docs``
    (integer ``doc_id``, ``text``), the kept words joined by single spaces.
    Windows are judged on the texts as given, not on what is left. Null texts
    have no words; a null ``doc_id`` counts as the largest. Rows that repeat a
    ``doc_id`` count as one document, so that a row is no repeat of itself.
    ``parts`` is the number of hash ranges that are compared apart; a task holds
    the hashes of one at a time. If not given, it grows with the text.
    """
    if parts is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    last = np.iinfo(np.int64).max
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("key"), "text")

    def probe(batches):
        for batch in batches:
            for _, ids, data, starts, ends, counts in _words(batch):
                hashes, at = window_hashes(span_hashes(data, starts, ends), counts, BLOCK)
                row = np.searchsorted(counts, at, "right") - 1
                places = at - counts[row]
                # Of runs that repeat here one is sent on, at a block start if any is.
                order = np.lexsort((places % BLOCK != 0, hashes))
                first = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
                sent, local = np.zeros(len(at), bool), np.zeros(len(at), bool)
                sent[order] = first
                local[order] = ~first | np.append(~first[1:], False)[: len(order)]
                yield from _spread(parts, np.uint32, ids[row], places, hashes, local, sent)

    def extend(batches):
        for batch in batches:
            for rows, ids, data, starts, ends, counts in _words(batch):
                near = np.zeros(len(starts) + WINDOW + 2, np.int64)
                near[1 : len(starts) + 2] = np.cumsum(_marked(batch, rows, counts))
                near[len(starts) + 2 :] = near[len(starts) + 1]
                if not near[-1]:
                    continue
                hashes, at = window_hashes(span_hashes(data, starts, ends), counts, WINDOW)
                held = near[at + WINDOW - BLOCK + 1] > near[at]
                hashes, at = hashes[held], at[held]
                row = np.searchsorted(counts, at, "right") - 1
                docs_at, places = ids[row], at - counts[row]
                local = _later_hits(docs_at, places, hashes)
                yield from _spread(parts, np.uint64, docs_at, places, hashes, local, ~local)

    def clean(batches):
        for batch in batches:
            for rows, _, data, starts, ends, counts in _words(batch):
                covered = _marked(batch, rows, counts)[:-1]
                reach = np.cumsum(covered)
                reach[WINDOW:] -= np.cumsum(covered)[:-WINDOW]
                keep = reach == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[counts]
                sizes = (ends - starts)[keep] + 1
                letters = np.append(data, np.uint8(32))[ragged(starts[keep], sizes)]
                stops = np.concatenate([[0], np.cumsum(sizes)])
                letters[stops[1:] - 1] = 32
                raw, stops = letters.tobytes(), stops[kept]
                cleaned = [raw[a : max(a, b - 1)] for a, b in zip(stops[:-1], stops[1:])]
                n = np.diff(counts)
                yield pa.record_batch(
                    [batch["doc_id"].slice(rows.start, len(n)), n, n - np.diff(kept), pa.array(cleaned, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    def with_places(hits: DataFrame) -> DataFrame:
        return texts.join(hits.withColumnRenamed("doc_id", "key"), "key", "left")

    anchors = _matched(texts.mapInArrow(probe, PACKED), np.uint32, _anchor_hits)
    repeats = _matched(with_places(anchors).mapInArrow(extend, PACKED), np.uint64, _later_hits)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_places(repeats).mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, text string")
