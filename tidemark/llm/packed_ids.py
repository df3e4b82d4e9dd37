"""Token ids in binary shard files of patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` ids. A block stores its minimum and the
differences from it in a bit width that most of them fit (``FIT`` percent);
the rest go to an exception list. Shards hold whole documents in ascending
``doc_id`` order, and an index of block and document starts, so that a reader
can jump to any document.

Shard layout, little-endian, every part padded to 8 bytes:

==========  =====================================================
header      ``MAGIC``, then ids, blocks, exceptions and documents as uint64
minima      uint32 per block
widths      uint8 per block
starts      uint64 per block: its first word among the packed words
packed      uint64 words: ``BLOCK`` fields of the block's width
exc_at      uint64 per exception: place of the id in the shard
exc_value   uint32 per exception: difference from the block's minimum
doc_ids     int64 per document; a null id is the smallest int64
doc_ends    uint64 per document: ids up to its end
==========  =====================================================
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.spans import SpanTable, cut_spans, row_sums, text_slices
from tidemark.llm.text import stored

MAGIC = 0x3130534449454454
BLOCK = 256
FIT = 95
END_ID = 0
NO_DOC_ID = np.iinfo(np.int64).min

#: White space other than ASCII. Next to it, the tokenizer may join what is cut here.
_WIDE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value; at least 1."""
    return np.maximum(np.ceil(np.log2(values.astype(np.float64) + 1)), 1).astype(np.int64)


def pack_blocks(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of a shard that hold the ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    padded[len(ids) :] = ids[-1] if len(ids) else 0
    grid = padded.reshape(blocks, BLOCK)
    minima = grid.min(axis=1, initial=2**32 - 1)
    rest = grid - minima[:, None]
    fitting = int(BLOCK * FIT / 100) - 1
    widths = _bits(np.partition(rest, fitting, axis=1)[:, fitting]) if blocks else np.zeros(0, np.int64)
    outlier = rest >> widths[:, None].astype(np.uint64) > 0
    at = np.flatnonzero(outlier)
    exceptions = rest.reshape(-1)[at]
    rest[outlier] = 0
    sizes = widths * (BLOCK // 64)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        fields = rest[own].astype(np.uint64).reshape(-1, 64)
        words = np.zeros((len(fields), width), np.uint64)
        for k in range(64):
            word, shift = divmod(k * int(width), 64)
            words[:, word] |= fields[:, k] << np.uint64(shift)
            if shift + width > 64:
                words[:, word + 1] |= fields[:, k] >> np.uint64(64 - shift)
        packed[(starts[own][:, None] + np.arange(sizes[own[0]])).reshape(-1)] = words.reshape(-1)
    return {
        "minima": minima.astype(np.uint32),
        "widths": widths.astype(np.uint8),
        "starts": starts.astype(np.uint64),
        "packed": packed,
        "exc_at": at.astype(np.uint64),
        "exc_value": exceptions.astype(np.uint32),
    }


def unpack_blocks(n: int, parts: dict[str, np.ndarray]) -> np.ndarray:
    """The first ``n`` ids of packed blocks."""
    widths = parts["widths"].astype(np.int64)
    grid = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        places = parts["starts"][own].astype(np.int64)[:, None] + np.arange(width * (BLOCK // 64))
        words = parts["packed"][places].reshape(-1, width)
        fields = np.zeros((len(words), 64), np.uint64)
        for k in range(64):
            word, shift = divmod(k * int(width), 64)
            fields[:, k] = words[:, word] >> np.uint64(shift)
            if shift + width > 64:
                fields[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
        grid[own] = (fields & np.uint64(2 ** int(width) - 1)).reshape(-1, BLOCK)
    flat = grid.reshape(-1)
    flat[parts["exc_at"].astype(np.int64)] = parts["exc_value"]
    return (grid + parts["minima"][:, None]).reshape(-1)[:n]


_PARTS = {
    "minima": np.uint32,
    "widths": np.uint8,
    "starts": np.uint64,
    "packed": np.uint64,
    "exc_at": np.uint64,
    "exc_value": np.uint32,
    "doc_ids": np.int64,
    "doc_ends": np.uint64,
}


def shard_bytes(ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray) -> bytes:
    parts = pack_blocks(ids) | {"doc_ids": doc_ids, "doc_ends": doc_ends}
    sizes = [len(ids), len(parts["minima"]), len(parts["packed"]), len(parts["exc_at"]), len(doc_ids)]
    out = [np.array([MAGIC, *sizes], np.uint64).tobytes()]
    for name, kind in _PARTS.items():
        part = parts[name].astype(kind).tobytes()
        out.append(part + bytes(-len(part) % 8))
    return b"".join(out)


def read_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ids of the documents and their ends among the token ids."""
    magic, n, blocks, words, exceptions, docs = map(int, np.frombuffer(data, np.uint64, 6))
    if magic != MAGIC:
        raise ValueError("not a token shard")
    lengths = dict(zip(_PARTS, (blocks, blocks, blocks, words, exceptions, exceptions, docs, docs)))
    parts, at = {}, 48
    for name, kind in _PARTS.items():
        parts[name] = np.frombuffer(data, kind, lengths[name], at)
        at += -(-parts[name].nbytes // 8) * 8
    return unpack_blocks(n, parts), parts["doc_ids"], parts["doc_ends"].astype(np.int64)


_tables: dict[str, SpanTable] = {}


def _worker_table(tokenizer_json: str) -> SpanTable:
    """The words encoded so far, kept while the worker lives."""
    if tokenizer_json not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)

        def encode(data, starts, ends):
            raw = data.tobytes()
            found = tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(starts, ends)], add_special_tokens=False)
            ids = [x.ids for x in found]
            flat = np.fromiter((i for x in ids for i in x), np.int32)
            return np.fromiter(map(len, ids), np.int64, len(ids)), flat

        _tables[tokenizer_json] = SpanTable(encode)
    return _tables[tokenizer_json]


def byte_bpe_ids(texts: pa.Array, tokenizer_json: str):
    """Ids of a byte-level BPE tokenizer: for runs of rows the first row, ids
    per row, and all ids in a row.

    Such a tokenizer splits a text before it merges bytes, always in front of
    a single space or line break between two other characters. Cutting there
    leaves the ids as they are and lets words that come again be looked up.
    Rows with other than ASCII white space are encoded whole.
    """
    table = _worker_table(tokenizer_json)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)
    for row, bounds, data in text_slices(texts):
        solid = (data != 32) & ((data < 9) | (data > 13))
        alone = np.zeros(len(data), bool)
        alone[1:-1] = solid[:-2] & solid[2:]
        cuts = alone & ((data == 32) | (data == 10))
        cuts[1:] |= (alone & (data == 10))[:-1]
        for r in np.flatnonzero(whole[row : row + len(bounds) - 1]):
            cuts[bounds[r] : bounds[r + 1]] = False
        starts, ends, places = cut_spans(bounds, cuts)
        found = table.find(data, starts, ends)
        yield row, row_sums(table.counts[found], places), table.gather(found)


def _file_system(path: str):
    """The file system of a path or URI, and the path there."""
    return pafs.FileSystem.from_uri(path) if path.startswith("file:") or "://" in path else (pafs.LocalFileSystem(), path)


def write_shards(docs: DataFrame, folder: str, tokenizer_json: str, shard_ids: int = 16_000_000) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``), put ``END_ID``
    after each, and write the ids to shard files in ``folder``, a location
    that all executors can write to. ``tokenizer_json`` is the content of a
    byte-level BPE tokenizer file. After ``shard_ids`` ids a task begins another
    file, which bounds what it holds.

    Returns one row per shard in document order: ``shard, path, n_ids,
    start`` (ids in all shards before it). Null texts are empty. Null ids come
    first, and rows with equal ids stand in the order of their texts. Only
    files in the returned list count: a task that runs again writes a new
    file, and the old one is never read.
    """
    def save(shard: int, ids: list, names: list, counts: list) -> pa.RecordBatch:
        task = TaskContext.get()
        name = f"ids-{shard:016x}-{task.taskAttemptId()}-{os.urandom(4).hex()}.bin"
        files, place = _file_system(folder)
        files.create_dir(place, recursive=True)
        with files.open_output_stream(f"{place}/{name}") as out:
            out.write(shard_bytes(np.concatenate(ids), np.concatenate(names), np.cumsum(np.concatenate(counts))))
        n_ids = sum(map(len, ids))
        return pa.record_batch([pa.array([shard]), pa.array([f"{folder}/{name}"]), pa.array([n_ids])], ["shard", "path", "n_ids"])

    def write(batches):
        shard, held = TaskContext.get().partitionId() << 32, ([], [], [])
        for batch in batches:
            doc_ids = pc.fill_null(batch["doc_id"].cast(pa.int64()), NO_DOC_ID).to_numpy(zero_copy_only=False)
            for row, n, found in byte_bpe_ids(batch["text"], tokenizer_json):
                ids = np.insert(found, np.cumsum(n), END_ID).astype(np.uint32)
                for column, values in zip(held, (ids, doc_ids[row : row + len(n)], n + 1)):
                    column.append(values)
                if sum(map(len, held[0])) >= shard_ids:
                    yield save(shard, *held)
                    shard, held = shard + 1, ([], [], [])
        if held[0]:
            yield save(shard, *held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = stored(ordered.mapInArrow(write, "shard long, path string, n_ids long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(shards: DataFrame) -> DataFrame:
    """Read shard files back: ``doc_id, start, n_tokens, ids_crc32`` for each
    document, where ``start`` counts the ids of all documents before it and
    the checksum covers its ids as little-endian 32-bit integers."""

    def read(batches):
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                files, place = _file_system(path)
                with files.open_input_stream(place) as data:
                    ids, names, ends = read_shard(data.read())
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)]
                doc_ids = pa.array(names, mask=names == NO_DOC_ID)
                yield pa.record_batch(
                    [doc_ids, starts + first, ends - starts, pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = shards.repartition(max(shards.count(), 1), "shard")
    return spread.select("path", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
