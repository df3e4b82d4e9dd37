"""Unigram SentencePiece encoding, decoding and counting.

An Aho-Corasick automaton over the vocabulary reads each text once. At every
position its output links name the pieces that end there, longest first, and
each relaxes the best score of a segmentation up to that position. A later
candidate wins only if it is strictly better, so of equal scores the longest
last piece stays: the tie rule of the sentencepiece library's unigram model.

No piece crosses the start of a run of spaces, so words are segmented apart,
many at a time, and words that come again are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.spans import SpanTable, cut_spans, ragged, row_sums, text_slices

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Ids that are decoded at a time; bounds a task's memory.
DECODED_IDS = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order, with their scores and the ids of the 256 byte
    pieces. Ids of control, unknown and byte pieces hold an empty piece."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @property
    def key(self) -> str:
        return hashlib.sha256(repr((self.pieces, self.scores, self.byte_ids)).encode()).hexdigest()


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a sentencepiece model as a unigram vocabulary: its pieces with
    their scores as log probabilities. The model must keep texts as they are
    but for a space put in front, and must spell unknown characters as bytes.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(" ａ  b") != SPACE_MARK * 2 + "ａ" + SPACE_MARK * 2 + "b":
        raise ValueError("the model normalises texts; only the identity normaliser with a space in front is supported")
    ids = range(model.get_piece_size())
    byte_ids = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces for unknown characters")
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return Vocabulary(
        tuple(b"" if special[i] else model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids),
        tuple(0.0 if special[i] else model.get_score(i) for i in ids),
        tuple(byte_ids[f"<0x{b:02X}>"] for b in range(256)),
    )


class Automaton:
    """Transitions over bytes, and for each state the longest piece that ends
    there (``first``, 0 if none) and the next shorter one (``shorter``)."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = [(p, i) for i, p in enumerate(vocabulary.pieces) if p]
        if any(b" " in p.lstrip(b" ") for p, _ in pieces):
            raise ValueError("a piece crosses the start of a word")
        edges: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        depth = [0]
        for piece, i in pieces:
            state = 0
            for byte in piece:
                if byte not in edges[state]:
                    edges[state][byte] = len(edges)
                    edges.append({})
                    depth.append(depth[state] + 1)
                state = edges[state][byte]
            ends[state] = i
        n = len(edges)
        self.step = np.zeros((n, 256), np.int32)
        self.first, self.shorter = np.zeros(n, np.int32), np.zeros(n, np.int32)
        fail = np.zeros(n, np.int32)
        queue = [0]
        for state in queue:
            if state:
                self.step[state] = self.step[fail[state]]
                self.shorter[state] = self.first[fail[state]]
                self.first[state] = state if state in ends else self.shorter[state]
            for byte, child in edges[state].items():
                fail[child] = self.step[state, byte] if state else 0
                self.step[state, byte] = child
                queue.append(child)
        self.length = np.array(depth, np.int64)
        self.piece = np.full(n, -1, np.int32)
        self.score = np.zeros(n)
        for state, i in ends.items():
            self.piece[state], self.score[state] = i, vocabulary.scores[i]
        self.unknown = min((vocabulary.scores[i] for _, i in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        used = np.zeros(256, bool)
        used[list(set(b"".join(p for p, _ in pieces)))] = True
        #: ASCII characters in no piece: always a boundary on both sides.
        self.apart = ~used & (np.arange(256) < 128)

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """Best segmentation of each span: number of ids, and all ids in a row
        (empty unless ``with_ids``). Advances all spans by one byte at a time.
        """
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.cumsum(sizes + 1) - (sizes + 1)
        best = np.full(int((sizes + 1).sum()), -np.inf)
        best[base] = 0.0
        count = np.zeros(len(best), np.int64)
        back = np.zeros(len(best), np.int32)
        state = np.zeros(len(starts), np.int32)
        letter = np.zeros(len(starts), np.int64)
        for at in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -at, "left"))
            byte = data[starts[:n] + at]
            letter[:n] = np.where(byte & 0xC0 != 0x80, at, letter[:n])
            state[:n] = self.step[state[:n], byte]
            one = at + 1 - letter[:n]
            alone = np.zeros(n, bool)
            row, ending = np.arange(n), self.first[state[:n]]
            while True:
                some = ending > 0
                row, ending = row[some], ending[some]
                if not len(row):
                    break
                length = self.length[ending]
                alone[row] |= length == one[row]
                self._relax(best, count, back, base[row] + at + 1, length, self.score[ending], 1, ending)
                ending = self.shorter[ending]
            after = np.where(sizes[:n] > at + 1, data[np.minimum(starts[:n] + at + 1, len(data) - 1)], 0)
            row = np.flatnonzero(~alone & (after & 0xC0 != 0x80))
            self._relax(best, count, back, base[row] + at + 1, one[row], self.unknown, one[row], 0)
        total = count[base + sizes]
        counts = np.zeros(len(order), np.int64)
        counts[order] = total
        if not with_ids:
            return counts, np.zeros(0, np.int32)
        return counts, self._trace(data, starts, sizes, base, back, count, (np.cumsum(counts) - counts)[order], int(total.sum()))

    @staticmethod
    def _relax(best, count, back, end, length, score, ids, ending) -> None:
        found = best[end - length] + score
        better = found > best[end]
        pick = lambda x: x[better] if isinstance(x, np.ndarray) else x
        to = end[better]
        best[to] = found[better]
        count[to] = count[to - pick(length)] + pick(ids)
        # An unknown character is kept as its length in bytes, below zero.
        back[to] = pick(ending) if isinstance(ending, np.ndarray) else -pick(length)

    def _trace(self, data, starts, sizes, base, back, count, out_base, total) -> np.ndarray:
        out = np.zeros(total, np.int32)
        at = sizes.copy()
        row = np.flatnonzero(at > 0)
        while len(row):
            here = back[base[row] + at[row]]
            place = out_base[row] + count[base[row] + at[row]]
            known = here > 0
            out[place[known] - 1] = self.piece[here[known]]
            for k in range(1, 5):
                spelled = -here >= k
                out[place[spelled] - k] = self.byte_ids[data[starts[row[spelled]] + at[row[spelled]] - k]]
            at[row] -= np.where(known, self.length[here], -here)
            row = row[at[row] > 0]
        return out


_tables: dict[tuple[str, bool], tuple[Automaton, SpanTable]] = {}


def _worker_table(vocabulary: Vocabulary, key: str, with_ids: bool) -> tuple[Automaton, SpanTable]:
    """The automaton and the words seen so far, kept while the worker lives."""
    if (key, with_ids) not in _tables:
        automaton = Automaton(vocabulary)
        _tables[key, with_ids] = automaton, SpanTable(lambda d, s, e: automaton.segment(d, s, e, with_ids))
    return _tables[key, with_ids]


def segment_texts(texts: pa.Array, vocabulary: Vocabulary, key: str, with_ids: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, ids per row, and all ids in a row."""
    automaton, table = _worker_table(vocabulary, key, with_ids)
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_MARK, " ")
    empty = pc.equal(pc.binary_length(texts), 0)
    spaced = pc.if_else(empty, texts, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
    for row, bounds, data in text_slices(spaced):
        cuts = np.zeros(len(data), bool)
        apart = automaton.apart[data]
        cuts[1:] = (data[1:] == 32) & (data[:-1] != 32) | apart[1:] | apart[:-1]
        starts, ends, places = cut_spans(bounds, cuts)
        found = table.find(data, starts, ends)
        yield row, row_sums(table.counts[found], places), table.gather(found) if with_ids else np.zeros(0, np.int32)


def count_pieces(docs: DataFrame, vocabulary: Vocabulary, name: str = "n_tokens") -> DataFrame:
    """``doc_id`` and the number of ids of each text. Only best scores and
    counts are carried through a text, no segmentation is built. Null and
    empty texts have 0."""
    key = vocabulary.key

    def count(batches):
        for batch in batches:
            counts = [n for _, n, _ in segment_texts(batch["text"], vocabulary, key, False)]
            yield pa.record_batch([batch["doc_id"], np.concatenate([np.zeros(0, np.int64), *counts])], ["doc_id", name])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(count, T.StructType([kept.schema["doc_id"], T.StructField(name, T.LongType())]))


def _encoder(vocabulary: Vocabulary):
    key = vocabulary.key

    def encode(batches):
        for batch in batches:
            for row, counts, ids in segment_texts(batch["text"], vocabulary, key, True):
                places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(places), pa.array(ids))
                yield pa.record_batch([batch["doc_id"].slice(row, len(counts)), lists], ["doc_id", "ids"])

    return encode


def _decoder(vocabulary: Vocabulary):
    spelled = list(vocabulary.pieces)
    for byte, i in enumerate(vocabulary.byte_ids):
        spelled[i] = bytes([byte])

    def decode(batches):
        sizes = np.array([len(p) for p in spelled], np.int64)
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(spelled), np.uint8)
        for batch in batches:
            places = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0))]).astype(np.int64)
            row = 0
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(places, places[row] + DECODED_IDS, "right")) - 1)
                part = batch.slice(row, stop - row)
                ids = part["ids"].flatten().to_numpy(zero_copy_only=False)
                data = letters[ragged(starts[ids], sizes[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[places[row : stop + 1] - places[row]]
                texts = [data[a + 1 : b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])
                row = stop

    return decode


_IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
_TEXT = T.StructField("text", T.StringType())


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each text; none for null and
    empty texts."""
    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(_encoder(vocabulary), T.StructType([kept.schema["doc_id"], _IDS]))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell. Gives back the
    encoded text, except that a literal space mark comes back as a space.
    Null ids give an empty text; bytes that are no UTF-8 give U+FFFD."""
    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(_decoder(vocabulary), T.StructType([*kept.schema.fields, _TEXT]))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` decoded from them, in one pass and
    one Python worker for each task."""
    encode, decode = _encoder(vocabulary), _decoder(vocabulary)
    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(lambda batches: decode(encode(batches)), T.StructType([kept.schema["doc_id"], _IDS, _TEXT]))
