"""Vectorised splitting and hashing of Arrow text columns.

Works on the UTF-8 bytes of many texts at once, without a Python object for
each word. White space is ASCII white space, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; a longer text is taken alone.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column cut into runs of rows of about ``SLICE_BYTES``: first row,
    row boundaries from 0, and bytes. Nulls are empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words come before each
    row boundary."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_SPACE[data]
    new_row = np.zeros(len(data) + 1, bool)
    new_row[bounds] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | new_row[1:]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = solid[:-1] & (~solid[1:] | new_row[1:])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of at least one byte, the same wherever it stands."""
    return seeded_hashes(data, starts, ends, np.uint64(0))


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one row, and the index of
    its first word. ``counts`` holds the words before each row boundary."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - width + 1
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    row_end = np.repeat(counts[1:], np.diff(counts))[:n]
    inside = np.flatnonzero(np.arange(n) + width <= row_end)
    return mix(out[inside]), inside


def cut_spans(bounds: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that cover every row without gaps, cut where ``cuts`` is set and
    at row boundaries: starts, ends, and spans before each row boundary."""
    first = cuts.copy()
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(cuts)) if len(starts) else starts
    return starts, ends, np.searchsorted(starts, bounds)


class SpanTable:
    """Remembers the ids computed for spans of text, so that a word that comes
    again is not encoded again. ``encode`` gets the bytes and the new distinct
    spans and returns how many ids each has and all ids in a row. The table
    starts anew when it holds ``LIMIT`` spans; that changes no result."""

    LIMIT = 500_000

    def __init__(self, encode):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row of the table for each span."""
        distinct, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.LIMIT:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            counts, ids = self.encode(data, starts[where[new]], ends[where[new]])
            rows = len(self.counts) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.rows = np.insert(self.rows, at[new], rows)
            at = np.searchsorted(self.keys, distinct)
        return self.rows[at][back]

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of these spans in a row."""
        return self.ids[ragged(self.starts[rows], self.counts[rows])]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + count`` of every entry, in a row."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)


def row_sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sum of the values between each two places."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[places])


def seeded_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | np.uint64) -> np.ndarray:
    """64-bit hash of each span of at least one byte and its seed. Every eight
    bytes are mixed with their place in the span before they are added up, so
    that no pattern of repeated letters cancels out."""
    sizes = ends - starts
    eights = np.ndarray((len(data) + 1,), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    sums = _mixed_eights(eights[starts], sizes, np.uint64(1))
    # Most words end here; the rest of the longer ones is added.
    longer = np.flatnonzero(sizes > 8)
    if len(longer):
        steps = (sizes[longer] - 1) // 8
        first = np.cumsum(steps) - steps
        step = np.arange(1, int(steps.sum()) + 1) - np.repeat(first, steps)
        read = eights[np.repeat(starts[longer], steps) + 8 * step]
        left = np.repeat(sizes[longer], steps) - 8 * step
        sums[longer] += np.add.reduceat(_mixed_eights(read, left, (step + 1).astype(np.uint64)), first)
    return mix(sums ^ (seeds + sizes.astype(np.uint64)) * np.uint64(_BASE))


def _mixed_eights(read: np.ndarray, left: np.ndarray, place: np.ndarray | np.uint64) -> np.ndarray:
    """Eight bytes each, of which only the first ``left`` belong to the span."""
    unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
    return mix((read << unused) ^ place * np.uint64(_BASE))
