"""Words of whole Arrow text columns as NumPy arrays.

A text column is one UTF-8 buffer plus offsets, so words can be found for all
rows of a batch at once. Word characters are given as a table of 256 bytes;
that is exact for any class whose members beyond ASCII are all in or all out,
because every byte of a longer UTF-8 sequence is 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
LONG_WORD = 256

# Words are runs of anything but the six ASCII white-space bytes.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Texts of consecutive rows: ``data`` is their UTF-8 with 8 spare bytes
    at the end, row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_bytes(self) -> list[bytes]:
        whole = self.data.tobytes()
        at = self.offsets.tolist()
        return [whole[a:b] for a, b in zip(at, at[1:])]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that each slice holds about ``max_bytes`` of text (one
    longer text makes a slice of its own) and at most ``max_rows`` rows. A
    null text counts as empty."""
    for batch in batches:
        column_texts = pc.fill_null(batch.column(column), "")
        if isinstance(column_texts, pa.ChunkedArray):
            column_texts = column_texts.combine_chunks()
        wide = np.int64 if pa.types.is_large_string(column_texts.type) else np.int32
        _, ends, data = column_texts.buffers()
        n = len(column_texts)
        if n == 0:
            continue
        offsets = np.frombuffer(ends, wide)[column_texts.offset : column_texts.offset + n + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            last = min(last, first + max_rows)
            own = offsets[first : last + 1]
            padded = np.zeros(own[-1] - own[0] + 8, np.uint8)
            padded[:-8] = data[own[0] : own[-1]]
            yield batch.slice(first, last - first), Texts(padded, own - own[0])
            first = last


@dataclass
class Words:
    """Byte ranges of the words of ``Texts``; the words of row ``i`` are
    ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[texts.data[:-8]]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = texts.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes at a time."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    out = mix64(left.astype(np.uint64) + _MIX[0])
    at, live = starts, None
    while len(at):
        part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        if live is None:
            out = mix64(out ^ part)
            live = np.flatnonzero((left > 8) & (left <= LONG_WORD))
            at, left = starts[live] + 8, left[live] - 8
        else:
            out[live] = mix64(out[live] * _MIX[0] ^ part)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return out


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes (the
    result is ``length - 1`` shorter than the input)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix64(out + words[i : i + n] + _MIX[0])
    return out
