"""Vectorised hashing of the words and windows of many texts at once.

Arrow hands a batch of texts to Python as one run of UTF-8 bytes with offsets. The functions
here work on that run with numpy, so a batch costs a few passes over its bytes instead of a
Python loop over its words. All hashes are 64-bit and depend on the text alone, never on the
batch that it came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
CHUNK_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))

_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < length:
        steps = np.full(max(length, 2 * len(table)), base, np.uint64)
        steps[0] = 1
        _powers[base] = table = np.multiply.accumulate(steps)
    return table[:length]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; one entry more than there are bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _power_table(_MULTIPLIER, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span stands."""
    inverse = _power_table(_INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """The bytes of several texts, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def texts_of(column: pa.Array) -> Texts:
    """View a string column as bytes; a null text reads as an empty one."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    spans = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[spans[0] : spans[-1]], spans - spans[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about CHUNK_BYTES of text (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = texts_of(batch[column]).offsets
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


# Letters and digits of ASCII, and every byte of a longer UTF-8 sequence, belong to words.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Word spans of several texts; text i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Maximal runs of word bytes, never across two texts."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = word_bytes[texts.data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    borders = texts.offsets[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]]
    begins[joined] = True
    stops[joined] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(texts.data), words.starts, words.ends)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words of each text, and the first shingle of each text.

    A text of fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(shingles, out=begins[1:])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], shingles)
    ends = np.repeat(first[1:], shingles)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        here = at + i
        present = here < ends
        value = words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else total
        total = total * np.uint64(_MULTIPLIER) + np.where(present, value, np.uint64(0))
    return mix(total), begins
