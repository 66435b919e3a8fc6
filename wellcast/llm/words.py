"""Splitting whole Arrow columns of text into words, without a loop over rows.

Texts arrive as Arrow batches; words are found on the UTF-8 bytes of a whole
slice at once.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (32, 9, 10, 11, 12, 13)
IS_SPACE = np.isin(np.arange(256), SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of many texts: their bytes end to end, where each word starts
    (with the total length last), and each text's first word (with the count last)."""

    data: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.texts)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and each text's offset in them."""
    if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
    else:
        texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice stay near ``max_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def slice_key(batch: pa.RecordBatch) -> int:
    """A number for a slice that depends on its rows alone, so that a task run again gives the same one."""
    data, offsets = text_bytes(batch.column("text"))
    key = xxhash.xxh3_64(np.ascontiguousarray(data))
    key.update(np.ascontiguousarray(offsets))
    key.update(batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy())
    return int(np.uint64(key.intdigest()).view(np.int64))


def split_words(texts: pa.Array, lower: bool = True, between: np.ndarray = IS_SPACE) -> Words:
    """Runs of characters other than ASCII white space; ``lower`` turns A-Z into a-z.

    ``between`` says of each byte whether it separates words.
    """
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    texts_at = np.searchsorted(at, offsets)
    kept = (LOWER[data] if lower else data)[inside]
    starts = np.append(np.cumsum(inside)[at] - 1, len(kept)).astype(np.int64)
    return Words(kept, starts, texts_at)


def as_arrow(words: Words) -> pa.Array:
    """The words as an Arrow binary column that shares their bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts) - 1,
                                 [None, pa.py_buffer(words.starts), pa.py_buffer(np.ascontiguousarray(words.data))])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each non-empty piece of ``data``."""
    if len(starts) < 2:
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts)
    powers = np.full(int(lengths.max()), BASE, np.uint64)
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    terms = powers[place]
    terms *= data.astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(terms, starts[:-1]))


def hash_words(words: Words) -> np.ndarray:
    return hash_pieces(words.data, words.starts)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` neighbouring words, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * BASE + hashes[i: n + i]
    return mix(out)
