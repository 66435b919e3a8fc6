"""Fingerprints of texts that follow edit distance: Order MinHash.

MinHash over a set can't tell a text from its parts put in another order.
Order MinHash numbers repeated k-mers (the second "abc" differs from the
first, also by its hash), selects the smallest by hash, puts the selected ones back in text
order and hashes the tuple.  Two texts agree in a tuple if both the k-mers and
their order survived the edits.

A k-mer's hash gives both the cell it belongs to and its place there; each of the 64 cells contributes one tuple.  An empty cell takes the
tuple of the next one, so short texts have a full fingerprint too.  A null text
counts as an empty one, whose fingerprint is all zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wellcast.llm.words import BASE, mix, slices

#: Characters in a k-mer; a text is padded, so that each character begins one.
K = 12
CELLS = 64
TUPLE = 2
#: K-mers looked at per cell before a text is gone through in full.
EXPECTED = 14
#: Hexadecimal digits of each cell in a fingerprint.
DIGITS = 4
LOW = np.uint64((1 << 58) - 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=4)
def window_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, size), powers(INVERSE, size)


def kmer_hashes(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """The hash of the k-mer that each character begins, text after text."""
    pad = "\0" * K
    codes = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le"), "<u4")
    up, down = window_powers(1 << len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    begins = np.ones(len(codes), bool)
    ends = np.cumsum(lengths + K)
    for k in range(1, K + 1):
        begins[ends - k] = False
    found = (sums[K:] - sums[:-K]) * down[: len(codes) - K + 1]
    return mix(found[begins[: len(found)]])


def numbers_in_order(groups: np.ndarray) -> np.ndarray:
    """Number the rows of each run of equal values from 0."""
    first = np.append(True, groups[1:] != groups[:-1])[: len(groups)]
    rows = np.arange(len(groups))
    return rows - np.maximum.accumulate(np.where(first, rows, 0))


def number_repeats(owner: np.ndarray, kmers: np.ndarray) -> np.ndarray:
    """The hashes with each k-mer's number among its like in the same text mixed in; the first one keeps its hash."""
    bits = np.uint64(len(kmers).bit_length())
    own = mix(kmers ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    # Sorting part of the hash together with the place is far quicker than sorting places by hash.
    rows = own >> bits << bits | np.arange(len(kmers), dtype=np.uint64)
    rows.sort()
    same = np.flatnonzero(rows[1:] >> bits == rows[:-1] >> bits)
    repeated = np.zeros(len(kmers) + 1, bool)
    repeated[same] = repeated[same + 1] = True
    places = (rows[repeated[:-1]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places = places[np.lexsort((places, own[places]))]
    number = numbers_in_order(own[places])
    again = number > 0
    out = kmers.copy()
    out[places[again]] = mix(kmers[places[again]] + number[again].astype(np.uint64) * BASE)
    return out


def select(owner: np.ndarray, kmers: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the smallest numbered k-mers, their text's cell, and their rank there.

    K-mers above the limit of their text are left out at once.
    """
    places = np.flatnonzero((kmers & LOW) <= limits[owner])
    cell = owner[places] * CELLS + (kmers[places] >> np.uint64(58)).astype(np.int64)
    key = cell.astype(np.uint64) << np.uint64(36) | (kmers[places] & LOW) >> np.uint64(22)
    order = np.argsort(key)
    same = np.flatnonzero(np.diff(key[order]) == 0)
    tied = np.flatnonzero(np.bincount(np.append(same, same + 1), minlength=len(order)))
    order[tied] = order[tied][np.lexsort((places[order[tied]], kmers[places[order[tied]]], key[order[tied]]))]
    places, cell = places[order], cell[order]
    rank = numbers_in_order(cell)
    chosen = rank < TUPLE
    return places[chosen], cell[chosen], rank[chosen]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``CELLS`` 16-bit numbers for each text."""
    out = np.zeros((len(texts), CELLS), np.uint16)
    lengths = np.array([len(t) for t in texts], np.int64)
    if not lengths.sum():
        return out
    owner, kmers = np.repeat(np.arange(len(texts)), lengths), kmer_hashes(texts, lengths)
    kmers = number_repeats(owner, kmers)
    share = np.minimum(1.0, EXPECTED * CELLS / np.maximum(lengths, 1))
    places, cell, rank = select(owner, kmers, np.where(share < 1, share * int(LOW), 0).astype(np.uint64) + (share == 1) * LOW)
    found = np.bincount(cell, minlength=len(texts) * CELLS).reshape(-1, CELLS)
    again = (share < 1) & (found < TUPLE).any(axis=1)
    if again.any():
        here = np.flatnonzero(again[owner])
        more = select(owner[here], kmers[here], np.full(len(texts), LOW))
        kept = ~again[cell // CELLS]
        places = np.append(places[kept], here[more[0]])
        cell, rank = np.append(cell[kept], more[1]), np.append(rank[kept], more[2])
    chosen = np.full((len(texts) * CELLS, TUPLE), len(kmers))
    chosen[cell, rank] = places
    chosen.sort(axis=1)
    hashes = np.append(kmers, np.uint64(0))
    tuples = np.zeros(len(chosen), np.uint64)
    for k in range(TUPLE):
        tuples = mix(tuples * BASE + hashes[chosen[:, k]])
    tuples = tuples.reshape(-1, CELLS)
    filled = (chosen[:, 0] < len(kmers)).reshape(-1, CELLS)
    nearest = np.where(np.hstack([filled, filled]), np.arange(2 * CELLS), 2 * CELLS)
    nearest = np.minimum.accumulate(nearest[:, ::-1], axis=1)[:, ::-1][:, :CELLS]
    some = np.flatnonzero(lengths)
    out[some] = np.take_along_axis(tuples[some], nearest[some] % CELLS, axis=1) & np.uint64(0xFFFF)
    return out


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint, in hexadecimal, for each text column in ``columns`` (text column: new column).

    The text columns themselves are left out of the result.
    """
    kept = [f for f in texts.schema if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{c}` string" for c in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns)), max_bytes=2 << 20):
            new = []
            for column in columns:
                rows = fingerprints([t or "" for t in batch.column(column).to_pylist()])
                new.append(pa.array([row.tobytes().hex() for row in rows.astype(">u2")], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *new],
                                             [*(f.name for f in kept), *columns.values()])

    return texts.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of cells in which two fingerprints agree, from 0 to 1."""
    cells = F.sequence(F.lit(0), F.lit(CELLS - 1))
    equal = F.filter(cells, lambda i: F.substring(one, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(other, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(equal) / CELLS
