"""Packing token pieces into as few sequences as possible, by linear grouping.

Only how many pieces there are of each length is needed to plan the packing:
at most one number for each length up to the capacity, however many documents.

1. Large lengths are sorted and cut into groups with equally many pieces; each
   is rounded up to the largest of its group, which leaves few sizes.
2. For these, column generation finds which combinations of sizes (configurations)
   fill the fewest sequences, each used a whole number of times.
3. Actual pieces of each group, largest first, take the places of their size,
   so the room lost to rounding comes back.
4. What is left, large before small, goes into the fullest sequence that has room.

The plan names pieces by length and rank, so every piece finds its own place
in parallel.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wellcast.llm.bpe import SharedBpe, tokenizer_file
from wellcast.llm.tables import read_table
from wellcast.llm.words import slices
from wellcast.storage import write_table

#: Pieces that one window sorts when pieces of a length are ranked.
RANKED_TOGETHER = 20_000


def fill_best(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of sizes (each as often as it fits), and how often it has each."""
    best = np.zeros(capacity + 1)
    steps = [best.copy()]
    for size, value in zip(sizes, values, strict=True):
        for _ in range(capacity // size):
            np.maximum(best[size:], best[:-size] + value, out=best[size:])
        steps.append(best.copy())
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for i in range(len(sizes) - 1, -1, -1):
        while steps[i + 1][room] > steps[i][room] + 1e-12 and room >= sizes[i]:
            counts[i] += 1
            room -= int(sizes[i])
    return float(counts @ values), counts


def choose_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                          rounds: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Configurations of few sizes and how often to use each, at most meeting ``demand``.

    Solves the linear programme by column generation and rounds down; fewer
    sequences than there are sizes remain to be planned otherwise.
    """
    columns = np.diag(capacity // sizes).astype(float)
    uses = demand / np.diag(columns)
    for _ in range(rounds):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        value, counts = fill_best(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, counts.astype(float))
        ratio = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaves = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[leaves] * change, 0)
        uses[leaves] = ratio[leaves]
        columns[:, leaves] = counts
    return [(columns[:, i].round().astype(np.int64), int(uses[i] + 1e-9)) for i in range(len(sizes)) if uses[i] >= 1]


def plan_packing(counts: np.ndarray, capacity: int, groups: int = 400, small: float = 0.4) -> np.ndarray:
    """Where pieces go, given how many there are of each length (``counts[length]``).

    Rows ``length, first rank, pieces, first sequence, offset``: the pieces of
    that length with these ranks go to as many neighbouring sequences.  Lengths
    above ``small`` of the capacity count as large and form ``groups`` groups.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    taken = np.zeros(capacity + 1, np.int64)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, n: int, first: int, offset: int) -> None:
        plan.append((length, int(taken[length]), n, first, offset))
        taken[length] += n

    large = np.arange(capacity, int(capacity * small), -1)
    large = large[counts[large] > 0]
    if len(large):
        per_group = -(-int(counts[large].sum()) // groups)
        group = (np.cumsum(counts[large]) - counts[large]) // per_group
        pools = [large[group == g] for g in np.unique(group)]
        sizes = np.array([pool[0] for pool in pools])
        demand = np.array([counts[pool].sum() for pool in pools])
        for configuration, times in choose_configurations(sizes, demand, capacity):
            parts = [(sequences, times, 0)]
            sequences += times
            for g in np.repeat(np.arange(len(pools)), configuration):
                filled = []
                for first, n, used in parts:
                    for length in pools[g]:
                        if not n:
                            break
                        if some := min(n, int(counts[length] - taken[length])):
                            put(int(length), some, first, used)
                            filled.append((first, some, used + int(length)))
                            first, n = first + some, n - some
                    if n:
                        filled.append((first, n, used))
                parts = filled
            for first, n, used in parts:
                room[capacity - used].append((first, n))
    for length in range(capacity, 0, -1):
        while left := int(counts[length] - taken[length]):
            tightest = next((r for r in range(length, capacity + 1) if room[r]), None)
            if tightest is None:
                new = -(-left // (capacity // length))
                room[capacity].append((sequences, new))
                sequences, tightest = sequences + new, capacity
            first, n = room[tightest].pop()
            some = min(n, left)
            put(length, some, first, capacity - tightest)
            room[tightest - length].append((first, some))
            if n > some:
                room[tightest].append((first + some, n - some))
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    ``pieces`` must be a written table.  ``keys`` order pieces of the same
    length; equal rows may swap places.  Pieces of one length are ranked in
    many small windows, so a length that most pieces have does no harm.
    """
    found = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0] << 48 | plan[:, 1]

    salts = int(counts.max()) // RANKED_TOGETHER + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*keys), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select(
        "length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy(*keys)
    ranked = salted.withColumn("rank", F.row_number().over(within)).join(offsets, ["length", "salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = plan[np.searchsorted(starts, length << 48 | rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank - row[:, 1], "offset": row[:, 4]})

    rank: Column = F.col("before") + F.col("rank") - 1
    return ranked.withColumn("place", place(F.col("length").cast("long"), rank)).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of ``docs`` (``doc_id, text``; a null text is empty).

    Every document ends with ``end_id``.  One longer than ``capacity`` is cut
    into pieces of that length, of which the first may be shorter.  ``ids``
    holds little-endian unsigned 32-bit numbers.
    """
    bpe = SharedBpe(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, offsets = bpe.get().encode(batch.column("text"))
            ids = np.insert(found, offsets[1:], end_id).astype("<u4")
            ends = offsets[1:] + np.arange(1, len(offsets))
            lengths = np.diff(np.append(0, ends))
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = lengths[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            begin = (ends - lengths)[row]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(stop - start),
                pa.array([ids[a:b].tobytes() for a, b in zip(begin + start, begin + stop, strict=True)], pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """The place of every piece of ``docs``, with a checksum of its ids, and the ids themselves if asked for."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity).withColumn("ids_crc32", F.crc32("ids"))
    pieces = pieces.select(*[c for c in pieces.columns if c != "ids"], *["ids"] * with_ids)
    return pack(write_table(pieces, "token-pieces"), capacity, ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file())
