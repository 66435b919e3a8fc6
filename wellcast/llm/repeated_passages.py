"""Remove passages that repeat what a document with a smaller id says.

A passage repeats if 13 of its words in a row also stand in a document with a
smaller ``doc_id``.

1. Each run of 13 words is sent to a shard by its rarest four words, so equal runs
   meet in one shard and every shard is searched for its own runs only.
   Neighbouring runs with the same rarest words travel as one piece.  Words
   that very many documents share are never the rarest, unless the whole run is
   shared, and such runs are equal; of equal pieces a task sends only those of the
   smallest document on.
2. A shard puts its different pieces in a compressed index and follows every run
   through it backwards, to find the smallest document that has it.
3. Each document gets the places of its repeated runs back and loses their words.

Words are runs of characters other than ASCII white space.  Null texts have none.
A row without ``doc_id`` loses nothing and nothing is lost to it.  Repeated rows
have one ``doc_id`` and are no repetition of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellcast.llm.fm_index import FmIndex
from wellcast.llm.packed_numbers import pack, unpack
from wellcast.llm.tables import read_table
from wellcast.llm.words import Words, hash_pieces, hash_words, mix, slice_key, slices, split_words, text_bytes, windows

RUN = 13
#: Words by which a run finds its shard.
ANCHOR = 4
#: Anchors are counted by this many bits of their hash.
COUNTED_BITS = 18
COUNT_PARTS = 16
#: Words of the corpus for each shard.
SHARD_WORDS = 1 << 20
#: Pieces that are cut and hashed, and runs that are searched for, at once.
PIECES, HASHED, RUNS = 1 << 17, 1 << 14, 1 << 16
#: Bits of an anchor that tell the pieces of a shard apart.
ANCHOR_BITS = np.uint64((1 << 24) - 1)
#: What is sent of each piece besides its text.
COLUMNS = ("doc_id", "row", "start", "removed", "anchor", "length")


def count_anchors(docs: DataFrame) -> np.ndarray:
    """How often anchors with each beginning of their hash occur in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in slices(batches):
            total += np.bincount(beginning(windows(hash_words(split_words(batch.column("text"), lower=False)), ANCHOR)), minlength=len(total))
        if total.any():
            yield rows(enumerate(np.split(total, COUNT_PARTS)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + unpack(counts).astype(np.int64)
        if total:
            yield rows(total.items())

    def rows(parts) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "counts": pack(counts.astype(np.uint64))} for part, counts in parts])

    kind = "part long, counts binary"
    found = np.zeros((COUNT_PARTS, (1 << COUNTED_BITS) // COUNT_PARTS), np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition(COUNT_PARTS, "part").mapInArrow(add, kind).collect():
        found[row["part"]] = unpack(row["counts"])
    return found.ravel()


def beginning(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def anchors_of_runs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest anchor of each run: its count, roughly, in the high bits and its hash below."""
    anchors = windows(hashes, ANCHOR)
    level = (8 * np.log2(np.maximum(counts, 1))).astype(np.uint64) << np.uint64(55)
    ranked = level[beginning(anchors)] | anchors >> np.uint64(9)
    n = len(hashes) - RUN + 1
    least = ranked[:n].copy()
    for i in range(1, RUN - ANCHOR + 1):
        np.minimum(least, ranked[i: n + i], out=least)
    return least


def packed(text: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(text)


def unpacked(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with a space after each word, and where each word starts in them."""
    n = len(words.starts) - 1
    out = np.full(len(words.data) + n, 32, np.uint8)
    out[np.arange(len(words.data)) + np.repeat(np.arange(n), np.diff(words.starts))] = words.data
    return out, words.starts + np.arange(n + 1)


def as_texts(data: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def cut_pieces(texts: pa.Array, doc_ids: pa.Array, counts: np.ndarray, n_shards: int) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """The pieces of some documents by shard: the shard of each, and its ``COLUMNS``.

    A piece that a smaller one of these documents has too is sent without its text,
    with the bits of its runs in ``removed``.
    """
    words = split_words(texts, lower=False)
    hashes, owner = hash_words(words), words.text_of()
    if len(hashes) < RUN:
        return
    runs, anchors = windows(hashes, RUN), anchors_of_runs(hashes, counts)
    whole = owner[: len(runs)] == owner[RUN - 1:]
    begins = np.ones(len(runs) + 1, bool)
    begins[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1]) | (owner[1: len(runs)] != owner[: len(runs) - 1])
    edges = np.flatnonzero(begins)
    used = whole[edges[:-1]] & doc_ids.is_valid().to_numpy(zero_copy_only=False)[owner[edges[:-1]]]
    at, stops = edges[:-1][used], edges[1:][used]
    # No piece has more than 13 runs, so its first and last run cover it.
    parts = -(-(stops - at) // RUN)
    begin = np.repeat(at, parts) + RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    sizes = np.minimum(np.repeat(stops, parts) - begin, RUN)
    key = mix(runs[begin] + mix(runs[begin + sizes - 1] + sizes.astype(np.uint64)))
    own = doc_ids.fill_null(0).to_numpy()[owner[begin]]
    later = own > own[least_of_equal(key, own)]
    shard = (np.where(later, mix(key ^ mix(begin.astype(np.uint64))), mix(anchors[begin])) % np.uint64(n_shards)).astype(np.int64)
    data, starts = spaced(words)
    for i in range(0, len(begin), PIECES):
        rows = i + np.argsort(shard[i: i + PIECES], kind="stable")
        a = begin[rows]
        lengths = np.where(later[rows], 0, starts[a + sizes[rows] + RUN - 1] - starts[a])
        ends = np.append(0, np.cumsum(lengths))
        yield shard[rows], {
            "doc_id": own[rows], "row": owner[a], "start": a - words.texts[owner[a]], "removed": np.where(later[rows], (1 << sizes[rows]) - 1, 0),
            "anchor": (anchors[a] & ANCHOR_BITS).astype(np.int64), "length": lengths,
            "text": data[np.repeat(starts[a] - ends[:-1], lengths) + np.arange(ends[-1])]}


def least_of_equal(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each key, where the equal key with the smallest value is."""
    order = np.lexsort((values, keys))
    heads = np.append(True, np.diff(keys[order]) != 0)[: len(keys)]
    first = np.empty(len(keys), np.int64)
    first[order] = order[heads][np.cumsum(heads) - 1]
    return first


def repeated_runs(pieces: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Bits of the runs of each piece that a smaller document has."""
    keys = [hash_pieces(*text_bytes(pieces.slice(i, HASHED))) for i in range(0, len(pieces), HASHED)]
    first = least_of_equal(np.concatenate(keys), doc_ids)
    different = np.flatnonzero(first == np.arange(len(first)))
    removed = np.where(doc_ids > doc_ids[first], (1 << split_words(pieces, lower=False).counts() - RUN + 1) - 1, 0)
    # A piece whose anchor no other one has can't share a run with any.
    _, group, count = np.unique(anchors[different], return_inverse=True, return_counts=True)
    searched = different[count[group] > 1]
    if not len(searched):
        return removed
    words = split_words(pieces.take(pa.array(searched)), lower=False)
    numbers = np.unique(hash_words(words), return_inverse=True)[1] + 1
    text = np.insert(numbers, words.texts[1:], 0)
    begins = words.texts + np.arange(len(words.texts))
    owner = np.repeat(np.arange(len(searched)), np.diff(begins))
    index = FmIndex(text, RUN)
    smallest = np.empty(len(text), np.int64)
    smallest[index.heads] = np.minimum.reduceat(doc_ids[searched][owner[index.order]], index.heads)
    starts = np.flatnonzero(np.arange(len(text)) + RUN < begins[owner + 1])
    bits = np.zeros(len(searched), np.int64)
    for i in range(0, len(starts), RUNS):
        some = starts[i: i + RUNS]
        which, rows = index.repeated(text, some)
        at = some[which[smallest[rows] < doc_ids[searched][owner[some[which]]]]]
        np.bitwise_or.at(bits, owner[at], 1 << at - begins[owner[at]])
    of_piece = np.zeros(len(first), np.int64)
    of_piece[searched] = bits
    return np.where(doc_ids > doc_ids[first], removed, of_piece[first])


def sent_pieces(shared: Broadcast, n_shards: int):
    """For each slice of documents and each shard: the slice's pieces for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            key = slice_key(batch)
            for shard, found in cut_pieces(batch.column("text"), batch.column("doc_id"), shared.value, n_shards):
                text, ends = found.pop("text"), np.append(0, np.cumsum(found["length"]))
                at = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
                for i in range(0, len(at) - 1, 1000):
                    parts = list(zip(at[i: i + 1000], at[i + 1: i + 1001], strict=False))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([key] * len(parts)), pa.array(shard[[a for a, _ in parts]]),
                        *(pa.array([pack(column[a:b]) for a, b in parts], pa.binary()) for column in found.values()),
                        pa.array([packed(text[ends[a]: ends[b]].tobytes()) for a, b in parts], pa.binary())],
                        ["slice", "shard", *found, "text"])
    return run


def search_shard(table: pa.Table) -> pa.Table:
    """Answer each slice: the rows, first words and bits of the repeated runs in the pieces that it sent."""
    columns = {c: [unpack(x, "<i8") for x in table.column(c).to_pylist()] for c in COLUMNS}
    ends = np.append(0, np.cumsum([len(x) for x in columns["row"]]))
    doc_id, row, start, removed, anchor, length = (np.concatenate(x) for x in columns.values())
    sent = np.flatnonzero(length)
    if len(sent):
        text = b"".join(unpacked(x) for x in table.column("text").to_pylist())
        pieces = as_texts(np.frombuffer(text, np.uint8), np.append(0, np.cumsum(length[sent])), pa.large_binary())
        removed[sent] = repeated_runs(pieces, anchor[sent], doc_id[sent])
    answers = [np.flatnonzero(removed[a:b]) + a for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table({
        "slice": table.column("slice"), "row": pa.array([pack(row[x]) for x in answers], pa.binary()),
        "removed": pa.array([pack(start[x] << RUN | removed[x]) for x in answers], pa.binary())})


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice: its document ids and texts."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            pa.array([slice_key(batch)]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([packed(data.tobytes())], pa.binary())],
            ["slice", "doc_ids", "lengths", "texts"])


def without_runs(texts: pa.Array, row: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's words, how many of them lie in repeated runs, and the others joined by one space."""
    words = split_words(texts, lower=False)
    covered = np.zeros(len(words.starts), np.int64)
    begin = words.texts[row] + (removed >> RUN)
    for i in range(RUN):
        at = begin[removed >> i & 1 == 1] + i
        np.add.at(covered, at, 1)
        np.subtract.at(covered, at + RUN, 1)
    kept = np.cumsum(covered[:-1]) == 0
    owner = words.text_of()
    data, starts = spaced(words)
    stays = np.repeat(kept, np.diff(starts))
    left = np.flatnonzero(kept)
    last = left[np.diff(owner[left], append=-1) != 0]
    stays[starts[last + 1] - 1] = False
    ends = np.append(0, np.cumsum(stays))[starts[words.texts]]
    gone = np.diff(np.append(0, np.cumsum(~kept))[words.texts])
    return words.counts(), gone, as_texts(data[stays], ends, pa.large_string())


def cut_out(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of a slice without the runs that the shards found; equal slices get the same answers."""
    row, removed = (np.concatenate([np.zeros(0, np.int64), *(unpack(x, "<i8") for x in answers.column(c).to_pylist())]) for c in ("row", "removed"))
    found = []
    for one in texts.to_pylist():
        data = np.frombuffer(unpacked(one["texts"]), np.uint8)
        n_words, n_removed, left = without_runs(as_texts(data, np.append(0, np.cumsum(one["lengths"])), pa.large_string()), row, removed)
        found.append(pa.table({"doc_id": pa.array(one["doc_ids"], pa.int64()), "n_words": n_words, "n_removed": n_removed, "text": left.cast(pa.string())}))
    return pa.concat_tables(found) if found else pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                                                           "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs`` (``doc_id, text``), without repeated passages.

    ``docs`` is read three times and must return the same rows in the same order
    each time, as a written table does.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = count_anchors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    answers = docs.mapInArrow(
        sent_pieces(shared, int(counts.sum()) // SHARD_WORDS + 1),
        "slice long, shard long, " + ", ".join(f"{c} binary" for c in (*COLUMNS, "text")),
    ).groupBy("shard").applyInArrow(search_shard, "slice long, row binary, removed binary")
    texts = docs.mapInArrow(packed_texts, "slice long, doc_ids array<long>, lengths array<long>, texts binary")
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        cut_out, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat smaller ones: how many words went, and a digest of the rest."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
