"""BPE encoding through a table of distinct words, and decoding through an id-to-piece join.

Texts are cut into words in parallel slices.  Each slice lists its distinct
words; the lists meet by word hash, where each distinct word is encoded once.
The ids go back to their slice as a table from word number to ids, and the
texts of the slice, kept as word numbers, take them by position.  So what is
shuffled is each slice's vocabulary and compact word numbers, not a row for
every word of every text, and no word, however frequent, gathers in one task.

A null text counts as an empty one and gives no ids; repeated rows give
repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellcast.llm.bpe import SharedBpe, binary_parts, cut_pieces, tokenizer_file
from wellcast.llm.tables import groups_for, read_table, shuffle_partitions
from wellcast.llm.packed_numbers import pack, unpack
from wellcast.llm.words import hash_pieces, slice_key, slices


#: Bytes of text for each group of words, which a task holds in memory.
GROUP_BYTES = 4 << 20


def distinct_words(buckets: int):
    """For each slice and word bucket: the slice's distinct words and their numbers in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pieces, _ = cut_pieces(batch.column("text"))
            if not len(pieces):
                continue
            words = pieces.dictionary_encode().dictionary
            bucket = (hash_pieces(*binary_parts(words)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(bounds))
            data, offsets = binary_parts(words.take(pa.array(order)))
            parts = list(zip(bounds[used], bounds[used + 1], strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(used), slice_key(batch))),
                pa.array(used.astype(np.int32)),
                pa.array([pack(order[i:j].astype(np.uint32)) for i, j in parts], pa.binary()),
                pa.array([pack(np.diff(offsets[i: j + 1]).astype(np.uint32)) for i, j in parts], pa.binary()),
                pa.array([pack(data[offsets[i]: offsets[j]]) for i, j in parts], pa.binary()),
            ], ["slice", "bucket", "numbers", "lengths", "words"])
    return run


def numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice: its document ids, and their texts as word numbers."""
    for batch in slices(batches):
        pieces, bounds = cut_pieces(batch.column("text"))
        numbers = np.asarray(pieces.dictionary_encode().indices)
        yield pa.RecordBatch.from_arrays([
            pa.array([slice_key(batch)]),
            pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            pa.array([bounds.tolist()], pa.list_(pa.int64())),
            pa.array([pack(numbers.astype(np.uint32))], pa.binary()),
        ], ["slice", "doc_ids", "bounds", "numbers"])


def encode_once(bpe: SharedBpe):
    """Encode the distinct words of one bucket, and answer every slice that asked for them."""
    def run(table: pa.Table) -> pa.Table:
        lengths, data = ([unpack(x) for x in table.column(c).to_pylist()] for c in ("lengths", "words"))
        offsets = np.append(0, np.cumsum(np.concatenate(lengths), dtype=np.int64))
        asked = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                      [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(data))])
        coded = asked.dictionary_encode()
        ids = bpe.get().encode_pieces(coded.dictionary).take(coded.indices)
        flat, starts = np.asarray(ids.flatten()).astype(np.uint32), np.asarray(ids.offsets)
        starts = starts - starts[0]
        ends = np.cumsum([len(x) for x in lengths])
        parts = list(zip(np.append(0, ends[:-1]), ends, strict=True))
        return pa.table({
            "slice": table.column("slice"), "numbers": table.column("numbers"),
            "lengths": pa.array([pack(np.diff(starts[i: j + 1]).astype(np.uint32)) for i, j in parts], pa.binary()),
            "ids": pa.array([pack(flat[starts[i]: starts[j]]) for i, j in parts], pa.binary())})
    return run


def join_by_position(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Put the ids of each word back where the texts of the slice have it."""
    if answers.num_rows:
        numbers, lengths, ids = (np.concatenate([unpack(x) for x in answers.column(c).to_pylist()]).astype(np.int32)
                                 for c in ("numbers", "lengths", "ids"))
        order = np.argsort(numbers, kind="stable")
        order = order[np.append(True, np.diff(numbers[order]) > 0)]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        by_number = pa.ListArray.from_arrays(offsets, pa.array(ids)).take(pa.array(order))
    doc_ids, encoded = [], []
    for row in texts.to_pylist():
        doc_ids += row["doc_ids"]
        if row["bounds"][-1] == 0:
            encoded += [b""] * len(row["doc_ids"])
            continue
        lists = by_number.take(pa.array(unpack(row["numbers"]).astype(np.int64)))
        offsets = np.asarray(lists.offsets)[row["bounds"]]
        data = np.asarray(lists.values).astype("<u4")
        encoded += [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(encoded, pa.binary())})


def encode_texts(docs: DataFrame, tokenizer_path: str, buckets: int | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``docs`` is read
    twice and must return the same rows in the same order both times, as a
    written table does.  ``buckets`` sets over how many groups the distinct
    words are spread (default: by the size of all texts, and at least four for
    each shuffle partition).
    """
    spark = docs.sparkSession
    bpe = SharedBpe(spark, tokenizer_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answers = rows.mapInArrow(
        distinct_words(buckets or groups_for(rows, GROUP_BYTES, 4 * shuffle_partitions(spark))),
        "slice long, bucket int, numbers binary, lengths binary, words binary",
    ).groupBy("bucket").applyInArrow(
        encode_once(bpe), "slice long, numbers binary, lengths binary, ids binary")
    texts = rows.mapInArrow(numbered_texts, "slice long, doc_ids array<long>, bounds array<long>, numbers binary")
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        join_by_position, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``: every id joins the vocabulary's table of pieces (as large as the vocabulary)."""
    bpe = SharedBpe(encoded.sparkSession, tokenizer_path)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            column = batch.column("ids").cast(pa.large_binary()).fill_null(b"")
            data, offsets = binary_parts(column)
            texts = bpe.get().decode(data.view("<u4").astype(np.int32), offsets // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{fields}, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare tokenizations across systems."""
    path = tokenizer_file()
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
