"""Token-id files: one array of ids, with document boundaries in Elias-Fano form.

A file holds the ids of many documents end to end, in 16 bits each if the
largest id allows, else 32.  Where each document ends and which document it is
are non-decreasing sequences.  Elias-Fano coding stores such a sequence in
about ``2 + log2(range / length)`` bits a number and still finds the i-th one
directly, so no table of 64-bit offsets is needed.

Documents are written in ascending ``doc_id`` order, nulls first: the order of
the files and of the documents in them.  Repeated ids and texts are kept; a
null text has no ids but its end id.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wellcast.llm.bpe import SharedBpe, tokenizer_file
from wellcast.llm.tables import read_table, shuffle_partitions
from wellcast.llm.words import slices
from wellcast.storage import new_table_path, write_table

MAGIC = b"IDFILE01"
HEADER = struct.Struct("<8sQQQqB")
#: Ids in one file: 32 MB at 16 bits.
FILE_IDS = 16 << 20
#: Every so many numbers, the place of one is stored.
SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of numbers from 0, in near-minimal space."""

    HEAD = struct.Struct("<QBQQ")

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(bool).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, bool)
        bits[places] = True
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), places[::SAMPLE].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th number: its high part is found from the nearest stored place before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        while True:
            first = at // 8
            ones = np.flatnonzero(np.unpackbits(self.high[first: first + SAMPLE], bitorder="little")[at - 8 * first:])
            if left < len(ones):
                place = at + int(ones[left])
                break
            left -= len(ones)
            at = 8 * (first + SAMPLE)
        begin = i * self.low_bits
        bits = int.from_bytes(self.low[begin // 8: (begin + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i) << self.low_bits | (bits >> begin % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number, in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = np.zeros(self.n, np.uint64)
        for k in range(self.low_bits):
            low |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits) | low

    def write(self, out: io.BufferedIOBase) -> None:
        out.write(self.HEAD.pack(self.n, self.low_bits, len(self.low), len(self.high)))
        for part in (self.low, self.high, self.samples):
            out.write(part.tobytes())

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        n, low_bits, n_low, n_high = cls.HEAD.unpack_from(data, at)
        at += cls.HEAD.size
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        samples = np.frombuffer(data, "<u4", -(-n // SAMPLE), at + n_low + n_high)
        return cls(n, low_bits, low, high, samples), at + n_low + n_high + samples.nbytes


class IdFile:
    """A file's documents: ``ids(i)`` are those of the i-th, ``doc_id(i)`` its number or None."""

    def __init__(self, data: bytes):
        magic, self.n_docs, self.n_nulls, self.n_ids, self.base, width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        self.ends, at = EliasFano.read(memoryview(data), HEADER.size)
        self.names, at = EliasFano.read(memoryview(data), at)
        self.data = np.frombuffer(data, f"<u{width}", self.n_ids, at)

    def ids(self, i: int) -> np.ndarray:
        return self.data[self.ends[i - 1] if i else 0: self.ends[i]]

    def doc_id(self, i: int) -> int | None:
        return None if i < self.n_nulls else self.base + self.names[i - self.n_nulls]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_nulls + [self.base + x for x in self.names.all().tolist()]


def file_bytes(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole file for documents in ascending order; ``ends`` are their last offsets in ``ids``."""
    known = [d for d in doc_ids if d is not None]
    base = known[0] if known else 0
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    out = io.BytesIO()
    out.write(HEADER.pack(MAGIC, len(doc_ids), len(doc_ids) - len(known), len(ids), base, width))
    EliasFano.of(ends).write(out)
    EliasFano.of(np.array([d - base for d in known], np.uint64)).write(out)
    out.write(ids.astype(f"<u{width}").tobytes())
    return out.getvalue()


def save(folder: str, name: str, content: bytes) -> None:
    """Write under a name of its own first, so that a task that is lost or runs twice never leaves half a file."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(content)
    store.move(part, f"{root}/{name}")


def write_id_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                   file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and write their ids, each document's followed by ``end_id``.

    Returns the list of files (``file, n_docs, n_ids, start``), where
    ``start`` counts the ids in all files before.  ``folder`` defaults to a new
    one in the session's shared storage, a place that Spark and Arrow can both
    write to.
    """
    spark = docs.sparkSession
    folder = folder or new_table_path(spark, "id-files")
    bpe = SharedBpe(spark, tokenizer_path)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)  # there, but empty, if there are no documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{count:06d}.ids"
            save(folder, name, file_bytes(doc_ids, np.concatenate(ends), np.concatenate(ids)))
            return pa.RecordBatch.from_pylist([{"folder": folder, "file": name, "n_docs": len(doc_ids), "n_ids": total}])

        for batch in slices(batches):
            found, offsets = bpe.get().encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            ids.append(np.insert(found, offsets[1:], end_id).astype("<u4"))
            ends.append(offsets[1:] + np.arange(1, len(offsets)) + total)
            total += len(ids[-1])
            if total >= file_ids:
                yield close()
                doc_ids, ends, ids, total, count = [], [], [], 0, count + 1
        if doc_ids:
            yield close()

    tie = F.xxhash64("text").alias("tie")
    in_order = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tie).repartitionByRange(
        shuffle_partitions(spark), "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    files = write_table(in_order.mapInArrow(run, "folder string, file string, n_docs long, n_ids long"), "id-file-list")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, doc_id, start_in_file, ids`` of every document; ``ids`` as little-endian unsigned 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                found = IdFile(content.as_buffer().to_pybytes())
                ends = found.ends.all().astype(np.int64)
                starts, doc_ids = np.append(0, ends[:-1]), found.doc_ids()
                for at in range(0, len(ends), 2000):
                    rows = range(at, min(at + 2000, len(ends)))
                    ids = [found.data[starts[i]: ends[i]].astype("<u4").tobytes() for i in rows]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path.rpartition("/")[2]] * len(rows)), pa.array(doc_ids[at: at + 2000], pa.int64()),
                        pa.array(starts[at: at + 2000]), pa.array(ids, pa.binary())],
                        ["file", "doc_id", "start_in_file", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    return files.select("path", "content").mapInArrow(run, "file string, doc_id long, start_in_file long, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read the files back, and list where each document lies."""
    folder = new_table_path(spark, "id-files")
    files = write_id_files(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=0, folder=folder)
    found = read_id_files(spark, folder).select(
        "file", "doc_id", "start_in_file", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(files.select("file", "start"), "file").select(
        "doc_id", (F.col("start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
