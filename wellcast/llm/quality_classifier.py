"""A quality classifier from compression.

Two zstandard dictionaries hold samples of good and of bad labelled text.  A
text that resembles the bad samples compresses better with the bad dictionary.
Logistic regression on other labelled documents turns the difference of the
two compressed sizes, per byte of text, together with the smaller size itself
(repetitive text shrinks with any dictionary) into the probability of being good.

Training reads a bounded sample of the labelled documents; scoring reads every
text in full.  A null text counts as an empty one and gets the score of a text
of which nothing is known.  Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wellcast.llm.tables import read_table
from wellcast.llm.words import slices, text_bytes

#: Labelled documents of each kind in the training sample.
SAMPLE = 3000
DICTIONARY_BYTES = 100_000
#: Bytes that one document gives to a dictionary, at most.
PIECE = 400
#: Characters of one document from which this piece is taken.
AROUND = 20 * PIECE
LEVEL = 3
#: Bytes compressed at once: further into a text, a dictionary would no longer be in the compressor's reach.
BLOCK = 128 << 10


#: Multiples of it, without their whole part, are spread evenly from 0 to 1.
GOLDEN = 0.6180339887498949


class Model(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def dictionary(texts: list[str]) -> bytes:
    """Pieces from all over the texts end to end, without lines that several of the texts share."""
    lines = Counter(line for text in texts for line in set(text.split("\n")))
    pieces, size = [], 0
    for i, text in enumerate(texts):
        own = "\n".join(line for line in text.split("\n") if lines[line] == 1).encode()
        start = int(i * GOLDEN % 1 * (max(len(own) - PIECE, 0) + 1))
        piece = own[start: start + PIECE]
        pieces.append(piece)
        size += len(piece) + 1
        if size >= DICTIONARY_BYTES:
            break
    return b"\n".join(pieces)[:DICTIONARY_BYTES]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False)


def compressed_sizes(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text: bad minus good compressed size, and the smaller one, both per byte of text."""
    data, offsets = text_bytes(texts)
    data = memoryview(np.ascontiguousarray(data))
    sizes = np.zeros((len(texts), 2))
    for k, content in enumerate((model.good, model.bad)):
        packer = compressor(content)
        frame = len(packer.compress(b""))
        sizes[:, k] = [sum(len(packer.compress(data[at: min(at + BLOCK, b)])) - frame for at in range(a, b, BLOCK))
                       for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    lengths = np.diff(offsets)
    sizes = np.where(lengths[:, None] > 0, sizes / np.maximum(lengths, 1)[:, None], 1.0)
    return np.stack([sizes[:, 1] - sizes[:, 0], np.minimum(sizes.min(axis=1), 1.0)], axis=1)


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def calibrate(features: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression by Newton's method, for a population of which ``share`` is good."""
    scale = features.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(features)), features / scale])
    each = np.where(good, share / max(good.mean(), 1e-9), (1 - share) / max(1 - good.mean(), 1e-9))
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = probability(features / scale, weights)
        slope = rows.T @ (each * (good - p)) - 0.01 * weights
        curve = (rows * (each * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return np.append(weights[0], weights[1:] / scale)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from at most ``sample`` documents of each kind in ``labels`` (``doc_id, quality``).

    Half of them fill the dictionaries, the other half calibrates.  The sample
    depends on the ids alone, so the model doesn't change from run to run.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(sample)
              .withColumn("part", F.pmod(order, F.lit(2))) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(1 << 20)) / (1 << 20)
    start = F.floor(place * (F.greatest(F.length("text") - AROUND, F.lit(0)) + 1)).cast("int") + 1
    first = rows.where("part = 0").select("doc_id", "quality", F.substring("text", start, F.lit(AROUND)).alias("text")).orderBy(
        F.xxhash64("doc_id"), "text").collect()
    texts = {q: [r["text"] or "" for r in first if r["quality"] == q] for q in (0, 1)}
    model = Model(dictionary(texts[1]), dictionary(texts[0]), ())
    if not (model.good and model.bad):
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = compressed_sizes(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["quality", "difference", "size"])

    second = rows.where("part = 1").select(F.col("quality").cast("int"), "text").mapInArrow(
        run, "quality int, difference double, size double").orderBy("quality", "difference", "size").collect()
    good = np.array([r["quality"] == 1 for r in second])
    if not good.any() or good.all():
        return None
    features = np.array([(r["difference"], r["size"]) for r in second])
    return model._replace(weights=tuple(calibrate(features, good, counts[1] / (counts[0] + counts[1]))))


def add_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``)."""
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = probability(compressed_sizes(batch.column("text"), model), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model | None, bar: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``bar``; all rows if there is no model."""
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = probability(compressed_sizes(batch.column("text"), model), np.array(model.weights))
            yield batch.filter(pa.array(scores >= bar))

    return docs.mapInArrow(run, docs.schema)


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def fitted_model(spark: SparkSession, tables_dir: str) -> Model | None:
    """The model learned from the labels of two thirds of the documents."""
    labels = read_table(spark, tables_dir, "labels").where(fold(3) != 1)
    return fit(read_table(spark, tables_dir, "documents"), labels)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with a third of the labels held out to measure it by."""
    scores = add_scores(read_table(spark, tables_dir, "documents"), fitted_model(spark, tables_dir))
    return scores.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
