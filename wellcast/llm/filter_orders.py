"""What each quality filter removes, for every order in which filters can be applied.

How much a filter removes depends on those before it.  A document's outcome at
each step of each order follows from the set of filters that it fails.  So every
such set is turned into one big integer with a field for each outcome, and the
sum of these integers over a part of the corpus holds all counts of that part at
once.  A field has 64 bits, more than any count of rows needs, so no sum flows
over into the next field.

Documents are counted by part and set first, so a part of any size comes down to
a few numbers before its integers are added.  Null texts count as empty ones, and
null parts as the part with the empty name.  Repeated rows count each time.  A row
without ``doc_id`` is never a copy.  Without documents there are no parts and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wellcast.llm.rules import per_text, repeated
from wellcast.llm.tables import read_table
from wellcast.llm.words import hash_words, mix, slices, split_words, text_bytes
from wellcast.storage import write_table

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
FIELD_BYTES = 8

#: The filters of ``mark_documents`` in the order of their bits.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), range(65, 91))


def outcomes(orders: np.ndarray, failed: int, good: bool, toxic: bool) -> np.ndarray:
    """0 or 1 for each order, step and measure, for a document that fails the filters whose bits are set in ``failed``."""
    fails = (failed >> orders & 1).astype(bool)
    gone = np.logical_or.accumulate(fails, axis=1)
    gone_before = np.zeros_like(gone)
    gone_before[:, 1:] = gone[:, :-1]
    removed = fails & ~gone_before
    return np.stack([~gone, removed, fails & gone_before, failed == 1 << orders, removed & good, removed & toxic], axis=2)


def packed_outcomes(orders: np.ndarray, n_filters: int) -> list[int]:
    """A big integer for each kind of document: bits of failed filters, then one for good and one for toxic."""
    return [int.from_bytes(outcomes(orders, kind & (1 << n_filters) - 1, bool(kind >> n_filters & 1), bool(kind >> n_filters + 1))
                           .astype("<u8").tobytes(), "little") for kind in range(4 << n_filters)]


def audit_orders(marked: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts of each step of each order of ``filters``, for each part.

    ``marked`` has ``part``, ``failed`` (a number whose i-th bit says that the
    document fails the i-th filter), ``good`` and ``toxic``.  The result has
    ``part, filter_order, step``, the documents ``kept`` after the step and
    ``removed`` by it, those failing its filter but gone before (``redundant``)
    or failing no other (``unique_fails``), the good and toxic ones it removes,
    and ``shapley``: what its filter removes, summed over all orders.
    """
    n = len(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = np.array(list(permutations(range(n))))
        names = pa.array(["".join(filters[i] for i in order) for order in orders]).take(pa.array(np.repeat(np.arange(len(orders)), n)))
        steps = pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)))
        packed = packed_outcomes(orders, n)
        for batch in batches:
            for part, kinds in zip(batch.column("part").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
                total = sum(packed[kind["kind"]] * kind["n"] for kind in kinds)
                fields = np.frombuffer(total.to_bytes(orders.size * len(MEASURES) * FIELD_BYTES, "little"), "<u8").reshape(-1, len(MEASURES))
                fields = fields.astype(np.int64)
                shapley = np.zeros(n, np.int64)
                np.add.at(shapley, orders.ravel(), fields[:, MEASURES.index("removed")])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * orders.size), names, steps, *(pa.array(column) for column in fields.T), pa.array(shapley[orders.ravel()])],
                    ["part", "filter_order", "step", *MEASURES, "shapley"])

    kind = (F.col("failed") + F.col("good").cast("int") * (1 << n) + F.col("toxic").cast("int") * (2 << n)).cast("int")
    counts = marked.groupBy("part", kind.alias("kind")).agg(F.count("*").alias("n"))
    # At most 2^(n + 2) kinds for each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("kind", "n")).alias("kinds"))
    return parts.mapInArrow(run, "part string, filter_order string, step int, "
                            + ", ".join(f"{m} long" for m in (*MEASURES, "shapley")))


def failed_by_text(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    data, offsets = text_bytes(texts)

    def in_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    words = split_words(texts, lower=False)
    n_words = words.counts()
    distinct = per_text(words, ~repeated(mix(hash_words(words) ^ mix(words.text_of().astype(np.uint64))))[1])
    return ((n_words < MIN_WORDS) * 1 + (100 * distinct < MIN_DISTINCT_PERCENT * n_words) * 2
            + (100 * in_text(CAPITALS[data]) > MAX_CAPITALS_PERCENT * in_text((data & 0xC0) != 0x80)) * 4
            + (in_text(SYMBOLS[data]) > 0) * 8).astype(np.int32)


def mark_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` for each row of ``docs`` (``doc_id, source, text``).

    A document fails A with few words, B with few distinct ones, C with many
    capitals, D with symbols of markup or tables, and E if its text is that of a
    document with a smaller ``doc_id``.  ``labels`` has ``doc_id, quality, toxic``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("digest"), pa.array(failed_by_text(batch.column("text")))],
                ["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit(""))
    marks = write_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    ).mapInArrow(run, "doc_id long, part string, digest binary, failed int"), "filter-marks")
    # Joined by doc_id and not by text, so a text that very many documents share makes no task larger.
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("is_first", F.lit(True))

    def any_is_one(column: str) -> Column:
        return F.max(F.coalesce(F.col(column) == 1, F.lit(False))).alias(f"is_{column}")

    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(any_is_one("quality"), any_is_one("toxic"))
    joined = marks.join(firsts.hint("merge"), ["doc_id", "digest"], "left").join(known.hint("merge"), "doc_id", "left")
    is_copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return joined.select("part", (F.col("failed") + is_copy.cast("int") * 16).alias("failed"),
                         F.coalesce("is_quality", F.lit(False)).alias("good"), F.coalesce("is_toxic", F.lit(False)).alias("toxic"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters work together on all documents of each source, in all 120 orders."""
    return audit_orders(mark_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
