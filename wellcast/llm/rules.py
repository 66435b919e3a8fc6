"""Quality rules for documents and for the hosts they come from.

Every document is measured and held against fixed rules.  Failures are counted
by host.  A host with few documents says little about itself, so its failure
rate is shrunk towards the overall one with a beta prior fitted to all hosts.
Hosts whose shrunk rate is too high are rejected with all their documents.

A null text has no words and fails.  Documents without a host count as one
host, which is never rejected as a whole.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wellcast.llm.tables import read_table
from wellcast.llm.words import IS_SPACE, Words, hash_words, mix, slices, split_words, windows
from wellcast.storage import write_table

#: Characters that are rare in prose and common in markup, tables and code.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_LINE_FEED = np.arange(256) == 10
WINDOW = 5
#: Text measured at once.  Hashing takes some 30 times as much memory for the moment.
SLICE_BYTES = 1 << 20

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PERCENT = 20
MAX_DUPLICATE_LINES_PERCENT = 50
MAX_HOST_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many flags are set among each text's words, or among their bytes."""
    total = np.append(0, np.cumsum(flags))
    return np.diff(total[words.texts] if len(flags) == len(words.starts) - 1 else total[words.starts[words.texts]])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each key: whether it occurs more than once, and whether it is a later occurrence."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text."""
    words = split_words(texts, lower=False)
    owner = words.text_of()
    covered = np.zeros(len(owner) + 1, np.int64)
    if len(owner) >= WINDOW:
        whole = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1:])
        keys = windows(hash_words(words), WINDOW)[whole] ^ mix(owner[whole].astype(np.uint64))
        starts = whole[repeated(keys)[0]]
        np.add.at(covered, starts, 1)
        np.subtract.at(covered, starts + WINDOW, 1)
    lines = split_words(texts, lower=False, between=IS_LINE_FEED)
    owner = lines.text_of()
    with_word = np.zeros(len(owner), bool)
    later = np.zeros(len(owner), bool)
    if len(owner):
        with_word = np.add.reduceat(~IS_SPACE[lines.data], lines.starts[:-1], dtype=np.int64) > 0
        later = repeated(hash_words(lines) ^ mix(owner.astype(np.uint64)))[1] & with_word
    return {
        "n_words": words.counts(),
        "word_chars": per_text(words, (words.data & 0xC0) != 0x80),
        "n_symbols": per_text(words, SYMBOLS[words.data]),
        "n_lines": per_text(lines, with_word),
        "n_dup_lines": per_text(lines, later),
        "n_repeat_words": per_text(words, np.cumsum(covered[:-1]) > 0),
    }


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the measures of each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            found = measure_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                ["doc_id", "source", *MEASURES])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text").mapInArrow(
        run, "doc_id long, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(failures: DataFrame) -> DataFrame:
    """``source, host_rate``: failure rates of hosts, shrunk with an empirical beta prior.

    ``failures`` has ``source`` and a boolean ``failed`` for each document.
    The prior's mean is the overall rate.  Its weight follows from how much
    more the rates of hosts differ than chance explains.
    """
    hosts = failures.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("f"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("f").alias("f"), F.count("*").alias("hosts"),
                      F.sum(F.col("f") * F.col("f") / F.col("n")).alias("squares")).first()
    n, hosts_n = total["n"] or 0, total["hosts"]
    mean = total["f"] / n if n else 0.0
    chance = mean * (1 - mean)
    between = ((total["squares"] or 0.0) - n * mean**2 - (hosts_n - 1) * chance) / max(n, 1)
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.select("source", ((F.col("f") + weight * mean) / (F.col("n") + weight)).alias("host_rate"))


def fails(measure: Callable[[str], Column]) -> tuple[Column, Column]:
    """Whether a document fails the basic rules, and whether it fails any rule; ``measure`` gives its measures by name."""
    base = (measure("n_words") < MIN_WORDS) | (100 * measure("n_repeat_words") > MAX_REPEATED_PERCENT * measure("n_words"))
    return base, (base | (100 * measure("n_symbols") > MAX_SYMBOLS_PERCENT * measure("n_words"))
                  | (100 * measure("n_dup_lines") > MAX_DUPLICATE_LINES_PERCENT * measure("n_lines")))


def judge(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The measures of every row of ``docs`` (``doc_id, text, source``), with ``base_failed, host_rate, kept``."""
    measures = write_table(measure(docs), "document-measures")
    base_failed, failed = fails(F.col)
    judged = measures.withColumn("base_failed", base_failed).withColumn("failed", failed)
    rates = host_rates(judged).withColumnRenamed("source", "host")
    host_is_bad = F.col("source").isNotNull() & (F.col("host_rate") > max_host_rate)
    return judged.join(rates, F.col("source").eqNullSafe(F.col("host")), "left").withColumn(
        "kept", ~F.col("failed") & ~host_is_bad).drop("host", "failed")


def keep_passing(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host isn't rejected, each judged by its own text."""
    name = "measures"
    while name in docs.columns:
        name += "_"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            found = measure_texts(batch.column("text"))
            measures = pa.StructArray.from_arrays([pa.array(found[m].astype(np.int64)) for m in MEASURES], list(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, measures], [*batch.schema.names, name])

    _, failed = fails(lambda m: F.col(f"{name}.{m}"))
    measured = docs.mapInArrow(run, f"{fields}, {name} struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>")
    failures = write_table(measured.select(F.col("source").cast("string").alias("source"), failed.alias("failed")), "rule-failures")
    rejected = host_rates(failures).where((F.col("host_rate") > max_host_rate) & F.col("source").isNotNull()).select(F.col("source").alias("host"))
    return measured.where(~failed).join(rejected, F.col("source").cast("string") == F.col("host"), "left_anti").select(*docs.columns)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the measures behind each verdict."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")
