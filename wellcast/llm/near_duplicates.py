"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. A document's set holds its distinct runs of five words.  Equal sets are
   found by digest and go on as one, so exact copies cost nothing further.
2. Each set gets a signature of 96 MinHash values of one byte.  The signatures
   are sorted several times, each time beginning at another value.
3. In each order, neighbours with a long common prefix are candidates.  Small
   regions of a common prefix are compared throughout.  In a large one the
   prefix is made longer until the parts are small; besides, every member is
   compared with the region's most typical ones, which join families of copies
   whose members resemble the original more than each other.
4. Candidates are confirmed on their full sets, and links form components.
5. Documents from large regions, as those that share a template, may have links
   that no order showed.  Two sets that are similar enough share one of their
   rarest shingles, so documents of different components that do are confirmed
   too.  This step misses nothing, however many documents are alike.

Nothing is emitted for all pairs of a component, and no order is held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellcast.llm.components import connected_components
from wellcast.llm.tables import read_table, shuffle_partitions
from wellcast.llm.words import hash_words, mix, slices, split_words, windows
from wellcast.storage import write_table

WIDTH = 5
ORDERS = 16
STEP = 6
VALUES = ORDERS * STEP
#: Greatest chance that a lone pair, just similar enough, shares a prefix in none of the orders.
MISSED = 1 / 4000
#: Regions up to this size are compared throughout.
REGION = 24
#: Typical members that all others of a large region are compared with.
TYPICAL = 8
#: Rows of one order that a task holds at once.
HELD = 100_000
#: Bits of a shingle by which its frequency is estimated.
COUNTED_BITS = 20
#: Parts in which these counts are added up.
COUNT_PARTS = 64
#: Text hashed at once.  Hashing takes some 30 times as much memory for the moment.
SLICE_BYTES = 1 << 20
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Limits(NamedTuple):
    """What makes signatures candidates: values of the common prefix, and the least share of equal values."""

    prefix: int
    likely: float


def limits(percent: int) -> Limits:
    """Limits for pairs that share ``percent`` of their union; ``likely`` is 4 standard deviations below it."""
    share = percent / 100
    prefix = max((d for d in range(1, STEP + 1) if (1 - share ** d) ** ORDERS <= MISSED), default=1)
    return Limits(prefix, share - 4 * (share * (1 - share) / VALUES) ** 0.5)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text end to end, and each text's offset in them.

    A text with fewer than five words has the whole sequence as its one shingle.
    """
    words = split_words(texts)
    hashes, owner, counts = hash_words(words), words.text_of(), words.counts()
    runs = windows(hashes, WIDTH)
    whole = owner[: len(runs)] == owner[WIDTH - 1:] if len(runs) else np.zeros(0, bool)
    sizes = np.where(counts >= WIDTH, counts - WIDTH + 1, np.minimum(counts, 1))
    bounds = np.append(0, np.cumsum(sizes))
    found = np.zeros(bounds[-1], np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    is_run = np.ones(len(found), bool)
    is_run[bounds[short]] = False
    found[is_run] = runs[whole]
    for i in short:
        own = hashes[words.texts[i]: words.texts[i + 1]]
        found[bounds[i]] = np.dot(own, FACTORS[: len(own)]) ^ FACTORS[-len(own)]
    found[bounds[short]] = mix(found[bounds[short]])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        found[a:b].sort()
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    first[bounds[:-1][sizes > 0]] = True
    return found[first], np.append(0, np.cumsum(first))[bounds]


def sign(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two 64-bit digests and the signature of each set; zeros for an empty one."""
    n = len(bounds) - 1
    some = np.flatnonzero(np.diff(bounds))
    digests, signatures = np.zeros((2, n), np.uint64), np.zeros((n, VALUES), np.uint8)
    if len(some):
        starts = bounds[some]
        for i in range(2):
            digests[i, some] = np.add.reduceat(mix(sets ^ FACTORS[i]), starts)
        for k, factor in enumerate(FACTORS):
            signatures[some, k] = mix(np.minimum.reduceat(sets * factor, starts)) & np.uint64(255)
    return digests[0], digests[1], signatures


def sign_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        sets, bounds = shingle_sets(batch.column("text"))
        one, two, signatures = sign(sets, bounds)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
            pa.array([row.tobytes() for row in signatures], pa.binary())],
            ["doc_id", "n_shingles", "digest", "digest_2", "signature"])


def neighbours(order: np.ndarray, bounds: Limits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of candidate pairs in one sorted order of signatures, and which rows are in large regions."""
    n = len(order)
    firsts, seconds = [], []
    crowded = np.zeros(n, bool)

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        for at in range(0, len(i), 1 << 16):
            a, b = i[at: at + (1 << 16)], j[at: at + (1 << 16)]
            alike = (order[a] == order[b]).mean(axis=1) >= bounds.likely
            firsts.append(a[alike])
            seconds.append(b[alike])

    parts = [(np.zeros(1, np.int64), np.array([n]), 0)]
    while parts:
        starts, stops, depth = parts.pop()
        depth = max(depth + 1, bounds.prefix)
        for start, stop in zip(starts, stops, strict=True):
            rows = order[start:stop]
            if depth <= VALUES:
                cut = np.flatnonzero((rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)) + 1
            else:
                cut = np.arange(1, len(rows))
            begins, ends = np.append(0, cut) + start, np.append(cut, len(rows)) + start
            sizes = ends - begins
            small = (sizes > 1) & (sizes <= REGION)
            for apart in range(1, REGION):
                fits = small & (sizes > apart)
                if not fits.any():
                    break
                counts = sizes[fits] - apart
                i = np.repeat(begins[fits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                compare(i, i + apart)
            large = np.flatnonzero(sizes > REGION)
            for a, b in zip(begins[large], ends[large], strict=True):
                crowded[a:b] = True
                rows = order[a:b]
                usual = np.array([np.bincount(column, minlength=256).argmax() for column in rows.T])
                typical = np.argsort(-(rows == usual).sum(axis=1), kind="stable")[:TYPICAL] + a
                for t in typical:
                    others = np.arange(a, b)
                    compare(np.full(b - a - 1, t), others[others != t])
            if len(large):
                parts.append((begins[large], ends[large], depth))
    i, j = np.concatenate([np.zeros(0, np.int64), *firsts]), np.concatenate([np.zeros(0, np.int64), *seconds])
    return np.minimum(i, j), np.maximum(i, j), crowded


def candidates_in_order(bounds: Limits):
    """Candidate pairs among sorted rows ``tree, rotated, doc_id``.

    Rows are held until a prefix ends.  If one goes on for too long, its last
    rows stay on for the next ones to be compared with.  A document is paired
    with itself if it is in a large region, or in one that may go on in another task.
    """
    def pairs(rows: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        i, j, crowded = neighbours(rows, bounds)
        a, b = doc_ids[i], doc_ids[j]
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        return as_pairs(np.append(both[0], doc_ids[crowded]), np.append(both[1], doc_ids[crowded]))

    def as_pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def alike(rows: np.ndarray, row: np.ndarray) -> np.ndarray:
        return (rows[:, : bounds.prefix + 1] == row[: bounds.prefix + 1]).all(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids = np.zeros((0, VALUES + 1), np.uint8), np.zeros(0, np.int64)
        first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rotated = np.frombuffer(b"".join(batch.column("rotated").to_pylist()), np.uint8).reshape(-1, VALUES)
            tree = batch.column("tree").to_numpy().astype(np.uint8)[:, None]
            new, new_ids = np.hstack([tree, rotated]), batch.column("doc_id").to_numpy()
            first = new[0] if first is None else first
            at_edge = new_ids[alike(new, first)]
            yield as_pairs(at_edge, at_edge)
            held, ids = np.vstack([held, new]), np.append(ids, new_ids)
            if len(held) < HELD:
                continue
            ends = np.flatnonzero((held[1:, : bounds.prefix + 1] != held[:-1, : bounds.prefix + 1]).any(axis=1)) + 1
            done, kept = (ends[-1], ends[-1]) if len(ends) and ends[-1] > HELD // 2 else (len(held), len(held) - REGION)
            yield from by_tree(held[:done], ids[:done], pairs)
            held, ids = held[kept:], ids[kept:]
        if len(held):
            at_edge = ids[alike(held, held[-1])]
            yield as_pairs(at_edge, at_edge)
            yield from by_tree(held, ids, pairs)

    return run


def by_tree(rows: np.ndarray, doc_ids: np.ndarray, pairs) -> Iterator[pa.RecordBatch]:
    cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(rows)), strict=True):
        yield pairs(rows[a:b, 1:], doc_ids[a:b])


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        sets, bounds = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("crowded"),
            pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
            ["doc_id", "crowded", "shingles"])


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles begin with each value of ``COUNTED_BITS`` bits, in parts."""
    total = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        for one in batch.column("shingles"):
            np.add.at(total, beginnings(np.frombuffer(one.as_buffer(), np.uint64)), 1)
    if total.any():
        yield pa.RecordBatch.from_arrays([
            pa.array(range(COUNT_PARTS), pa.int32()),
            pa.array([part.astype(np.uint32).tobytes() for part in np.split(total, COUNT_PARTS)], pa.binary())], ["part", "counts"])


def add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros((1 << COUNTED_BITS) // COUNT_PARTS, np.int64)
    for one in table.column("counts"):
        total += np.frombuffer(one.as_buffer(), np.uint32)
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def beginnings(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def rarest_links(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components among ``sets`` that share one of their rarest shingles.

    Sets of which ``percent`` of the union is shared have such a shingle in
    common, in whatever order all shingles are put.  The order by estimated
    frequency only keeps the pairs few.  The first shingle in common also bounds
    how many more there can be: those that come after it in both sets.  In the
    smaller set it must stand nearer the beginning than in the larger one, so
    unlike documents that share a template are too far along to meet at all.
    """
    counts = np.zeros((COUNT_PARTS, (1 << COUNTED_BITS) // COUNT_PARTS), np.int64)
    for row in sets.select("shingles").mapInArrow(count_shingles, "part int, counts binary").groupBy("part").applyInArrow(
            add_counts, "part int, counts binary").collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(counts.ravel())

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for one in batch.column("shingles"):
                own = np.frombuffer(one.as_buffer(), np.uint64)
                needed = -(-percent * len(own) // 100)
                order = np.lexsort((own, shared.value[beginnings(own)]))
                sizes.append(len(own))
                found.append(own[order[: len(own) - needed + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "size", "rarest"])

    rows = write_table(
        sets.select("doc_id", "shingles").mapInArrow(rarest, "doc_id long, size long, rarest array<long>")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "size", F.coalesce("component_id", "doc_id").alias("component"), F.posexplode("rarest").alias("place", "shingle"))
        .select("doc_id", "size", "component", "shingle", (F.col("size") - F.col("place")).alias("left")), "rarest")
    of_larger = rows.select("shingle", F.col("doc_id").alias("a"), *(F.col(c).alias(f"{c}_a") for c in ("component", "left", "size")))
    of_smaller = rows.where(f"{100 + percent} * left >= {2 * percent} * size").select(
        "shingle", F.col("doc_id").alias("b"), *(F.col(c).alias(f"{c}_b") for c in ("component", "left", "size")))
    enough = f"{100 + percent} * least(left_a, left_b) >= {percent} * (size_a + size_b)"
    # Components meet before their members do, so members of one component are never compared.
    larger, smaller = (side.groupBy("shingle", f"component_{x}").agg(F.max(f"left_{x}").alias(f"left_{x}"), F.min(f"size_{x}").alias(f"size_{x}"))
                       for side, x in ((of_larger, "a"), (of_smaller, "b")))
    met = larger.join(smaller, "shingle").where(f"component_a <> component_b and {enough}").select("shingle", "component_a", "component_b")
    return met.join(of_larger, ["shingle", "component_a"]).join(of_smaller, ["shingle", "component_b"]).where(
        f"size_a >= size_b and {enough}").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirm(percent: int):
    """Keep pairs whose sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets share at least ``percent`` (80 or more)
    of their union; ``component_id`` is the smallest ``doc_id`` that links
    reach.  Texts that are null or have no words are linked with nothing, and
    so are rows without a ``doc_id``, whose ``component_id`` is null.  Rows
    that share a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = write_table(docs.mapInArrow(
        sign_texts, "doc_id long, n_shingles long, digest long, digest_2 long, signature binary"), "signatures")
    digest = ["digest", "digest_2", "n_shingles"]
    known = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = known.groupBy(*digest).agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))

    orders = distinct.select(
        F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), F.col("first_id").alias("doc_id"), "signature",
    ).select("tree", F.expr(f"concat(substring(signature, {STEP} * tree + 1, {VALUES}), substring(signature, 1, {STEP} * tree))")
             .alias("rotated"), "doc_id")
    keys = ["tree", "rotated", "doc_id"]
    pairs = write_table(
        orders.repartitionByRange(shuffle_partitions(spark), *keys).sortWithinPartitions(*keys)
        .mapInArrow(candidates_in_order(limits(percent)), "a long, b long").distinct(), "candidates")

    # How many documents have candidates has no bound, so their ids are never broadcast.
    crowded = (F.col("a") == F.col("b")).alias("crowded")
    asked = pairs.select(F.col("a").alias("doc_id"), crowded).union(pairs.select("b", crowded)).groupBy("doc_id").agg(
        F.max("crowded").alias("crowded"))
    sets = write_table(docs.join(asked.hint("merge"), "doc_id").mapInArrow(
        sets_of, "doc_id long, crowded boolean, shingles binary"), "shingles")
    of_a, of_b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return write_table(pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "of_a", "of_b").mapInArrow(
            confirm(percent), "a long, b long"), "confirmed")

    links = confirmed(pairs.where("a <> b"))
    links = links.union(confirmed(rarest_links(sets.where("crowded"), connected_components(links), percent)))

    shared_ids = known.join(distinct.select(*digest, "first_id"), digest).select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b")).where("a <> b").distinct()
    components = connected_components(links.union(shared_ids))
    return signed.select("doc_id", "n_shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document is in; the first document of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
