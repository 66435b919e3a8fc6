"""A Katz backoff bigram model, trained and applied in one flow over the corpus.

Words become numbers, small for frequent ones, through a vocabulary that is
spread by word hash.  Word pairs then meet by their first word.  There, training
pairs are counted and every pair of every text is scored:

* a pair seen ``r`` times after a word seen ``n`` times has ``d(r) * r / n``,
  where Good-Turing counts give the discount ``d``;
* any other pair backs off to the second word's own probability, times the
  weight that makes all words after the first one sum to exactly 1;
* a word never seen in training has the probability that Good-Turing sets aside.

The discounts need counts over all pairs, so texts first gather sums in which
the discounts are still open, and a last step puts them in.  Pairs after very
frequent words are spread by both words.  The counts of pairs, and what is left
over after each word, are stored beside the scores in a table partitioned by kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wellcast.llm.packed_numbers import pack, unpack
from wellcast.llm.quality_classifier import fold
from wellcast.llm.tables import read_table, shuffle_partitions
from wellcast.llm.words import hash_words, mix, slice_key, slices, split_words
from wellcast.storage import write_table

#: Ends every text, and stands before its first word.
END = np.uint64(0x5E7A11E57E77)
#: Counts up to this are discounted by Good-Turing; larger ones lose a fixed hundredth of a count.
SMALL = 5
FIXED = 0.01
#: A word is frequent if its pairs alone would fill this share of a bucket.
FREQUENT = 0.25


class Unigrams(NamedTuple):
    """Totals of the training tokens, and the discounts of their counts."""

    tokens: int
    words: int
    discounts: np.ndarray

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words by their counts; a count of 0 stands for any unknown word."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, discounted(counts, self.discounts) / self.tokens, self.left / self.tokens)

    left: float = 1.0


def good_turing(found: np.ndarray) -> np.ndarray:
    """Discount factors for counts 1 to ``SMALL``, given how many things have counts 1 to ``SMALL + 1``.

    Where the counts of counts are too thin to use, a count loses a half.
    """
    r = np.arange(1, SMALL + 1)
    factors = 1 - 0.5 / r
    if found[0] and found.all():
        beyond = (SMALL + 1) * found[SMALL] / found[0]
        raw = ((r + 1) * found[1:] / found[:-1] / r - beyond) / (1 - beyond) if beyond < 1 else np.zeros(SMALL)
        factors = np.where((raw > 0) & (raw < 1), raw, factors)
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts <= SMALL, counts * np.append(1.0, factors)[np.minimum(counts, SMALL)], counts - FIXED)


def counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, SMALL + 2).astype(np.int64), minlength=SMALL + 3)[1: SMALL + 2].tolist()


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of a slice, frequent ones first, its tokens as numbers of these, where texts begin, and training counts."""
    words = split_words(batch.column("text"))
    tokens = np.insert(hash_words(words), words.texts[1:], END)
    bounds = words.texts + np.arange(len(words.texts))
    distinct, numbers, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    numbers = place[numbers]
    train = np.repeat(np.asarray(batch.column("train").fill_null(False)), np.diff(bounds))
    return distinct[order], numbers, bounds, np.bincount(numbers[train], minlength=len(order))


def ask_for_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            distinct, _, _, counts = tokens_of(batch)
            bucket = (distinct % np.uint64(buckets)).astype(np.int64)
            rows = [np.flatnonzero(bucket == b) for b in range(buckets)]
            used = [b for b in range(buckets) if len(rows[b])]
            yield pa.RecordBatch.from_arrays([
                pa.array([slice_key(batch)] * len(used)), pa.array(used, pa.int32()),
                *(pa.array([pack(column[rows[b]]) for b in used], pa.binary())
                  for column in (np.arange(len(distinct), dtype=np.uint32), distinct, counts.astype(np.uint64)))],
                ["slice", "bucket", "numbers", "words", "counts"])
    return run


def number_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, numbers, bounds, _ = tokens_of(batch)
        train = np.asarray(batch.column("train").fill_null(False))
        yield pa.RecordBatch.from_arrays([
            pa.array([slice_key(batch)]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            *(pa.array([pack(x)], pa.binary()) for x in (train.astype(np.uint8), np.diff(bounds).astype(np.uint64), numbers))],
            ["slice", "doc_ids", "train", "lengths", "numbers"])


def count_words(buckets: int):
    """Count the words of a bucket over all slices, give them numbers, and answer every slice."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words = [unpack(x) for x in table.column("words").to_pylist()]
        counts = [unpack(x) for x in table.column("counts").to_pylist()]
        distinct, numbers = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(numbers, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.uint64)
        order = np.argsort(-total.astype(np.int64), kind="stable")
        ids = np.empty(len(order), np.uint64)
        ids[order] = np.arange(len(order), dtype=np.uint64) * np.uint64(buckets) + np.uint64(key[0].as_py() + 1)
        ids[total == 0] = 0
        parts = np.split(numbers, np.cumsum([len(w) for w in words])[:-1])
        stats = [int(total.sum()), int((total > 0).sum()), *counts_of_counts(total)]
        return pa.table({
            "slice": table.column("slice"), "numbers": table.column("numbers"),
            "ids": pa.array([pack(ids[p]) for p in parts], pa.binary()),
            "counts": pa.array([pack(total[p]) for p in parts], pa.binary()),
            "stats": pa.array([stats] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})
    return run


def send_pairs(buckets: int, frequent: int):
    """Turn the texts of a slice into word pairs and send each to the bucket of its first word."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        out: dict[str, list] = {c: [] for c in ("slice", "bucket", "doc_ids", *PAIRS)}
        answered = [[unpack(x) for x in answers.column(c).to_pylist()] for c in ("numbers", "ids", "counts")]
        places = np.concatenate(answered[0])
        ids, counts = np.zeros((2, int(places.max()) + 1), np.uint64)
        ids[places], counts[places] = np.concatenate(answered[1]), np.concatenate(answered[2])
        for copy, text in enumerate(texts.to_pylist()):
            numbers, lengths = unpack(text["numbers"]), unpack(text["lengths"]).astype(np.int64)
            row = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            before = np.append(numbers[-1:], numbers[:-1])
            first, second = ids[before], ids[numbers]
            spread = np.where(counts[before] > frequent, mix(first) ^ second, first)
            bucket = (mix(spread) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            train = unpack(text["train"])[row]
            columns = (first, second, counts[before], counts[numbers], row, train)
            for b in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[b]: cuts[b + 1]]
                out["slice"].append(f"{text['slice']}-{copy}")
                out["bucket"].append(int(b))
                out["doc_ids"].append(text["doc_ids"])
                text["doc_ids"] = None
                for name, column in zip(PAIRS, columns, strict=True):
                    out[name].append(pack(column[part]))
        return pa.table(out, schema=pa.schema([("slice", pa.string()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                                               *((c, pa.binary()) for c in PAIRS)]))
    return run


PAIRS = ("first", "second", "n_first", "n_second", "row", "train")
SUMS = ("tokens", "known", "base", "score", *(f"seen_{r}" for r in range(1, SMALL + 1)))
SCORED = ("kind string, bucket int, slice string, doc_ids array<long>, sums array<binary>, backoffs array<binary>, "
          "frequent_backoffs array<binary>, stats array<long>, ngrams array<binary>, leftovers array<binary>")


def score_pairs(unigrams: Unigrams, frequent: int):
    """Count the training pairs of a bucket and score all its pairs, with the discounts still open."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = {c: [unpack(x) for x in table.column(c).to_pylist()] for c in PAIRS}
        sizes = [len(x) for x in parts["first"]]
        first, second, n_first, n_second, row, train = (np.concatenate(parts[c]) for c in PAIRS)
        if max(first.max(), second.max()) < 1 << 32:
            order = np.argsort(first.astype(np.uint64) << np.uint64(32) | second)
        else:
            order = np.lexsort((second, first))
        new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        one = order[new]
        seen = np.bincount(pair, weights=train, minlength=len(one)).astype(np.int64)
        begins = np.append(True, np.diff(first[one]) != 0)
        word = np.cumsum(begins) - 1
        n_words = int(word[-1]) + 1
        by_count = np.zeros((n_words, SMALL + 1), np.uint64)
        np.add.at(by_count, (word[seen > 0], np.minimum(seen[seen > 0], SMALL + 1) - 1), 1)
        mass = np.bincount(word, weights=np.where(seen > 0, unigrams.probability(n_second[one].astype(np.int64)), 0), minlength=n_words)

        by_part = zip(table.column("slice").to_pylist(), table.column("doc_ids").to_pylist(), np.cumsum(sizes), sizes, strict=True)
        rows = []
        for name, doc_ids, end, size in by_part:
            here = slice(end - size, end)
            r, w, at = seen[pair[here]], word[pair[here]], row[here]
            n, n_next = n_first[here].astype(np.int64), n_second[here].astype(np.int64)
            log_n = np.log10(np.maximum(n, 1))
            score = np.where(r > 0, np.log10(np.maximum(np.where(r > SMALL, r - FIXED, r), 1)) - log_n,
                             np.log10(unigrams.probability(n_next)))
            backs_off = (r == 0) & (n > 0)
            own, spread = np.flatnonzero(backs_off & (n <= frequent)), np.flatnonzero(backs_off & (n > frequent))
            score[own] -= log_n[own] + np.log10(np.maximum(1 - mass[w[own]], 1e-300))
            base = np.log10((n_next + 1) / (unigrams.tokens + unigrams.words + 1))
            counts = [np.bincount(at, weights=x).astype(np.uint32) for x in (np.ones(size), n_next > 0)]
            seen_counts = [np.bincount(at, weights=r == k).astype(np.uint32) for k in range(1, SMALL + 1)]
            rows.append({
                "kind": "scores", "slice": name, "doc_ids": doc_ids,
                "sums": [pack(x) for x in (*counts, *(np.bincount(at, weights=x) for x in (base, score)), *seen_counts)],
                "backoffs": [pack(at[own]), *(pack(by_count[w[own], k]) for k in range(SMALL + 1))] if len(own) else None,
                "frequent_backoffs": [pack(at[spread]), pack(first[here][spread])] if len(spread) else None})
        some = seen > 0
        hot = np.flatnonzero(n_first[one][begins] > frequent)
        rows.append({
            "kind": "model", "stats": counts_of_counts(seen[some]),
            "ngrams": [pack(x[some]) for x in (first[one], second[one], seen.astype(np.uint64))],
            "leftovers": [pack(first[one][begins][hot]), pack(n_first[one][begins][hot]), pack(mass[hot]),
                          *(pack(by_count[hot, k]) for k in range(SMALL + 1))]})
        return pa.Table.from_pylist([row | {"bucket": key[0].as_py()} for row in rows], schema=SCORED_ARROW)
    return run


def arrow_schema() -> pa.Schema:
    many, numbers = pa.list_(pa.binary()), pa.list_(pa.int64())
    return pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("slice", pa.string()), ("doc_ids", numbers),
                      ("sums", many), ("backoffs", many), ("frequent_backoffs", many), ("stats", numbers),
                      ("ngrams", many), ("leftovers", many)])


SCORED_ARROW = arrow_schema()


def leftover(by_count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts set aside by discounts, given how many pairs have counts 1 to ``SMALL``, and more."""
    return by_count @ np.append((1 - factors) * np.arange(1, SMALL + 1), FIXED)


def finish(factors: np.ndarray, frequent_words: np.ndarray, frequent_weights: np.ndarray):
    """Add up the sums of a slice's texts over all buckets and put the discounts in."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        doc_ids = next(r["doc_ids"] for r in rows if r["doc_ids"] is not None)
        total = np.zeros((len(SUMS), len(doc_ids)))
        weights = np.zeros(len(doc_ids))
        for r in rows:
            for k, name in enumerate(SUMS):
                part = unpack(r["sums"][k], "<f8" if name in ("base", "score") else None)
                total[k, : len(part)] += part
            if r["backoffs"]:
                row, *by_count = (unpack(x) for x in r["backoffs"])
                weights += np.bincount(row, np.log10(leftover(np.stack(by_count, 1), factors)), len(doc_ids))
            if r["frequent_backoffs"]:
                row, word = (unpack(x) for x in r["frequent_backoffs"])
                weights += np.bincount(row, frequent_weights[np.searchsorted(frequent_words, word)], len(doc_ids))
        score = total[3] + weights + np.log10(factors) @ total[4:]
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": total[0].astype(np.int64),
                         "n_known": total[1].astype(np.int64), "base_score": total[2], "score": score})
    return run


def score_texts(docs: DataFrame) -> tuple[DataFrame, Unigrams]:
    """Score every row of ``docs`` (``doc_id, text, train``) with a model of the rows where ``train`` is true.

    Returns ``doc_id, n_tokens, n_known, base_score, score`` and the training
    totals.  A text's end counts as a token.  ``base_score`` is that of single
    words with one added to each count.  Null texts count as empty.  ``docs`` is
    read twice and must return the same rows in the same order, as a written
    table does.  With nothing to train on, every word is unknown and certain.
    """
    spark = docs.sparkSession
    buckets = shuffle_partitions(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "train")
    answers = write_table(rows.mapInArrow(
        ask_for_words(buckets), "slice long, bucket int, numbers binary, words binary, counts binary",
    ).groupBy("bucket").applyInArrow(
        count_words(buckets), "slice long, numbers binary, ids binary, counts binary, stats array<long>"), "vocabulary")
    stats = sum_stats(answers, SMALL + 3)
    factors = good_turing(stats[2:])
    unigrams = Unigrams(int(stats[0]), int(stats[1]), factors)
    small = np.arange(1, SMALL + 1)
    unigrams = unigrams._replace(left=float(
        stats[2: SMALL + 2] @ ((1 - factors) * small) + FIXED * (stats[1] - stats[2: SMALL + 2].sum())))
    frequent = max(int(FREQUENT * stats[0] / buckets), 1000)

    texts = rows.mapInArrow(number_texts, "slice long, doc_ids array<long>, train binary, lengths binary, numbers binary")
    pairs = texts.groupBy("slice").cogroup(answers.drop("stats").groupBy("slice")).applyInArrow(
        send_pairs(buckets, frequent),
        "slice string, bucket int, doc_ids array<long>, " + ", ".join(f"{c} binary" for c in PAIRS))
    table = write_table(pairs.groupBy("bucket").applyInArrow(score_pairs(unigrams, frequent), SCORED),
                        "bigram-model", partition_by=["kind"])
    pair_factors = good_turing(sum_stats(table.where("kind = 'model'"), SMALL + 1))
    words, weights = frequent_weights(table.where("kind = 'model'"), pair_factors)
    scored = table.where("kind = 'scores'").groupBy("slice").applyInArrow(
        finish(pair_factors, words, weights), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored, unigrams


def sum_stats(table: DataFrame, n: int) -> np.ndarray:
    found = table.agg(*(F.coalesce(F.sum(F.col("stats")[i]), F.lit(0)) for i in range(n))).first()
    return np.array(list(found), np.int64)


def frequent_weights(model: DataFrame, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 backoff weights of frequent words, whose pairs are in many buckets; there are at most a few for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("leftovers").to_pylist():
                word, n, mass, *by_count = (unpack(x) for x in packed)
                yield pa.RecordBatch.from_arrays([
                    pa.array(word.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(mass.view(np.float64)),
                    pa.array(leftover(np.stack(by_count, 1), factors))], ["word", "n", "mass", "left"])

    found = model.select("leftovers").mapInArrow(run, "word long, n long, mass double, left double").groupBy("word").agg(
        F.log10(F.sum("left") / F.max("n") / F.greatest(1 - F.sum("mass"), F.lit(1e-300))).alias("weight")).orderBy("word").collect()
    return np.array([r["word"] for r in found], np.uint64), np.array([r["weight"] for r in found], np.float64)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model trained on six sevenths of them."""
    held_out: Column = F.coalesce(fold(7) == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents")
    scored, unigrams = score_texts(docs.withColumn("train", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(unigrams.tokens).cast("long").alias("train_tokens"), "base_score", "score")
