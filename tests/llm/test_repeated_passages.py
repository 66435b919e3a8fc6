"""Removed passages against a look-up of every run of 13 words."""

import random
import re

import numpy as np
import pytest

from wellcast.llm import repeated_passages
from wellcast.llm.fm_index import FmIndex
from wellcast.llm.repeated_passages import remove_repeated

DOCS = "doc_id long, text string, removed string, text_key string"


def plain(docs):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (doc_id, _), own in zip(docs, words):
        for i in range(len(own) - 12 if doc_id is not None else 0):
            run = tuple(own[i: i + 13])
            first[run] = min(first.get(run, doc_id), doc_id)
    found = []
    for (doc_id, _), own in zip(docs, words):
        gone = set()
        for i in range(len(own) - 12 if doc_id is not None else 0):
            if first[tuple(own[i: i + 13])] < doc_id:
                gone |= set(range(i, i + 13))
        found.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(found, key=str)


def invented(pick):
    """Documents made up of few words, so that runs repeat within and between them, with shared passages."""
    passages = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(pick.randint(10, 60))) for _ in range(8)]
    docs = []
    for i in range(200):
        parts = [pick.choice(passages) if pick.random() < 0.3 else " ".join(f"w{pick.randint(0, 40)}" for _ in range(20)) for _ in range(5)]
        docs.append((i * 7 - 300, pick.choice([" ", "\n", " \t "]).join(parts)))
    return docs


@pytest.mark.parametrize("shard_words", [1 << 20, 500])
def test_removed_words_equal_those_of_a_look_up(spark, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    pick = random.Random(3)
    docs = invented(pick)
    run = " ".join(f"r{i}" for i in range(13))
    docs += [(5000, run), (5001, run + " more"), (5002, "x" + run), (5003, run[:-1]), (5004, run.upper()), (5005, "tail " * 5 + run)]
    docs += [(6000, "same " * 5000), (6001, "same " * 4000), (6002, "other " * 4000), (6003, None), (6004, ""), (6005, " \n "), (None, run), (None, None)]
    docs += [docs[3], docs[3], (6006, docs[5][1]), (6007, docs[5][1])]
    pick.shuffle(docs)
    found = remove_repeated(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == plain(docs)


def test_a_passage_in_all_documents_stays_in_the_first(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    docs = [(i, f"own{i} text{i} {passage} end{i}") for i in range(3000)]
    found = {r["doc_id"]: r["n_removed"] for r in remove_repeated(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {i: 40 * (i > 0) for i in range(3000)}


def test_no_documents(spark):
    assert remove_repeated(spark.createDataFrame([], DOCS)).count() == 0


def test_index_finds_the_runs_that_occur_twice():
    text = np.append(np.random.default_rng(1).integers(1, 4, 3000), 0)
    starts = np.arange(len(text) - 6)
    which, rows = FmIndex(text, 6).repeated(text, starts)
    runs = [tuple(text[i: i + 6]) for i in starts]
    index = FmIndex(text, 6)
    assert sorted(which) == [i for i in starts if runs.count(runs[i]) > 1]
    assert all(tuple(text[index.order[row]: index.order[row] + 6]) == runs[i] for i, row in zip(which, rows))
