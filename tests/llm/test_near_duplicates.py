"""Near-duplicate groups against a comparison of all pairs."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates
from wellcast.llm import components
from wellcast.llm.near_duplicates import near_duplicates, sets_of, sign_texts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def plain_groups(rows):
    group = {i: i for i, _ in rows}
    sets = {i: shingles(t) for i, t in rows}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(5)
    word = lambda: f"w{pick.randint(0, 3000)}"
    rows = []
    for _ in range(40):
        base = [word() for _ in range(pick.randint(20, 300))]
        for _ in range(pick.randint(1, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    family = [word() for _ in range(200)]
    for _ in range(150):
        copy = list(family)
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(len(copy))] = word()
        rows.append(" ".join(copy).upper())
    rows += [None, "", " \n ", "one two", "ONE  two", "one two three", "word " * 3000, "word " * 4000]
    rows = list(enumerate(rows))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows)
    assert len(found) == len(rows)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 0), (4, 4), (4, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_among_many_documents_of_one_template(spark):
    """Texts made up for the test: at most 82% of the shingles of any two are shared, 86% of those of a pair."""
    template, rows = [f"t{i}" for i in range(184)], []
    for i in range(2000):
        one = template + [f"u{i}-{k}" for k in range(20)]
        other = list(one)
        for k in (40, 90, 140):
            other[k] = f"e{i}-{k}"
        rows += [(2 * i, " ".join(one)), (2 * i + 1, " ".join(other))]
    assert 100 * len(shingles(rows[0][1]) & shingles(rows[1][1])) >= 85 * len(shingles(rows[0][1]) | shingles(rows[1][1]))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i // 2 * 2 for i, _ in rows}


def test_unlike_documents_of_one_template_stay_apart(spark):
    """Texts made up for the test; comparing all their pairs would take far longer than the rest of the job."""
    template = " ".join(f"t{i}" for i in range(180))
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', array_join(transform(sequence(1, 20), k -> concat('u', id, '-', k)), ' ')) AS text")
    assert near_duplicates(docs).where("doc_id <> component_id").count() == 0


def test_pipeline_drops_copies_from_80_percent(spark):
    one = [f"w{i}" for i in range(204)]
    other = [f"x{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(one)]
    far = [f"y{i}" if i in (20, 50, 80, 110, 140, 170) else w for i, w in enumerate(one)]
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other)), (3, " ".join(far))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    plain = components.followed
    monkeypatch.setattr(components, "followed", lambda moves: rounds.append(1) or plain(moves))
    places = list(range(1001))
    for shuffled in (False, True):
        if shuffled:
            random.Random(2).shuffle(places)
        links = spark.createDataFrame(list(zip(places, places[1:])), "a long, b long")
        found = components.connected_components(links).collect()
        assert {r["node"]: r["component_id"] for r in found} == dict.fromkeys(range(1001), 0)
        assert len(rounds) <= 12
        rounds.clear()


@pytest.mark.parametrize("work", [sign_texts, sets_of])
def test_long_batches_take_little_memory(work):
    texts = [" ".join(f"word{i}x{j}" for j in range(1000)) for i in range(800)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(800)), "crowded": [False] * 800, "text": texts})
    tracemalloc.start()
    rows = sum(part.num_rows for part in work(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 800 and peak < 64 << 20
