"""The backoff model against a plain version that keeps all counts in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest

from wellcast.llm.katz import FIXED, SMALL, score_texts


def discounts(counts):
    found = Counter(counts)
    n = [found[r] for r in range(1, SMALL + 2)]
    out = {}
    beyond = (SMALL + 1) * n[SMALL] / n[0] if n[0] else 1
    for r in range(1, SMALL + 1):
        raw = ((r + 1) * n[r] / n[r - 1] / r - beyond) / (1 - beyond) if all(n) and beyond < 1 else 0
        out[r] = raw if 0 < raw < 1 else 1 - 0.5 / r
    return lambda r: out[r] * r if r <= SMALL else r - FIXED


def plain_scores(rows):
    texts = [(i, (t or "").lower().split() + ["</s>"], train) for i, t, train in rows]
    words, pairs = Counter(), Counter()
    for _, tokens, train in texts:
        if train:
            words.update(tokens)
            pairs.update(zip(["</s>", *tokens], tokens, strict=False))
    total = sum(words.values())
    d1, d2 = discounts(words.values()), discounts(pairs.values())
    unknown = 1 - sum(map(d1, words.values())) / total
    after = defaultdict(list)
    for (h, w), r in pairs.items():
        after[h].append((w, r))

    def single(w):
        return d1(words[w]) / total if w in words else unknown

    def weight(h):
        left = 1 - sum(d2(r) for _, r in after[h]) / words[h]
        return left / (1 - sum(single(w) for w, _ in after[h]))

    def both(h, w):
        if (h, w) in pairs:
            return d2(pairs[h, w]) / words[h]
        return (weight(h) if h in words else 1) * single(w)

    for h in list(words)[:5]:
        assert sum(both(h, w) for w in words) + both(h, "never seen") == pytest.approx(1)
    return {i: (len(tokens), sum(w in words for w in tokens),
                sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens),
                sum(math.log10(both(h, w)) for h, w in zip(["</s>", *tokens], tokens, strict=False)))
            for i, tokens, _ in texts}


def test_scores_equal_those_of_a_plain_model(spark):
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(20000)]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 90))), i % 7 != 2) for i in range(300)]
    rows += [(1000, None, True), (1001, "", False), (1002, " \n\t", True), (1003, "A a A " * 2000, True), (1004, "Unheard of", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {r["doc_id"]: r for r in score_texts(docs)[0].collect()}
    expected = plain_scores(rows)
    assert len(found) == len(rows)
    for i, (tokens, known, base, score) in expected.items():
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (tokens, known)
        assert found[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert found[i]["score"] == pytest.approx(score, rel=1e-6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, train boolean")
    assert score_texts(docs)[0].count() == 0
