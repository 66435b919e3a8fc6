"""Filter outcomes against applying every order to every document in plain Python."""

import re
from itertools import permutations

from wellcast.llm.filter_orders import audit_orders, mark_documents

DOCS = "doc_id long, source string, text string, part string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def plain_marks(docs, labels):
    found = []
    for doc_id, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
                 "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, _, t in docs)}
        own = [row for row in labels if row[0] == doc_id and doc_id is not None]
        found.append((source or "", {f for f in fails if fails[f]}, any(q == 1 for _, q, _ in own), any(t == 1 for _, _, t in own)))
    return found


def plain_audit(marks):
    table = {}
    for part in {m[0] for m in marks}:
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in marks if m[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                table[part, order, step] = [
                    len(left), len(removed), sum(f in m[1] for m in gone), sum(m[0] == part and m[1] == {f} for m in marks),
                    sum(m[2] for m in removed), sum(m[3] for m in removed)]
                gone += removed
                total[f] += len(removed)
        for (p, order, step), row in table.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in table.items()}


def test_counts_equal_those_of_every_order_applied(spark):
    long = " ".join(f"word{i}" for i in range(220))
    docs = [(1, "a", long), (2, "a", long), (3, "b", long), (3, "b", long), (4, None, "one | two"), (5, "", None), (6, "a", ""),
            (7, "b", "x " * 300), (8, "b", "LOUD " * 300), (9, "a", long + " #"), (None, "a", long), (None, None, None),
            (10, "a", long.replace("word", "Éa")), (11, "a", long.upper()), (12, "a", "y " * 100_000)]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (7, None, 1), (9, 1, None), (None, 1, 1), (8, 1, 0), (8, 0, 0)]
    rows = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    found = audit_orders(mark_documents(rows, spark.createDataFrame(labels, LABELS))).collect()
    assert len(found) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(plain_marks(docs, labels))


def test_large_counts_do_not_reach_the_next_field(spark):
    marked = spark.range(300_000).selectExpr("'p' part", "31 failed", "true good", "true toxic")
    first = audit_orders(marked).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [tuple(r)[3:] for r in first] == [(0, 300_000, 0, 0, 300_000, 300_000, 24 * 300_000)] + [(0, 0, 300_000, 0, 0, 0, 24 * 300_000)] * 4


def test_no_documents(spark):
    empty = mark_documents(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_orders(empty).count() == 0
