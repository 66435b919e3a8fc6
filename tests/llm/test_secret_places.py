"""Places of secrets against a plain search.  All credentials are random strings made up for the test."""

import hashlib
import random
import string
import time

from wellcast.llm.credentials import Format, all_spans, documents_with_secrets, find_secrets, learn_formats
from wellcast.llm.grammar import Automaton

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


def run_end(text, at, characters):
    while at < len(text) and text[at] in characters:
        at += 1
    return at


def assignment_end(text, at):
    """Where an assignment that begins at ``at`` ends, and the length of its value; none if there is none."""
    lowered = "".join(c.lower() if c in string.ascii_uppercase else c for c in text[at: at + 8])
    name = next((n for n in NAMES if lowered.startswith(n)), None)
    if name is None:
        return None
    at += len(name)
    at += text[at: at + 1] in ("'", '"')
    at = run_end(text, at, " ")
    if text[at: at + 1] not in (":", "="):
        return None
    at = run_end(text, at + 1, " ")
    at += text[at: at + 1] in ("'", '"')
    end = run_end(text, at, VALUE)
    return (end, end - at) if end > at else None


def plain_places(text):
    found, at = [], 0
    while at < len(text):
        match = assignment_end(text, at)
        if match and match[1] >= 6:
            found.append((at, 0, match[0]))
        at = match[0] if match else at + 1
    for kind, start, characters, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = run_end(text, at + len(start), characters) if text.startswith(start, at) else at
            if end - at >= least:
                found.append((at, kind, end))
            at = end if end > at + len(start) else at + 1
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def test_places_equal_those_of_a_plain_search(spark, tmp_path):
    pick = random.Random(3)
    parts = [*NAMES, "PassWord", "API_KEY", "toKen", "ſecret", "é", "\U0001f600", " ", "  ", "\n", "'", '"', ":", "=", "==", "AKIA", "AKI", "x", ".", "/"]
    more = [lambda: "".join(pick.choices("0123456789abcdef", k=pick.randint(1, 40))), lambda: "".join(pick.choices("ABCXYZ234", k=pick.randint(1, 25)))]
    rows = [(i, "".join(pick.choice(more)() if pick.random() < 0.3 else pick.choice(parts) for _ in range(pick.randint(0, 60)))) for i in range(3000)]
    rows += [(3000, None), (3001, rows[5][1]), (3002, " ".join(t for _, t in rows))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_with_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        places = plain_places(texts[row["doc_id"]] or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in places]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(kind == k for kind, _, _ in places) for k in ("assign", "access", "hex")]
        assert [s for s in row["spans"].split(",") if s and not s.startswith("format")] == listed


def test_long_credentials_are_learned_and_found(spark):
    pick = random.Random(6)
    value = lambda: "".join(pick.choices(string.ascii_lowercase + "234567", k=500))
    rows = [(i, f"token: {value()}") for i in range(60)] + [(100, f"left alone: {value()} here"), (101, f"/files/{value()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(docs, learn_formats(docs)).collect()}
    assert found[100] == [("format", 12, 512)]
    assert found[101][-1][::2] == ("format", 507)


def test_many_secrets_of_one_text_take_time_in_proportion():
    pick = random.Random(7)
    value = lambda: "a1" + "".join(pick.choices("0123456789abcdef", k=16))
    formats = [Format(Automaton([value() for _ in range(200)]), 0.3, 18, 18, True)]
    text = "".join(f"secret={value()} {value()}\n" for _ in range(100_000))
    began = time.monotonic()
    assert len(all_spans(text, formats)) == 200_000
    assert time.monotonic() - began < 30
