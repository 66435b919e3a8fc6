"""Quality rules, classifier, secrets, page extraction and fingerprints on small texts made up for the tests."""

import random
import re
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from wellcast.llm.credentials import find_secrets, learn_formats, redact_secrets
from wellcast.llm.grammar import Automaton
from wellcast.llm.main_text import extract_main_text, main_text
from wellcast.llm.order_minhash import add_fingerprints, fingerprints, likeness
from wellcast.llm.quality_classifier import Model, add_scores, compressed_sizes, dictionary, fit
from wellcast.llm import rules
from wellcast.llm.rules import host_rates, judge
from wellcast.llm.words import slices

ODD = [None, "", " \n", "one", "a b c d e", "a b c d e\na b c d e", "\n\n x\n x\n x ", "é é é é é é é é", "# $ | <x> 5%\n" * 40, "word " * 20000]


def test_measures_equal_a_plain_count(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)

    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)], "doc_id long, text string, source string, kept int")
    for row in judge(docs).collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == plain(ODD[row["doc_id"]])
    assert judge(docs.limit(0)).count() == 0


def test_host_rates_shrink_small_hosts_more(spark):
    rows = [("good", i < 20) for i in range(1000)] + [("bad", i < 950) for i in range(1000)] + [("tiny", True)]
    rates = {r["source"]: r["host_rate"] for r in host_rates(spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert rates["good"] < 0.05 and rates["bad"] > 0.9
    assert 0.48 < rates["tiny"] < 0.9


def test_documents_of_a_rejected_host_go_with_it(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [(i, prose, "good") for i in range(300)] + [(1000 + i, "short" if i else prose, "bad") for i in range(300)]
    kept = {r["doc_id"] for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(300))


def test_classifier_tells_held_out_texts_apart(spark):
    pick = random.Random(1)
    syllables = ["ta", "ri", "mon", "del", "os", "ke", "vin", "sar"]

    def text(good):
        words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(30, 120))]
        return " ".join(words) + "." if good else " ".join(w + pick.choice(["***", "$$$", "###"]) for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["score"] for r in add_scores(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (q == 1) for i, _, q in rows[600:]) >= 290
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in add_scores(odd, model).collect())
    assert fit(docs, docs.where("quality = 1")) is None


def test_classifier_reads_long_texts_to_their_end():
    pick = random.Random(9)
    text = lambda n: pick.randbytes(n // 2).hex()
    good, bad = text(20_000), text(20_000)
    model = Model(good.encode(), bad.encode(), ())
    difference = compressed_sizes(pa.array([text(4_000_000) + bad]), model)[0, 0] * 4_020_000
    assert difference < -5000
    ends = [text(5000) + "the end" * 60 for _ in range(200)]
    assert b"the end" in dictionary(ends)


# The credentials below are random strings made up for the test.
def made_up_key(pick):
    return "AKIA" + "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))


def test_automaton_knows_its_format():
    pick = random.Random(2)
    keys = [made_up_key(pick) for _ in range(300)]
    learned = Automaton(keys[:200])
    assert min(map(learned.score, keys[200:])) > 0.5
    assert max(map(learned.score, ["ISO9001CERTIFIED2020", "section-2023-report-final", "4041894974608795"])) < 0


def test_secrets_are_found_and_replaced(spark):
    pick = random.Random(4)
    value = lambda n: "".join(pick.choices("0123456789abcdef", k=n))
    rows = [(i, f"été Password = '{value(18)}' then {made_up_key(pick)} end") for i in range(200)]
    bare = value(18)
    rows += [(1000, f"left alone: {bare} and 4041894974608795"), (1001, None), (1002, ""), (1003, f"TOKEN:{value(5)} {value(30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "text")
    formats = learn_formats(docs)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(docs, formats).collect()}
    assert found[0] == [("assign", 4, 34), ("access", 41, 61)]
    assert found[1000] == [("format", 12, 30)]
    assert found[1001] == found[1002] == []
    assert found[1003] == [("hex", 12, 42)]
    texts = {r["doc_id"]: r["text"] for r in redact_secrets(docs, formats).collect()}
    assert texts[0] == "été [secret]' then [secret] end" and texts[1001] is None
    assert learn_formats(docs.limit(0)) == []


def test_secrets_are_found_after_marks(spark):
    """All credentials are random strings made up for the test."""
    pick = random.Random(8)
    value = lambda n=18: "".join(pick.choices("0123456789abcdef", k=n))
    rows = [(i, f"password={value()}") for i in range(200)]
    hidden = [("AUTH=", value(), ""), ("see https://a.example/get?sig=", value(), "&x=1"), ("/files/", value(), "/list.txt"), ("It is ", value(), ".")]
    rows += [(1000 + i, "".join(parts)) for i, parts in enumerate(hidden)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in redact_secrets(docs, learn_formats(docs)).collect()}
    assert [texts[1000 + i] for i in range(4)] == [f"{before}[secret]{after}" for before, _, after in hidden]
    few = docs.where("doc_id < 10 or doc_id = 1000")
    assert {r["doc_id"]: r["text"] for r in redact_secrets(few, learn_formats(few)).collect()}[1000] == "AUTH=[secret]"


PAGE = """<html><head><title>T</title></head><body><div class="menu"><a href=x>Home</a></div><div id=wrap><article><h1>A &amp; B</h1>
<p>First   para, with &lt;b&gt; and <a href=q>a link</a>, and more text.<p>Second<br>line</article><div class="sidebar">Side, bar, text</div></div>
<section id="comments"><p>Nice, article, I, like, it</p></section><footer>foot</footer><script>var a="<p>no</p>";</script></body></html>"""


@pytest.mark.parametrize(("html", "text"), [
    (PAGE, "A & B First para, with <b> and a link, and more text. Second line"),
    (None, ""), ("", ""), ("plain, text", "plain, text"), ("<p>a<p>b", "a b"), ("a < b", "a < b"), ("<nav>x</nav>", ""), ("<!-- open", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("holder", ["article", "div"])
def test_long_articles_keep_heading_and_lead(holder):
    body = ["A sentence, of some length, that goes on for a while, as they do." for _ in range(60)]
    html = f"<body><{holder}><h1>Title</h1><p>Short lead</p><div>{''.join(f'<p>{x}</p>' for x in body)}</div></{holder}><footer>f</footer></body>"
    assert main_text(html) == " ".join(["Title", "Short lead", *body])


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "header-fixed", "comments-open", "widget"])
def test_an_article_is_kept_whatever_its_wrapper_is_called(name):
    body = [f"Sentence {i}, of some length, that goes on for a while." for i in range(20)]
    html = f"""<body><div class="nav-main">Home, sweet home</div><div class="{name}">{"".join(f"<p>{x}</p>" for x in body)}</div>
        <div class="site-comments"><p>{"I say, no, no, no. " * 200}</p></div></body>"""
    assert main_text(html) == " ".join(body)


def test_a_stray_quote_does_not_leave_markup():
    assert main_text("""<p title="5" tall">One</p><p a='>' b = ">">two</p><p it's>three</p>""") == "One two three"


@pytest.mark.parametrize("html", [
    "<div>" * 100_000 + "deep" + "</div>" * 100_000, "<b>" * 100_000 + "deep", "<p><b>" * 50_000 + "deep", "<b><td>" + "<i></b>" * 100_000 + "deep",
    "<div><p>a, b</p>" * 30_000 + "deep", "<header>" * 100_000 + "<article>deep", "<a href='" * 20_000 + "'>deep"])
def test_time_grows_in_proportion_to_length(html):
    began = time.process_time()
    assert main_text(html).endswith("deep")
    assert time.process_time() - began < 10


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, PAGE, "t"), (1, "u", None, "t")], "page_id long, url string, html string, text string")
    assert sorted(len(r["text"]) for r in extract_main_text(pages).collect()) == [0, 65]


def test_fingerprints_follow_edits_and_order(spark):
    pick = random.Random(6)
    words = [f"{pick.randint(0, 10**6):x}" for _ in range(600)]
    text, edited = " ".join(words), " ".join(words[:550] + words[:50])
    moved = " ".join(w for i in range(0, 600, 4) for w in reversed(words[i: i + 4]))
    rows = [(0, text, text), (1, text, edited), (2, text, moved), (3, None, ""), (4, "a", "b"), (5, "a", "a"), (6, "x" * 50000, text)]
    docs = add_fingerprints(spark.createDataFrame(rows, "doc_id long, one string, two string"), {"one": "f", "two": "g"})
    near = {r["doc_id"]: r["near"] for r in docs.select("doc_id", likeness(docs["f"], docs["g"]).alias("near")).collect()}
    assert near[0] == near[3] == near[5] == 1
    assert near[1] > 0.5 > near[2] and near[4] < 0.1 and near[6] < 0.1


def test_fingerprints_tell_repeats_apart():
    pick = random.Random(7)
    one, other = (" ".join(f"{pick.randint(0, 10**6):x}" for _ in range(60)) for _ in range(2))
    twice, often, in_turn, in_two_parts = fingerprints([one * 2, one * 200, (one + other) * 20, one * 20 + other * 20])
    assert (twice == often).mean() < 0.2
    assert (in_turn == in_two_parts).mean() < 0.9


def test_rules_measure_long_batches_in_little_memory():
    texts = pa.RecordBatch.from_arrays([pa.array([f"word{i} and more of it " * 500 for i in range(800)])], ["text"])
    tracemalloc.start()
    words = sum(int(rules.measure_texts(part.column("text"))["n_words"].sum()) for part in slices([texts], max_bytes=rules.SLICE_BYTES))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 800 * 500 * 5 and peak < 64 << 20
