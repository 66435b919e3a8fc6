"""Secrets in text: known patterns, and formats learned from what they find.

Patterns find assignments to telling names, access keys and long hexadecimal
numbers.  The values found are labelled credentials.  From a sample of each kind
a probabilistic automaton learns the format.  Every other run of characters that
credentials consist of, and its parts between marks as in ``AUTH=value`` or
``/path/value``, are then scored against all of them, so a credential is found
without the name or prefix that a pattern asks for.

A null text counts as an empty one and has no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wellcast.llm.grammar import Automaton
from wellcast.llm.tables import read_table
from wellcast.llm.words import slices, text_bytes
from wellcast.storage import write_table

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The characters of all credentials that the patterns find.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]+")
#: Parts of a run between marks that may stand before or after a credential.
PART = re.compile(r"[^=/.]+")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
#: Kinds in the order in which spans that begin together are listed; the last holds learned formats.
KINDS = ("assign", "access", "hex", "format")

IN_RUN = np.array([bool(re.match(r"[A-Za-z0-9+/_.=-]", chr(b))) for b in range(256)]) & (np.arange(256) < 128)
IS_ASSIGNMENT = np.isin(np.arange(256), list(b":="))

#: Different credentials of each kind that formats are learned from, and the characters that they have in all.
SAMPLE, SAMPLE_CHARACTERS = 400, 200_000
#: Fewer examples than this can't set a bar, so the lowest one holds, for values with both letters and digits.
FEW = 20
#: Share of labelled credentials that may score below the bar, and the lowest bar.
MISSED, LOWEST_BAR = 0.01, 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


class Format(NamedTuple):
    """What credentials of a kind look like; ``mixed`` if all have both letters and digits."""

    automaton: Automaton
    bar: float
    shortest: int
    longest: int
    mixed: bool

    def fit(self, value: str, mixed: bool) -> float:
        """How much likelier than random characters ``value`` is in all; 0 if it doesn't fit."""
        if len(value) < self.shortest or self.mixed and not mixed:
            return 0.0
        score = self.automaton.score(value)
        return score * len(value) if score >= self.bar else 0.0


def known_spans(text: str) -> list[Span]:
    """Matches of the patterns, by start, then kind."""
    found = [Span("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class Taken:
    """Places in a text that don't overlap, by start."""

    def __init__(self, spans: list[Span] = ()):
        self.places: list[tuple[int, int]] = []
        for span in spans:
            if self.places and span.start < self.places[-1][1]:
                self.places[-1] = (self.places[-1][0], max(self.places[-1][1], span.end))
            else:
                self.places.append((span.start, span.end))

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.places, (end,)) - 1
        return before >= 0 and self.places[before][1] > start

    def add(self, start: int, end: int) -> None:
        insort(self.places, (start, end))


def all_spans(text: str, formats: list[Format]) -> list[Span]:
    """Matches of the patterns, and other runs or parts of runs that fit a learned format."""
    known = known_spans(text)
    if not formats:
        return known
    shortest, longest = min(f.shortest for f in formats), max(f.longest for f in formats)
    all_mixed = all(f.mixed for f in formats)
    matched = Taken(known)
    more: list[Span] = []
    for run in RUN.finditer(text):
        if run.end() - run.start() < shortest or all_mixed and not MIXED.match(run[0]):
            continue
        fits = []
        for start, end in candidates(run, shortest, longest):
            if matched.meets(start, end):
                continue
            value = text[start:end]
            mixed = MIXED.match(value) is not None
            if mixed or not all_mixed:
                fit = max(f.fit(value, mixed) for f in formats)
                if fit > 0:
                    fits.append((-fit, start, end))
        taken = Taken()
        for _, start, end in sorted(fits):
            if not taken.meets(start, end):
                taken.add(start, end)
        more += [Span("format", start, end, text[start:end]) for start, end in taken.places]
    return sorted(known + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(run: re.Match[str], shortest: int, longest: int) -> set[tuple[int, int]]:
    """Places of a run, of its parts between marks, and of what follows a mark if it is as short as known credentials."""
    found = {run.span()}
    for part in PART.finditer(run[0]):
        start, end = run.start() + part.start(), run.start() + part.end()
        if end - start >= shortest:
            found.add((start, end))
        if shortest <= run.end() - start <= longest:
            found.add((start, run.end()))
    return found


def worth_reading(texts: pa.Array, shortest: int) -> np.ndarray:
    """Which texts have an assignment sign or a run of ``shortest`` characters; no other one can hold a secret."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(len(texts), bool)
    breaks = np.append(~IN_RUN[data], True)
    breaks[offsets] = True
    ends = np.flatnonzero(breaks)
    long = ends[:-1][np.diff(ends) >= shortest]
    places = np.concatenate([long, np.flatnonzero(IS_ASSIGNMENT[data])])
    places = places[places < len(data)]
    worth = np.zeros(len(texts), bool)
    worth[np.searchsorted(offsets, places, side="right") - 1] = True
    return worth


def scan(batch: pa.RecordBatch, formats: list[Format]) -> list[list[Span]]:
    """The spans of each text of a batch."""
    texts = batch.column("text")
    worth = worth_reading(texts, min([16, *(f.shortest for f in formats)]))
    return [all_spans(texts[i].as_py(), formats) if w else [] for i, w in enumerate(worth.tolist())]


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> list[Format]:
    """Learn the format of each kind of credential that the patterns find in ``docs``.

    At most ``sample`` different values of each kind are used for the automaton and
    as many for its bar, chosen by hash; fewer if they have more than
    ``SAMPLE_CHARACTERS`` characters, of which one value may take a twentieth.
    Longer ones are found by their pattern, but teach nothing.  A format's bar is what nearly all of a second sample reaches, if there are enough values.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s for spans in scan(batch, []) for s in spans if len(s.value) <= SAMPLE_CHARACTERS // FEW]
            yield pa.RecordBatch.from_arrays([pa.array([s.kind for s in found], pa.string()),
                                              pa.array([s.value for s in found], pa.string())], ["kind", "value"])

    values = write_table(docs.select("text").mapInArrow(run, "kind string, value string").distinct(), "credentials")
    order = F.xxhash64("value")
    formats = []
    for kind in KINDS[:-1]:
        some = values.where(F.col("kind") == kind).orderBy(order, "value").limit(2 * sample)
        so_far = F.sum(F.length("value")).over(Window.orderBy(order, "value"))
        chosen = [r["value"] for r in some.select("value", so_far.alias("so_far")).where(f"so_far <= {SAMPLE_CHARACTERS}").orderBy("so_far").collect()]
        if not chosen:
            continue
        automaton = Automaton(chosen[::2])
        scores = sorted(automaton.score(value) for value in chosen[1::2])
        few = len(chosen) < FEW
        bar = LOWEST_BAR if few else max(scores[int(MISSED * len(scores))], LOWEST_BAR)
        formats.append(Format(automaton, bar, min(map(len, chosen)), max(map(len, chosen)), few or all(MIXED.match(value) for value in chosen)))
    return formats


def find_secrets(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id, text``): kind, start and end in characters, and the value."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[s._asdict() for s in found] for found in scan(batch, shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int, value: string>>")


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """Put ``mark`` in the place of each span, or of several that overlap."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at: span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all columns and rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.as_py() if not spans else redact(t.as_py(), spans)
                     for t, spans in zip(batch.column("text"), scan(batch, shared.value), strict=True)]
            i = batch.schema.get_field_index("text")
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(run, docs.schema)


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and digests of their places."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:-1]),
        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
