"""Personal data in texts: fixed formats, and boosted trees over candidate spans.

E-mail addresses, IP addresses, card and phone numbers in their usual formats are
always reported.  Beyond them, generators with high recall propose overlapping spans:
anything around an at sign, any run of digits and separators, any long mix of letters
and digits.  Boosted trees, one set for each kind, judge a candidate by its format and
by what stands around it.  Of overlapping candidates the likeliest stays, if it reaches
its kind's threshold, which is set on examples held back so that almost all of what is
reported is right.

The examples come from a bounded sample of documents.  Their labels follow strict
rules (the formats above, and credentials that are named as such or carry a known
prefix), which the trees do not see; candidates that are no such span, among them all
that only overlap one, are counter-examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.boosting import BoostedTrees
from feedpulse.llm.samples import at_most
from feedpulse.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")

#: Documents sampled for examples.
TRAINING_ROWS = 20_000
#: Share of reported candidates that must be right on the examples held back.
PRECISION = 0.99

_MAYBE = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")  # a run of digits is tried once, not from each digit
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")
_SECRET = re.compile(r"""AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?:password|passwd|secret|token|api_?key)\s*[=:]\s*["']?([A-Za-z0-9+/_-]{12,})""", re.I)

_NUMBERS = [re.compile(r"[+(]?[0-9][0-9 ()./-]{5,}[0-9]"), re.compile(r"[0-9]{6,}"),
            re.compile(r"[A-Za-z0-9+/_=-]{12,}"), re.compile(r"[A-Za-z0-9]{12,}")]
_AROUND_AT = re.compile(r"@[^\s@]+")
_HINTS = re.compile(r"pass|token|secret|key|pwd|auth", re.I)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _local_part(text: str, at: int, least: int) -> int:
    """Where the name before the at sign at ``at`` begins."""
    start = at
    while start > least and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
        start -= 1
    return start


def usual_formats(text: str) -> list[Span]:
    """Spans in the usual formats, leftmost first and without overlap within a kind."""
    if not _MAYBE.search(text):
        return []
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = _local_part(text, at, end)
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            out.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for found in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in found[0].split("."))):
            out.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(found[0]))
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(found[0]))) <= 15:
            out.append(("phone", *found.span()))
    return out


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data; they overlap."""
    if not _MAYBE.search(text):
        return []
    out = {m.span() for pattern in _NUMBERS for m in pattern.finditer(text) if _DIGITS.search(m[0])}
    for found in _AROUND_AT.finditer(text):
        start = _local_part(text, found.start(), 0)
        out |= {(start, found.end()), (start, found.end() - len(found[0]) + len(found[0].rstrip(".,;:!?)")))}
    return sorted(out)


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate, in numbers."""
    span, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 1]
    digits, upper = sum(map(len, _DIGITS.findall(span))), sum(map(str.isupper, span))
    groups = _DIGITS.findall(span)
    return [len(span), digits, sum(map(str.isalpha, span)), upper, len(groups), max(map(len, groups), default=0),
            span.count("."), span.count("-") + span.count(" "), span.count("@"), span.count("="), span[:1] == "+", span[:1].isdigit(),
            len(set(span)), span[-1:].isalnum(), before[-1:].isalnum(), before[-1:] in tuple("\"'=:"), bool(_HINTS.search(before)),
            after.isalnum(), after in tuple("@=\"'"), before[-1:].isspace() or not before]


def _examples(text: str) -> Iterator[tuple[int, list[float]]]:
    """Each candidate's kind by the strict rules (-1: none), and its description."""
    right = {(a, b): KINDS.index(kind) for kind, a, b in usual_formats(text)}
    for found in _SECRET.finditer(text):
        right[found.span(1) if found[1] else found.span()] = KINDS.index("secret")
    for span in candidates(text):
        yield right.get(span, -1), describe(text, *span)


class SpanModel:
    """Boosted trees and a threshold for each kind that has enough examples."""

    def __init__(self, rows: np.ndarray, kinds: np.ndarray) -> None:
        self.kinds: list[tuple[str, BoostedTrees, float]] = []
        held = np.arange(len(rows)) % 4 == 3
        for number, kind in enumerate(KINDS):
            label = (kinds == number).astype(float)
            if min(label[held].sum(), (1 - label[held]).sum()) < 5:
                continue
            trees = BoostedTrees().fit(rows[~held], label[~held])
            p = trees.probability(rows[held])
            order = np.argsort(-p)
            right = np.cumsum(label[held][order]) / np.arange(1, len(order) + 1)
            enough = np.flatnonzero((right >= PRECISION) & (p[order] >= 0.5))
            if len(enough):
                self.kinds.append((kind, trees, float(max(0.5, p[order][enough[-1]]))))

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """The likeliest candidates that overlap neither each other nor ``taken``."""
        busy = bytearray(len(text))
        for _, a, b in taken:
            busy[a:b] = b"\1" * (b - a)
        found = [(a, b) for a, b in candidates(text) if busy.find(1, a, b) < 0]
        if not found or not self.kinds:
            return []
        rows = np.array([describe(text, *s) for s in found], float)
        rated = sorted((-p, a, b, kind) for kind, trees, least in self.kinds
                       for p, (a, b) in zip(trees.probability(rows).tolist(), found) if p >= least)
        out: list[Span] = []
        for _, a, b, kind in rated:
            if busy.find(1, a, b) < 0:
                busy[a:b] = b"\1" * (b - a)
                out.append((kind, a, b))
        return out


def fit(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit to the candidates in about :data:`TRAINING_ROWS` documents."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := [x for text in batch.column(0) for x in _examples(text.as_py())]:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found]), pa.array([[float(v) for v in d] for _, d in found])],
                                                 ["kind", "description"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    rows = at_most(texts, TRAINING_ROWS).mapInArrow(run, "kind long, description array<double>").collect()
    rows.sort(key=lambda r: (hash(tuple(r.description)), r.kind))
    return SpanModel(np.array([r.description for r in rows]), np.array([r.kind for r in rows]))


def find(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its spans.

    ``usual`` and ``more`` hold ``kind, start, end`` in code points, the end
    exclusive, ordered by kind as in :data:`KINDS`, then by start: those in the usual
    formats, and those that the trees add.  Null counts as the empty text.  Repeated rows
    each return a row, and other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    listed = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual, more = [], []
            for text in batch.column(1).to_pylist():
                own = usual_formats(text)
                usual.append(listed(own))
                more.append(listed(model.spans(text, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(usual, pa.list_(span)), pa.array(more, pa.list_(span))], ["id", "usual", "more"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, usual {spans}, more {spans}").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find(docs, fit(docs))
    count = lambda kind: F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    both = F.transform(F.array_sort(F.transform(F.concat("usual", "more"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s.alias("span")))),
                       lambda s: s["span"])
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(text("usual"), 256).alias("base_sha256"), text(both).alias("spans"))
