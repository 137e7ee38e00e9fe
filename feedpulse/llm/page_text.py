"""Main text of web pages, by differencing pages with neighbouring addresses.

Pages are sorted by host and URL path.  Each is paired with the nearest page on its
host that differs from it, before or after it, whichever path shares the longest
beginning; copies of a page say nothing about its frame.  Their text lines are aligned by a
longest common subsequence, and lines that both have are deleted: what a site
repeats from page to page is its frame, not its content.  Markup settles what
differencing can't: where an ``article`` or ``main`` element names the content, its lines are the
text, although a neighbour may have some of them too, since articles quote and repeat each
other; and lines in menus, forms, adverts, notices, comments and the like go although they are
unique.  If markup leaves nothing, its class names were misleading, and differencing decides alone.

Hosts are split over tasks by path, so no host is too large.  A first pass finds the
pages that a task's first and last pages need from beyond its range; they are sent there
too, so a page's text does not depend on where ranges begin.
"""

from __future__ import annotations

import os.path
import re
from bisect import bisect_right
from collections.abc import Iterator
from html import unescape
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.samples import at_most
from feedpulse.session import ship_package

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|iframe|svg|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"""
    # a tag that is never closed ends at the next one, so that no text is read over and over
    r"""|<(/?)([a-z][a-z0-9-]*)((?>(?:[^<>"']|"[^"]*"|'[^']*')*)(?=>)|[^<>]*)>|<[!?][^<>]*>""", re.I | re.S)
_BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FRAME = frozenset("aside footer form head nav".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Classes, ids and roles of blocks in the frame; a name may go on after a hyphen or underscore, as in ``ad-box``.
_FRAME_NAMES = re.compile(
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo|related|share|sidebar|social|sponsor(?:ed)?|widget)(?:[-_].*)?", re.I | re.S)
_COMMENTS = re.compile("comments?(?:[-_].*)?", re.I | re.S)

#: Where a line is: in an element of the frame, in a block named like one, in neither, or in an article.
FRAME, NAMED, PLAIN, ARTICLE = range(4)

#: Pairs of lines that are aligned at once.
_PAIRS = 1 << 28


def _is_named(names: re.Pattern, attributes: str) -> bool:
    return any(names.fullmatch(name) for found in _NAMES.findall(attributes) for name in "".join(found).split())


def text_lines(html: str) -> list[tuple[str, int]]:
    """A page's blocks of text in order, each in one line, and whether markup puts it in the frame or an article."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    kind, at = PLAIN, 0
    outer: list[tuple[str, int]] = []  # open elements, with the kind around each

    def flush() -> None:
        if line := " ".join(unescape("".join(parts)).split()):
            lines.append((line, kind))
        parts.clear()

    for found in _TAG.finditer(html):
        parts.append(html[at:found.start()])
        at = found.end()
        _, closes, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _VOID:
            if name in _BLOCKS:
                flush()
            elif name == "br":
                parts.append(" ")
            continue
        if name in _BLOCKS:
            flush()
        if closes:
            for depth in range(len(outer) - 1, -1, -1):
                if outer[depth][0] == name:
                    flush()
                    kind = outer[depth][1]
                    del outer[depth:]
                    break
            continue
        if name in _BLOCKS and outer and outer[-1][0] == "p":  # a block ends an open paragraph
            kind = outer.pop()[1]
        if name in _BLOCKS:
            outer.append((name, kind))
            if name in ("article", "main"):  # these hold content whatever the blocks around them are called, but for readers' comments
                if _is_named(_COMMENTS, attributes):
                    kind = FRAME
                elif kind != FRAME:
                    kind = ARTICLE
            elif name in _FRAME or name == "header" and kind != ARTICLE:
                kind = FRAME
            elif name not in ("html", "body") and kind != FRAME and _is_named(_FRAME_NAMES, attributes):
                kind = FRAME if kind == ARTICLE or _is_named(_COMMENTS, attributes) else NAMED
    parts.append(html[at:])
    flush()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    both = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in both]
    a, b = [a[i] for i in places], [line for line in b if line in both]
    return {places[i] for i in _aligned(a, b)}


def _rows(a: list[str], b: list[str]) -> Iterator[int]:
    """For every beginning of ``a``, bits whose zeros among the first j count the lines that it shares with ``b[:j]``."""
    where: dict[str, int] = {}
    for place, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << place
    row = full = (1 << len(b)) - 1
    yield row
    for line in a:
        match = row & where.get(line, 0)
        row = (row + match | row - match) & full
        yield row


def _counts(a: list[str], b: list[str]) -> np.ndarray:
    """How many lines ``a`` shares with each beginning of ``b``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def _aligned(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence; long pages are halved where the best alignment passes, to bound memory."""
    if len(a) > 1 and len(a) * len(b) > _PAIRS:
        half = len(a) // 2
        cut = int(np.argmax(_counts(a[:half], b) + _counts(a[half:][::-1], b[::-1])[::-1]))
        return _aligned(a[:half], b[:cut]) | {half + i for i in _aligned(a[half:], b[cut:])}
    rows = list(_rows(a, b))
    longest = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    out, i, j = set(), len(a), len(b)
    while i and j:
        if longest(i, j) == longest(i - 1, j):
            i -= 1
        elif longest(i, j) == longest(i, j - 1):
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.add(i)
    return out


def main_text(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The page's content: its article, or what no neighbour shares and markup allows, one block a line."""
    if any(kind == ARTICLE for _, kind in lines):
        return "\n".join(line for line, kind in lines if kind == ARTICLE)
    texts = [line for line, _ in lines]
    shared: set[int] = set()
    for other in neighbours:
        shared = shared_lines(texts, [line for line, _ in other])
        if len(shared) < len(texts):  # a copy of the page says nothing about its frame
            break
        shared = set()
    own = [(line, kind) for place, (line, kind) in enumerate(lines) if place not in shared]
    return "\n".join(line for line, kind in own if kind == PLAIN) or "\n".join(line for line, kind in own if kind == NAMED)


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held.clear()
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def pages_beyond(edges: list[Row]) -> dict[tuple, list[int]]:
    """The ranges that need a page from beyond their ends, by the page's place and digest.

    ``edges`` has, in order, the first and last pages of each range and the nearest to
    either that differs from it.
    """
    out: dict[tuple, list[int]] = {}
    for ordered in (edges, edges[::-1]):
        last = other = None  # the page just passed, and the nearest to it that differs
        for row in ordered:
            differs = last is not None and (row.host, row.digest) != (last.host, last.digest)
            near = last if differs else other
            if last is not None and row.range != last.range and near is not None and near.host == row.host:
                out.setdefault((near.host, near.path, near.tie, bytes(near.digest)), []).append(row.range)
            if differs:
                other = last
            last = row
    return out


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages`` with its main text.

    Null and empty pages have an empty text; pages without a URL count as one host.
    Repeated rows each return a row, and other columns are ignored, whatever their names.

    Returns ``<id_col>, <url_col>, text, n_chars``.
    """
    ship_package(pages.sparkSession)
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(url, r"^(?:[^/?#]*:)?//([^/?#]*)", 1)).alias("host"),
                        F.regexp_extract(url, r"^(?:(?:[^/?#]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
                        F.xxhash64(id_col, url_col).alias("tie"))  # splits a path with very many pages
    id_type = rows.schema["id"].dataType.simpleString()
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["host", "path", "tie"]
    sample = sorted(map(tuple, at_most(rows.select(*order), 100 * partitions).collect()))
    starts = [sample[len(sample) * i // partitions] for i in range(1, partitions)] if sample else []

    def parsed(beyond: dict[tuple, list[int]]) -> DataFrame:
        """Each page's lines and range; pages in ``beyond`` are repeated for the ranges that need them."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = dict(beyond)

            def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
                for id_, url, html, *place in _page_rows(batches):
                    lines = "\n".join(f"{kind}{line}" for line, kind in text_lines(html))
                    digest = xxhash.xxh3_128_digest(lines.encode("utf-8", "replace"))
                    yield id_, url, *place, digest, lines, bisect_right(starts, tuple(place)), True
                    for other in wanted.pop((*place, digest), ()):
                        yield id_, url, *place, digest, lines, other, False

            for batch in batches:
                types = [batch.schema.field(n).type for n in ("id", "url", *order)] + [pa.binary(), pa.string(), pa.int32(), pa.bool_()]
                yield from _batches(found(iter([batch])), pa.schema(list(zip(["id", "url", *order, "digest", "lines", "range", "own"], types))))

        return rows.mapInArrow(run, f"id {id_type}, url string, host string, path string, tie long, digest binary, lines string, range int, own boolean")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for _, own in groupby(_page_rows(batches), key=lambda r: r[0]):
                runs = 0
                before = last = None  # the last page of the run of copies before this one, and the page just passed
                for row in own:
                    if last is None or (row[1], row[4]) != (last[1], last[4]):
                        before, runs = last, runs + 1
                        if runs <= 2:
                            yield row
                    last = row
                yield from (r for r in (before, last) if r)

        yield from _batches(found(), pa.schema([("range", pa.int32()), ("host", pa.string()), ("path", pa.string()), ("tie", pa.int64()), ("digest", pa.binary())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = lambda path, side: -1 if side is None else len(os.path.commonprefix([path, side[0]]))
        listed = lambda lines: [(line[1:], int(line[0])) for line in lines.split("\n")] if lines else []

        def finish(run: list[tuple], lines: str, before: tuple | None, after: tuple | None) -> Iterator[tuple]:
            texts: dict[bool, str] = {}  # copies differ at most in which side is nearer
            for id_, url, path, own in run:
                if own:
                    turned = near(path, after) > near(path, before)
                    if turned not in texts:
                        sides = (after, before) if turned else (before, after)
                        texts[turned] = main_text(listed(lines), [listed(s[1]) for s in sides if s])
                    yield id_, url, texts[turned], len(texts[turned])

        def found(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, pages in groupby(rows, key=lambda r: (r[0], r[3])):  # a host's pages in a range
                before, run, lines = None, [], None
                for _, id_, url, _, path, own, text in pages:
                    if run and text != lines:
                        yield from finish(run, lines, before, (path, text))
                        before, run = (run[-1][2], lines), []
                    run.append((id_, url, path, own))
                    lines = text
                yield from finish(run, lines, before, None)

        for first in batches:
            schema = pa.schema([("id", first.schema.field("id").type), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
            yield from _batches(found(_page_rows(chain([first], batches))), schema)

    place = ["range", *order, "digest"]
    ends = (parsed({}).select(*place).repartitionById(partitions, "range").sortWithinPartitions(*place)
            .mapInArrow(edges, "range int, host string, path string, tie long, digest binary").collect())
    beyond = pages_beyond(sorted(ends, key=lambda r: r.range))
    found = (parsed(beyond).repartitionById(partitions, "range").sortWithinPartitions(*place)
             .select("range", "id", "url", "host", "path", "own", "lines")
             .mapInArrow(compare, f"id {id_type}, url string, text string, n_chars long"))
    return found.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
