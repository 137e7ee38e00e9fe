"""Main text of small pages made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from feedpulse.llm import page_text


def page(body, frame=True):
    menu = '<nav><a href="/x">Home</a></nav><div class="top ad-box">Buy now</div>' if frame else ""
    return (f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{menu}<script>var t="</p>";</script>'
            f'{body}<!-- > --><footer>&copy; us</footer></body></html>')


@pytest.mark.parametrize("pairs", [1 << 28, 5])
def test_longest_common_subsequence(monkeypatch, pairs):
    monkeypatch.setattr(page_text, "_PAIRS", pairs)
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(x in rest for x in shared)


def test_pages(spark):
    article = page('<article class="post"><header><h1>A &amp; B</h1></header><p><b>One\n two<br>three</b><p class="notice">Cookies!</p>'
                   '<div>4 &lt; 5<p>Licence</div><section id="comments"><p>First!</p></section></article>')
    rows = [
        (1, "http://a.example/en/1?x=1", article),
        (2, "https://a.example/en/2", page("<main><p>Other</p><p>Licence</p></main>")),
        # without an element that names the content, only the neighbour tells frame from content
        (3, "http://b.example/n/1", page("<div>Site name</div><div>News one</div><div>Call us</div>", frame=False)),
        (4, "http://b.example/n/2", page("<div>Site name</div><div>News two</div><div>Call us</div>", frame=False)),
        (5, "http://c.example/", page("<p>Alone")),
        (6, None, None), (7, "", ""), (7, "not a url", "plain <text"), (8, "http://d.example", "<p>" + "long " * 50000),
    ]
    rows = [r + ("x",) for r in rows]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)  # so few pages would each be at the edge of a task
    try:
        got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
        found = [(r.page_id, r.text) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(found) == sorted([
        (1, "A & B\nOne two three\n4 < 5\nLicence"), (2, "Other\nLicence"), (3, "News one"), (4, "News two"), (5, "Alone"),
        (6, ""), (7, ""), (7, "plain <text"), (8, ("long " * 50000).strip())])
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_do_not_delete_each_other():
    lines = [("Menu", page_text.PLAIN), ("Text", page_text.PLAIN)]
    assert page_text.main_text(lines, [lines]) == "Menu\nText"
    assert page_text.main_text(lines, [lines, [("Menu", page_text.PLAIN)]]) == "Text"


def test_frames_go_whatever_the_copies_and_ranges(spark):
    # without an element that names the content, only other pages of the host tell frame from content
    made_up = lambda text: f"<div>Menu</div><div>{text}</div><div>Call us</div>"
    rows = [(n, f"http://a.example/n/1?copy={n}", made_up("Copied")) for n in range(20)]
    rows += [(n, f"http://a.example/n/{n}", made_up(f"News {n}")) for n in range(20, 40)]
    rows += [(40, "http://b.example/n/1", made_up("Alone"))]
    wanted = [(n, "Copied") for n in range(20)] + [(n, f"News {n}") for n in range(20, 40)] + [(40, "Menu\nAlone\nCall us")]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for some in (1, 7, 50):
            spark.conf.set("spark.sql.shuffle.partitions", some)
            got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
            assert sorted((r.page_id, r.text) for r in got.collect()) == wanted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


@pytest.mark.parametrize("html, text", [
    ('<body class="no-sidebar"><p>Text</p></body>', "Text"),
    ('<body class="sidebar-left"><p>Text</p></body>', "Text"),
    ('<div class="content-sidebar-wrap"><div>Text</div></div>', "Text"),
    ('<article class="post social"><p>Text</p></article>', "Text"),
    ('<div class="widget"><main><p>Text</p></main><p>More</p></div>', "Text"),
    ('<form><nav>Menu</nav><p>Text</p></form>', ""),
    ('<p>Text with <a class="share" href="#">a link</a> inside</p>', "Text with a link inside"),
    ('<article><p>Text</p><div class="ad-box">Buy</div><section id="comments"><article>First!</article></section></article>', "Text"),
    ('<article>Text</article><article class="comment">First!</article>', "Text"),
    ('<div class="share">Text</div><div class="menu">Menu</div>', "Text\nMenu"),  # names alone can't tell which is content
    ('<div title="a > b" class=ad>Buy</div><p title="it\'s">Text</p>', "Text"),
])
def test_names_that_hold_the_text(html, text):
    assert page_text.main_text(page_text.text_lines(html), []) == text


def test_differencing_decides_without_helpful_markup():
    page = lambda own: page_text.text_lines(f'<div class="widget">Site</div><div class="widget">{own}</div><div class="widget">Call us</div>')
    assert page_text.main_text(page("News"), [page("Other")]) == "News"


@pytest.mark.parametrize("html", ["<a " * 400_000, "<!x" * 400_000, '<a "' * 300_000, "<p>line</p>" * 100_000, "<div>" * 200_000])
def test_long_and_broken_pages_take_linear_time(html):
    start = time.monotonic()
    page_text.text_lines(html)
    assert time.monotonic() - start < 20
