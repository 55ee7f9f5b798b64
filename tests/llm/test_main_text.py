"""Main text of pages whose article is known.  All pages are made up for the
tests."""

from __future__ import annotations

import random

from arena_analytics.llm.main_text import agreed_paths, extract_main_text, main_text
from arena_analytics.llm.page_markup import blocks

LONG = "A sentence that goes on for quite some time, with commas and words. " * 4

NEWS = """<!doctype html><HTML><head><title>T</title><style>p{{}}</style>
<script>var t="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>The Daily</h1><nav><a href="/">Home</a></nav></header>
<div class="x-1">Cookies are used on this site, and have been since long ago.</div>
<div class="page-with-sidebar"><main><article class="post-{n}"><header><h2>By us</h2></header>
<h1>Title&nbsp;{n}</h1>{body}<div class="adSlot">Buy now</div><p class="notice">Old news</p>
<footer>Filed under</footer></article></main><div id="side-bar">Other   things</div></div>
<section class="comments"><article><p>First! {long}</p></article></section></body></html>"""

BLOG = """<div id=wrap><ul class="menu"><li><a href=x>One<li><a href=y>Two</ul>
<div class="box{n}">{notice}</div><div class='c{n} text'><h1>Day {n}</h1>{body}
<form action=/s><input name=q> Search <button>Go</button></form></div>
<div class=replies><p>{long}</div><!-- </div> --><div class=footer>&copy; me</div></div>"""


def article(pick):
    """Paragraphs as markup and as text."""
    texts = [" ".join(pick.choices(["word", "é", "AT&T", "x<y", "1 > 0", "link"], k=pick.randint(1, 60)))
             for _ in range(pick.randint(1, 6))]
    markup = "".join(f"<p>{t.replace('&', '&amp;').replace('<', '&lt;')}".replace(
        "link", '<a title="a>b" href=z>link</a>').replace("é", "&eacute;") + pick.choice(
        ["", "</p>", "<br>\n", "</p>\n\t"]) for t in texts)
    return markup, "\n".join(texts)


def test_articles_of_two_templates(spark):
    pick, pages, want = random.Random(3), [], {}
    for n in range(120):
        body, text = article(pick)
        if n % 2:
            html, text = NEWS.format(n=n, body=body, long=LONG), f"By us\nTitle {n}\n{text}"
        else:
            html = BLOG.format(n=n, body=body, long=LONG, notice="Back on Monday. " * (n % 5))
            text = f"Day {n}\n{text}"
        pages.append((n, f"https://{'news' if n % 2 else 'Blog'}.example/{n}?a=b", html, "x", "y"))
        want[n] = text
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string, "
                                         "host string").repartition(5)
    found = extract_main_text(table).collect()
    assert {r.page_id: r.text for r in found} == want and len(found) == 120
    assert all(r.n_chars == len(r.text) for r in found)
    assert {r.host: r.agreed for r in agreed_paths(table.selectExpr(
        "split(url, '/')[2] AS host", "html")).collect()} == {
        "news.example": "/body.has-sidebar/div.page-with-sidebar/main/article.post-#",
        "Blog.example": "/div/div.c#.text"}


def test_the_host_decides_where_a_page_alone_would_not():
    page = BLOG.format(n=1, body="<p>Short.", long=LONG, notice="Nobody reads this. " * 20)
    assert main_text(page, "/div/div.c#.text") == "Day 1\nShort."
    assert "Nobody" in main_text(page)
    assert main_text("<main><p>Other template</main>", "/div/div.c#.text") == "Other template"


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "https://a.example/", ""), (3, "no address", "plain &lt;text&gt;"),
            (3, "no address", "plain &lt;text&gt;"), (None, None, "<p>a<p> b  c </p></div></p>d"),
            (4, "https://a.example", "<nav>menu</nav><footer>end</footer>"),
            (5, "https://a.example", "<p>5 < 6 and <b>7</b>&#8203; <unknown>8</unknown><!-- open")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_main_text(table).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == sorted([
        (1, "", 0), (2, "", 0), (3, "plain <text>", 12), (3, "plain <text>", 12),
        (0, "a\nb c\nd", 7), (4, "", 0), (5, "5 < 6 and 7​\n8", 14)])
    assert extract_main_text(table.limit(0)).count() == 0


def test_very_long_and_broken_pages():
    body = "<p>word " * 100_000
    assert main_text(f"<div><article>{body}</article></div>").count("\n") == 99_999
    assert len(main_text("<div>" * 3000 + "deep")) == 4
    for junk in ('<a href="' * 3000, "<!--" * 3000, "<script>" * 3000, "<p =" * 30_000, "<" * 99_999):
        assert len(list(blocks(junk))) <= 1


def test_a_page_that_is_one_form():
    page = f"<form id=all><div><article><p>{LONG}</p></article></div><div>Find <input></div></form>"
    assert main_text(page) == LONG.strip()
