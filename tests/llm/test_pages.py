"""Main text of pages, on made-up pages and against the article element of the test table."""

from __future__ import annotations

import html
import re

from fieldobs.llm import pages, queries

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>no";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><h1>Title {n}</h1><p>First&nbsp;<b>bo</b>ld &amp;amp; text {n}<p>second
  line<br>after<ul><li>one<li>two</ul><!-- <p>hidden</p> --><form>Sign up</form><div class="ad">Buy</div></div>
<section class="comments"><p>Nice!</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_wrapper_finds_the_content_without_an_article_element():
    wrapper = pages.page_wrapper(PAGE.format(n=1))
    for n in range(2, 5):
        wrapper = pages.align(wrapper, pages.page_wrapper(PAGE.format(n=n).replace("<ul><li>one<li>two</ul>", "" if n == 3 else "<ul><li>x</ul>")))
    assert pages.content_root(wrapper) == "div.content"
    assert "(p #)+" in pages.pattern(wrapper) and ")?" in pages.pattern(wrapper)
    assert pages.page_text(PAGE.format(n=7), "div.content") == "Title 7 First bold &amp; text 7 second line after one two"


def test_furniture_words_in_other_names_hide_nothing():
    article = "<h1 class='page-header'>Title</h1><p>the whole story</p>"
    for start, end in [
        ('<div class="content has-sidebar">', "</div>"), ('<main class="no-comments">', "</main>"), ("<form id=page>", "</form>"),
        ('<article class="post category-social">', "</article>"), ('<div class="social">', "</div>"), ("<article><header>", "</header></article>"),
        ('<article class="sponsored">', "</article>"), ('<div class="comments">', "</div>"),
    ]:
        page = f"<body><nav>Menu</nav>{start}{article}{end}<div class='site_footer'>Us</div><div class=comments>Nice story!</div></body>"
        assert pages.page_text(page, "") == "Title the whole story", start


def _texts(spark, bodies):
    rows = [(i, "http://a.test/x", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    return [r.text for r in got.orderBy("page_id").collect()]


def test_title_and_lead_stay_with_the_article_in_every_template(spark):
    post = "<div class=post><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body>" + "Story {0} " * 20 + "</div></div><div class=legal>Terms</div>"
    other = "<div class=product>" + "Owl box {0} " * 9 + "</div><div class=body>See also {0}</div>"
    got = _texts(spark, [*(post.format(n) for n in range(4)), *(other.format(n) for n in range(4, 6))])
    assert got[:4] == [f"Title {n} Lead {n} " + " ".join([f"Story {n}"] * 20) for n in range(4)]
    assert got[4:] == [" ".join([f"Owl box {n}"] * 9) + f" See also {n}" for n in range(4, 6)]


def test_copies_of_one_page_keep_their_article(spark):
    short = "<div class=content>The story</div><div class=meta>1 May</div>"
    assert _texts(spark, [short] * 3) == ["The story 1 May"] * 3
    dated = "<div class=content>The same story on both days</div><div class=meta>{} May</div>"
    assert _texts(spark, [dated.format(n) for n in (1, 2)]) == [f"The same story on both days {n} May" for n in (1, 2)]
    assert _texts(spark, ["<article>The story</article><div class=meta>1 May</div>"] * 3) == ["The story"] * 3


def test_odd_pages(spark):
    rows = [
        (1, "http://a.test/x", "<article><h1>A</h1><p>b</p></article><p>outside"), (1, "http://a.test/x", None), (2, None, "plain &lt; text"),
        (3, "http://b.test/", ""), (4, "http://b.test/", "<p unclosed"), (5, "http://c.test/", "<div>" * 3000 + "deep" + "</b>" * 10),
        (6, "http://a.test/y", "<article><p>cut &amp"), (7, "http://a.test/z", "<article>" + "long <i>w</i>ord " * 30000),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.text) for r in pages.extract_main_text(df, ["page_id"]).collect())
    assert got == [(1, ""), (1, "A b"), (2, "plain < text"), (3, ""), (4, ""), (5, "deep"), (6, "cut &"), (7, ("long word " * 30000).strip())]
    assert pages.extract_main_text(df.limit(0), ["page_id"]).count() == 0


def test_query_returns_the_articles(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/pages.parquet").collect()
    got = {r.page_id: r for r in queries.main_texts(spark, sf_small).collect()}
    assert len(got) == len(table)
    for page in table:
        article = re.search(r"<article>(.*?)(?:</article>|$)", page.html, re.S)[1]
        article = re.sub(r"<[^>]*$", "", re.sub(r"</?b>", "", article))
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        assert (got[page.page_id].text, got[page.page_id].n_chars) == (want, len(want))


def test_parts_that_never_change_around_the_article_go(spark):
    """Made-up pages without an article element, whose menu and legal line have names of no known kind."""
    birds = ["Owls hunt at night.", "Terns dive for fish.", "Wrens sing loudly."]
    inside = "<div class=k1><a href=/>Home</a><span>Birds</span></div><div class=x><h1>{0}</h1><h2>Facts</h2><p>{0} Each year.</p></div><div class=k2>Terms and privacy</div>"
    want = [f"{b} Facts {b} Each year." for b in birds]
    assert _texts(spark, [f"<div class=wrap>{inside.format(b)}</div>" for b in birds]) == want
    table = "<table><tr><td class=k1>Home Birds</td><td class=x>{0}</td></tr></table><div class=k2>Terms</div>"
    assert _texts(spark, [table.format(b) for b in birds]) == birds
    for depth in (60, 700):
        deep = "<div>" * depth + "<div class=k1>Home</div><div class=x>{}</div><div class=k2>Terms</div>" + "</div>" * depth
        got = _texts(spark, [deep.format(b) for b in birds])
        assert got == (birds if depth == 60 else [f"Home {b} Terms" for b in birds])


def test_copies_of_a_page_keep_all_their_text(spark):
    page = "<div class=wrap><h1>Owls</h1><p>Owls hunt at night.</p></div>"
    assert _texts(spark, [page] * 3) == ["Owls Owls hunt at night."] * 3
