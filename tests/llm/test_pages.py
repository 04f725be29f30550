"""Main text of made-up pages, and of stored ones against the text of their article element."""

from __future__ import annotations

import html
import re
import time

from rollfeat.llm.pages import Page, extract_text, page_texts_job
from rollfeat.sources.tables import read_table

SCHEMA = "page_id long, url string, html string"


def test_blocks_and_references():
    source = ("<html><head><title>T</title></head><body><nav>Menu</nav><header>Site</header><ARTICLE class=post><header><h1>A&amp;B &lt;i&gt;</h1></header>"
              "<p>one<b>two</b>\n three<br>four<p>five&nbsp;&#x41;<script>x='</p>';</script><!-- <p>no --><div class='share-bar'>Share</div>"
              "<aside>side</aside><ul><li>six<li>seven</ul><p title='a>b'>1 < 2</p><form><p>mail</p></form>"
              "<section id=comments><p>me too</p></section></article><div>after</div><footer>F</footer>")
    assert Page(source).text() == "A&B <i> onetwo three four five A six seven 1 < 2"
    assert [Page(x).text() for x in ("", "plain  text", "<p>a<p>b", "<div hidden>x</div>y", "<", "<a", "&amp;lt;")] == [
        "", "plain text", "a b", "y", "<", "<a", "&lt;"]


def test_only_whole_names_of_other_parts_count():
    source = ("<section id='related-links'>Links</section><article><section id='related-work'><h2 id='menu'>Menus</h2><p>a</p></section>"
              "<section class=level2 id=notice-periods>b</section><section id=comments>c</section><div id='share-bar'>d</div>"
              "<div class='menu-card recipe'>e</div><div class='wide sidebarLeft'>f</div><p class='adapted'>g</p><i class=ad-300x250>h</i></article>")
    assert Page(source).text() == "Menus a b e g"
    assert Page(source.replace("article>", "main>")).text() == "Menus a b e g"


def test_all_articles_and_unmarked_text_stay():
    """A mark decides only where it holds most of what remains."""
    assert Page("<p>top</p><article>first one</article><p>mid</p><article>second<article>reply</article></article>").text() == "first one second reply"
    teaser = "<div><h1>Title</h1><p>A long story of the day</p></div><article><p>Short teaser</p></article>"
    assert Page(teaser).text() == "Title A long story of the day Short teaser"
    assert Page(f"<p>above</p><main>{teaser}</main>").text() == "Title A long story of the day Short teaser"
    assert Page("<article>a story</article><article class=comment>a much longer answer by a reader</article>").text() == "a story"


def test_recurring_teasers_go_and_the_story_beside_them_stays(spark):
    page = lambda i: f"<div>the story of day {i}</div><article><h3>Best offer</h3><p>of the whole long year</p></article><article>teaser {i}</article>"
    texts = extract_text(spark.createDataFrame([(i, "http://a.example.com", page(i)) for i in range(6)], SCHEMA)).collect()
    assert sorted((r.page_id, r.text) for r in texts) == [(i, f"the story of day {i} teaser {i}") for i in range(6)]


def test_recurring_subtrees_go_and_quoted_paragraphs_stay(spark):
    """Unnamed template parts recur on a host; pages of another host and copies of one page keep theirs."""
    page = lambda i: f"<div><p>Read our other offers</p></div><article><p>story {i}</p><div>follow us</div><p>a saying all quote</p></article>"
    bare = lambda i: f"<div>top of site</div><div><p>text {i}</p></div>"
    rows = [(i, "https://a.example.com/x", page(i)) for i in range(9)] + [(20 + i, "http://b.example.com", bare(i)) for i in range(9)]
    rows += [(40, "http://c.example.com/", page(0)), (41, None, None), *[(50, "http://d.example.com", bare(7))] * 9]
    texts = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id, r.text) for r in texts) == sorted(
        [(i, f"story {i} a saying all quote") for i in range(9)] + [(20 + i, f"text {i}") for i in range(9)]
        + [(40, "story 0 follow us a saying all quote"), (41, ""), *[(50, "top of site text 7")] * 9])


def test_long_and_deep_pages():
    """Time grows with a page's length, whatever is left open in it."""
    started = time.process_time()
    assert Page("<div>" * 3000 + "x").text() == "x"
    assert len(Page("<p>word &amp; " * 50_000).text()) == 7 * 50_000 - 1
    assert Page("<b>" * 50_000 + "</i>" * 50_000 + "<h1>x" * 50_000).text() == " ".join("x" * 50_000)
    assert Page("<ul><p><li>" + "<b>" * 50_000 + "<h1>x" * 50_000).text() == " ".join("x" * 50_000)
    assert Page("<a '>" + "<a 'b'>c" * 50_000 + "<p>d").text() == "c" * 50_000 + " d"
    assert Page("<a '" * 50_000 + ">e").text() == "e"
    assert time.process_time() - started < 30


def test_stored_pages(spark, mid_dir):
    rows = {r.page_id: r for r in page_texts_job(spark, mid_dir).collect()}
    pages = read_table(spark, mid_dir, "pages").collect()
    assert len(rows) == len(pages)
    for p in pages:
        article = re.search(r"<article>(.*)</article>", p.html, re.DOTALL)[1]
        blocks = re.sub(r"</?(?:p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")
        assert rows[p.page_id].text == " ".join(html.unescape(blocks).split())


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
