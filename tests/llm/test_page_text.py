"""Main texts of small pages made up for the tests."""

import pytest

from forumlens.llm import page_text
from forumlens.llm.page_text import main_texts

BODY = "The body of this page is long enough to be told from its teasers."
TEASERS = "<article>First teaser</article><article>Second teaser</article>"


def texts(spark, pages):
    return {r.url: r.text for r in main_texts(spark.createDataFrame(pages, "url string, html string")).collect()}


def test_teasers_named_articles_do_not_replace_the_body(spark):
    pages = [("http://a.org/1", f"<div class='post'>{BODY}</div>{TEASERS}"),
             ("http://a.org/2", f"<div class='post'>{BODY}</div><section id='comments'>{TEASERS}</section>"),
             ("http://a.org/3", f"<div>Beside it</div><article><p>{BODY}</p></article>")]
    assert texts(spark, pages) == {"http://a.org/1": f"{BODY}\nFirst teaser\nSecond teaser", "http://a.org/2": BODY,
                                   "http://a.org/3": BODY}


def test_furniture_on_few_pages_of_a_large_host_goes(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BLOCK_BYTES", 3_000)
    few = "<div>An advert in turn</div><h2>Introduction</h2>"
    pages = [(f"http://a.org/{k}", f"{few if k < 6 else ''}<div>Text {k}</div>") for k in range(200)]
    assert texts(spark, pages) == {url: f"Introduction\nText {k}" if k < 6 else f"Text {k}" for k, (url, _) in enumerate(pages)}


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>{}</p></main><div class='sidebar'>Aside</div></div>",
    "<div class='site no-sidebar'><article><p>{}</p></article></div>",
    "<article class='post comments-open'><p>{}</p></article><section class='comments-area'>Nice!</section>",
    "<form id=aspnet method=post><div class='main-menu'>Home</div><div><p>{}</p></div></form><form>Search <input></form>",
    "<body class='page has-banner'><div id='ad-slot-3'>Buy</div><div class='post-content'>{}</div><ul class='social-links'><li>Share</li></ul>"])
def test_names_of_layouts_are_no_furniture(spark, page):
    assert texts(spark, [("http://a.org/1", page.format(BODY))]) == {"http://a.org/1": BODY}


def test_a_page_under_many_addresses_keeps_its_text(spark):
    pages = [(f"http://a.org/?s={k}", f"<div><div>{BODY}</div><div>{BODY[::-1]}</div></div><div>Served at {k}</div>") for k in range(6)]
    assert texts(spark, pages) == {url: f"{BODY}\n{BODY[::-1]}\nServed at {k}" for k, (url, _) in enumerate(pages)}


def test_empty_tables_and_pages(spark):
    assert texts(spark, [("http://a.org/1", None), ("http://a.org/2", ""), (None, "<p>x</p>"), ("none", "<nav>Menu</nav>")]) == {
        "http://a.org/1": "", "http://a.org/2": "", None: "x", "none": ""}
    assert main_texts(spark.createDataFrame([], "url string, html string, text int, _block int")).columns == ["url", "html", "_block", "text"]
