"""The article of made-up web pages, read with and without the votes of their hosts."""

from __future__ import annotations

import time

import pytest

from transitlake.llm import html_text

BODY = "The mill stood by the quay, and page {0} tells how the boats of number {0} came and went all day long. " * 4
BOXES = ["trending", "teaser", "most-read", "outbrain", "rail", "tags", "author-bio", "x17"]
PARTS = ["<div class='search-results'>What they found in {0}.</div>", "<div class='share-price'>Shares rose by {0}.</div>",
         "<p class='menu-card'>Soup of day {0}.</p>", "<p>Let <math><mi>x</mi> = <mn>{0}</mn></math> hold.</p>"]


def extract(spark, sources: list[str], host: str = "http://a.example/") -> list[str]:
    df = spark.createDataFrame([(i, host + str(i), s) for i, s in enumerate(sources)], "page_id long, url string, html string")
    return [r.text for r in sorted(html_text.extract(df).collect(), key=lambda r: r.page_id)]


@pytest.mark.parametrize("wrapper", ["<article><h1>T{{0}}</h1>{0}</article>", "<div class='text'><h1>T{{0}}</h1>{0}</div>"])
def test_boxes_beside_the_article_go_and_its_parts_stay(spark, wrapper):
    box = "".join(f"<div class='{c}'><p>Seen by many others, too: nine boats.</p></div>" for c in BOXES)
    inner = wrapper.format(f"<p>{BODY}</p>" + "".join(PARTS))
    found = extract(spark, [f"<html><body><nav>Menu</nav>{inner}{box}<footer>End</footer></body></html>".format(i) for i in range(5)])
    for i, text in enumerate(found):
        assert text.split("\n") == [f"T{i}", BODY.format(i).strip(), f"What they found in {i}.", f"Shares rose by {i}.", f"Soup of day {i}.",
                                    f"Let x = {i} hold."]


def test_the_pages_of_a_host_decide(spark):
    page = ("<body><div class='story'><h1>T{0}</h1><p>{1}</p><div class='search-tip'>Use the box above.</div></div>"
            "<div class='column'>{2}</div></body>")
    # The last page says little itself, next to a long box.
    long, short = BODY.format(1), "Two boats."
    pages = [page.format(i, BODY.format(i), "Weather") for i in range(6)] + [page.format(6, short, long)]
    together = extract(spark, pages)
    assert together[6] == f"T6\n{short}" and "Use the box" not in "".join(together)
    alone = html_text.main_text(html_text.parse(pages[6]), None)
    assert "came and went" in alone and "Use the box" in html_text.main_text(html_text.parse(pages[0]), None)


@pytest.mark.parametrize("tag", ["select", "svg", "object", "iframe", "div class='text", "b title=\"", "template", "noscript"])
def test_unclosed_elements_lose_nothing_after_them(tag):
    text = html_text.main_text(html_text.parse(f"<body><article><p>First.</p><{tag}><p>Second.</p><p>{BODY}</p></article>"), None)
    assert text.startswith("First.") and BODY.strip() in text


@pytest.mark.parametrize("piece", ["<a ", "<a href=\"", "<a href='>", "<div>", "</p>", "<select>", "<!", "<!--", "<p class='a'>b", "<div class=ad>x", "\"<b c=\"",
                                   "<article>a", "<svg><div>", "<li><a>x</a>"])
def test_time_grows_with_the_length_of_the_page(piece):
    begin = time.perf_counter()
    html_text.main_text(html_text.parse(piece * (1_000_000 // len(piece))), None)
    assert time.perf_counter() - begin < 30
