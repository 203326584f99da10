"""Main text extraction on small made-up pages."""

from __future__ import annotations

import time

import pytest

from recordmatch.llm.html_text import extract_main_text, main_text

LONG = "This is the first part of a text that was written for the test and has all that it needs to be read."
FOREIGN = "Lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod tempor incididunt labore magna aliqua"


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{ x: "</p>" }}</style></head><body>
    <header><h1>Site of the day</h1></header><nav><ul><li><a href="/">Home</a><li><a href='/b>c'>More</a></ul></nav>
    <div class="cookie-notice">{LONG}</div><!-- <p>{LONG}</p> -->
    <article class="post with-sidebar"><header><h1>A &amp; B&nbsp; &lt;now&gt;</h1></header>
    <p>{LONG}<br>And <b>more
    of it.<p>Short.</p><script>var t = "<p>no</p>";</script><p>{FOREIGN}</p><div class="ad">{LONG}</div>
    <form>{LONG}<input></form></article>
    <section id="comments"><article><p>{LONG}</p></article></section>
    <aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page).split("\n") == ["A & B <now>", f"{LONG} And more of it.", "Short.", FOREIGN]


def test_pages_without_an_article_element():
    """Short blocks and unknown words follow the nearest decided ones; link lists go."""
    page = f"""<div><a href=x>One link</a> <a href=y>and another</a></div><div>Tiny</div>
    <p>{LONG}</p><p>Indeed.</p><p>{LONG}</p><p>{FOREIGN}</p><p>Last</p>"""
    assert main_text(page).split("\n") == [LONG, "Indeed.", LONG, FOREIGN, "Last"]


def test_names_and_figures_between_paragraphs():
    page = f"<p>{LONG}</p><p>{FOREIGN}</p><p>{LONG}</p><p>{FOREIGN}</p><div><a href=x>{LONG}</a></div>"
    assert main_text(page).split("\n") == [LONG, FOREIGN, LONG, FOREIGN]


@pytest.mark.parametrize(
    "text",
    [
        "Эта страница написана для проверки, и каждый её абзац должен остаться в тексте целиком, без потерь.",
        "Ta strona została napisana dla sprawdzenia i każdy jej akapit powinien pozostać w tekście w całości.",
        "这个页面是为测试而写的，每一段文字都应当完整地保留下来。" * 3,
        "这个页面是为测试而写的。",
    ],
)
def test_other_languages(text):
    links = "<div><a href=x>One link</a> <a href=y>and another</a></div>"
    assert main_text(f"{links}<p>{text}</p><p>{text}</p>{links}").split("\n") == [text, text]
    assert main_text(f"<p>{text}</p>") == text


@pytest.mark.parametrize("name", ["content has-sidebar", "page no-sidebar", "sidebar-right", "layout-with-header menu"])
@pytest.mark.parametrize("tag", ["article", "main", "section"])
def test_layout_words_around_the_text(name, tag):
    beside = f"<div class='sidebar'><article><p>{LONG}</p></article></div>" if tag != "section" else ""
    page = f"<div class='{name}'><{tag}><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></{tag}></div>{beside}"
    assert main_text(page).split("\n") == [LONG] * 3


@pytest.mark.parametrize("tag", ["article", "main", "section"])
def test_layout_words_around_short_texts(tag):
    assert main_text(f"<div class='sidebar-right'><{tag}><p>Short.</p></{tag}></div>") == "Short."


def test_comments_open_around_an_article():
    comments = f"<section class='comments'><article>{LONG}</article></section>"
    assert main_text(f"<div class='comments-open'><article><p>{LONG}</p></article>{comments}</div>") == LONG
    assert main_text(f"<article><p>Short.</p></article>{comments}") == "Short."


@pytest.mark.parametrize("tag", ["header", "div"])
def test_headline_in_the_header_of_an_article(tag):
    page = f"<article><{tag} class='entry-header'><h1>Headline</h1></{tag}><p>{LONG}</p></article>"
    assert main_text(page).split("\n") == ["Headline", LONG]


@pytest.mark.parametrize(
    "page",
    [
        "<article><p class='advert'>{0}<p>{1}</p><p class='notice'>{0}</p>{1}<h2 hidden>{0}</h2></article>",
        "<article><ul><li class='comment'><ul><li>{0}</ul>{0}<li>{1}</ul>{1}</article>",
        "<table><tr><td class='sidebar'><table><tr><td>{0}</table>Beside<td>{1}<tr><td>{1}</table>",
        "<table><tbody><tr class='ad'><td>{0}<tbody><tr><td>{1}</table><p>{1}</p>",
        "<dl><dt id='search'>{1}<dd class='promo'>{0}<dt class='header'>{1}</dl>",
        "<h1 id='comments' class='page-header'>{1}</h1><h2 class='related'>{0}</h2><p>{1}</p>",
    ],
)
def test_paragraphs_items_and_cells_set_apart(page):
    assert main_text(page.format("Beside " + LONG, LONG)).split("\n") == [LONG, LONG]


def test_text_beside_the_article_goes_however_long():
    beside = "".join(f"<div class='{name}'><p>{LONG}</p><p>{LONG}</p></div>" for name in ("sidebar", "comments", "ad-box"))
    assert main_text(f"<article><p>{LONG}</p></article>{beside}") == LONG
    assert main_text(f"<div><p>{LONG}</p></div><div id='comments'><article>{LONG * 3}</article></div>") == LONG


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<", ""),
        ("<article>1 < 2 & 3 > 2</article>", "1 < 2 & 3 > 2"),
        ("<article><p>cut of", "cut of"),
        ("<article><p>a</div></p></article></article>b", "a"),
        ("<article><p>a<p class='x>b</article>", "a"),
        ("<article><p hidden>a</article>", ""),
        ("<nav><article>x</article></nav>", ""),
        ("<script>never ends", ""),
    ],
)
def test_odd_markup(page, text):
    assert main_text(page).startswith(text) if text else len(main_text(page)) <= 1


def test_rows(spark):
    rows = [(1, "u", f"<article>{LONG}</article>", 5), (1, None, None, 5), (None, "v", "", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int"))
    assert {tuple(r) for r in found.collect()} == {(1, "u", LONG, len(LONG)), (1, None, "", 0), (None, "v", "", 0)}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><h1><a href=x>Headline</a></h1><p>{0}</p><p><a href=y>{0}</a></p></article>", "Headline\n{0}\n{0}"),
        ("<h1><a href=x>Headline</a></h1><p>{0}</p>", "Headline\n{0}"),
        ("<article><svg-icon name=i></svg-icon><title-bar>A</title-bar><p>{0}</p></article>", "A\n{0}"),
        ("<article><svg class=i /><p>{0}</p><svg><text>no</text></svg></article>", "{0}"),
        ("<article><section id='discussion'><h2>Discussion</h2>{0}</section></article>", "Discussion\n{0}"),
        ("<article><section class='related-work'>{0}</section><div class='notice-period'>{0}</div></article>", "{0}\n{0}"),
        ("<article><div class='post-share-text'>{0}</div><div class='share-buttons'>{0}</div></article>", "{0}"),
        ("<article><p>{0}</p><div class='comment-list'>{0}</div><div id='comments'>{0}</div></article>", "{0}"),
        ("<article><p>Let <math><mi>x</mi></math> be.</p></article>", "Let x be."),
    ],
)
def test_text_that_only_looks_set_apart(page, text):
    assert main_text(page.format(LONG)) == text.format(LONG)


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a "x', "<script ", "</script ", "<!--", "<![", "<p class='x>", "<script></script ", "<a title=\">"])
def test_a_megabyte_of_broken_markup_takes_no_time(part):
    begun = time.perf_counter()
    main_text(f"<p>{LONG}</p>{part * (1_000_000 // len(part))}")
    assert time.perf_counter() - begun < 5
