"""Tests for main text extraction. All pages in this file are synthetic."""

import html
import re
from statistics import mean

import pytest

from kinfold.llm.dom import Dom
from kinfold.llm.main_text import extract_main_text, train_content_model
from kinfold.llm.page_features import Pages
from kinfold.llm.queries import page_texts
from kinfold.llm.starter_pages import generate_synthetic_pages
from tests.llm.samples import by_id, stored, tables

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs, and the first ferry left shortly before noon."
SECOND_PARAGRAPH = "Engineers replaced most of the northern pier, which a winter storm had shifted by almost half a metre."
READER_COMMENT = (
    "I have lived here for forty years and I never thought that they would finish it, well done to all. "
    * 4
)
MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article>
        </section></main><aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named divisions": f"""<div id="cookieBar">This site stores small files. <button>Fine</button></div>
        <div class="topMenu">{MENU_HTML}</div><div class="page has-sidebar"><div class="post-body tag-social">{ARTICLE_HTML}</div>
        <div class="side-col"><p>{READER_COMMENT}</p></div><div class="user-comments"><p>{READER_COMMENT}</p></div></div>
        <div class="site-footer">Printed in town.</div>""",
    "nameless divisions": f"""<div class="a1">{MENU_HTML}</div><div><div class="b2">{ARTICLE_HTML}</div>
        <div class="c3"><h3>More</h3><ul><li><a href="/1">Another story of the day</a></ul></div></div>
        <div class="d4">&copy; 2020 The Gazette</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; The Gazette</table>",
    "insets": f"""<nav>{MENU_HTML}</nav><article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">
        Buy two pairs of boots and get a third pair for nothing.</div><p>Yes.<form><p>Get our letter<input></form>
        <p>{SECOND_PARAGRAPH}<div class="share">{MENU_HTML}</div><div class="comments"><p>{READER_COMMENT}</div></article>""",
    "within a form": f'<form id="page"><div class="menu">{MENU_HTML}</div><div id="content">{ARTICLE_HTML}</div><input></form>',
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    rows = by_id(
        extract_main_text(
            spark.createDataFrame(enumerate(pages), "page_id long, html string"), model
        ),
        "page_id",
    )
    assert all(
        row["n_chars"] == len(row["text"]) and 0.5 <= row["confidence"] <= 1
        for row in rows
    )
    return [row["text"] for row in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;f<P>g", ["a bc d e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#x41;&#66; &copy &am<b>p; 1 < 2",
            ["<p> &amp; AB © &amp; 1 < 2"],
        ),
        (
            '<script>x = "</p>"</script>a<style>p{}</style><!-- <p>b --><title>c</title>',
            ["a"],
        ),
        ('<div title="a > b">c<div>d</div>e</div></div></span>f', ["c", "d", "e", "f"]),
        (
            'a<span hidden>b<span>c</span>d</span>e<p style="display: none">f</p><button>g</button>',
            ["ae"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e<hr>f", ["a", "b", "c", "d", "e", "f"]),
        ("a<![CDATA[b]]><?c?></>d<script>e", ["ad"]),
        ("&#" + "9" * 5000 + ";<a href='", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parsed_blocks_match_browser_rendering(page, blocks):
    assert [block.text for block in Dom.parse([page]).blocks] == blocks


def test_page_features_are_independent_of_batch():
    pages = ["", *LAYOUTS.values(), FIRST_PARAGRAPH, "<div></div>"]
    assert Pages(pages).features()[0].tolist() == [
        row for page in pages for row in Pages([page]).features()[0].tolist()
    ]


def test_extracts_article_from_handwritten_layouts(spark, model):
    expected = f"Harbour reopens\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    assert dict(
        zip(LAYOUTS, extract_texts(spark, model, list(LAYOUTS.values())))
    ) == dict.fromkeys(LAYOUTS, expected)


def test_exact_match_rate_on_held_out_layouts(spark, model):
    held_out_df = generate_synthetic_pages(spark, 500, seed=1).withColumnRenamed(
        "text", "expected"
    )
    assert (
        mean(
            row.text == row.expected
            for row in extract_main_text(held_out_df, model).collect()
        )
        > 0.9
    )


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    pages = [
        None,
        "",
        "<html></html>",
        FIRST_PARAGRAPH,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
        "<div>" * 3000 + ARTICLE_HTML,
    ]
    texts = extract_texts(spark, model, pages)
    assert (
        texts[:5]
        == ["", "", "", FIRST_PARAGRAPH, "\n\n".join([FIRST_PARAGRAPH] * 20_000)]
        and SECOND_PARAGRAPH in texts[5]
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, model):
    pages_df = spark.createDataFrame(
        [(None, None, ARTICLE_HTML, "old", 0)] * 2,
        "page_id long, url string, html string, text string, n_chars int",
    )
    first, second = extract_main_text(pages_df, model).collect()
    assert (
        first[:4] == second[:4]
        and first.text.startswith("Harbour")
        and list(first.asDict())[:4] == ["page_id", "url", "text", "n_chars"]
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="no labelled examples"):
        train_content_model(pages_df.limit(0))


def test_job_extracts_article_from_every_page(spark):
    for row, page in zip(
        by_id(page_texts(spark, tables("sf0.1")), "page_id"),
        stored("pages", "sf0.1"),
        strict=True,
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        assert (row["url"], row["text"]) == (page["url"], expected)
