"""Tests for main-text extraction on held-out and hand-written pages. All pages are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from rollbook.llm.main_text import fit_main_text
from rollbook.llm.starter_pages import generate_synthetic_pages
from rollbook.llm.text_blocks import extract_text_blocks
from tests.llm.corpus import table

ARTICLE_TEXT = " ".join(
    ["The river rose overnight and the town woke to water in the streets."] * 4
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "Shop")
)

PAGES = {
    f"""<!DOCTYPE html><html><head><title>Flood</title><style>p {{}}</style>
    <script>var t = "</p>";</script></head><body><header><h1>The Daily</h1></header>
    <nav><ul>{MENU_HTML}</ul></nav><div class="ad">Buy a boat today and save</div><!-- note -->
    <article><h1>Flood &amp; after</h1><p><b>{ARTICLE_TEXT}<br><p>Ok.</p><aside>Also read this</aside>
    <p>Caf&eacute;s  <i>re</i>open\n&#8212; soon<br>enough.</p><p hidden>Unseen</p></article>
    <section id="comments"><article><p>{ARTICLE_TEXT}!</p></article></section>
    <form><label>Your address</label></form><footer>&copy; The Daily</footer>""": (
        f"Flood & after\n{ARTICLE_TEXT}\nOk.\nCafés reopen — soon enough."
    ),
    f"""<form><div class="with-sidebar"><div class="cookie-notice">We use cookies here.</div>
    <div class="postBody"><h1>Flood</h1><div>{ARTICLE_TEXT}</div><ul><li>Stay dry<li>Stay home</ul></div>
    <div class="sidebar"><p>About us: a paper for the valley.</p></div></div></form>""": (
        f"Flood\n{ARTICLE_TEXT}\nStay dry\nStay home"
    ),
    f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Flood hits the old town</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>
    </div><div><ul>{MENU_HTML}</ul><div>All rights reserved</div></div>""": (
        f"Flood hits the old town\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}"
    ),
    f"""<div class="c1"><p>This site uses cookies, and by reading on you agree to that.</p></div>
    <div class="c2"><ul>{MENU_HTML}</ul></div><div class="c3"><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>Yes.</p>
    <h2>What next</h2><p>{ARTICLE_TEXT}</p><p>The end.</p></div>
    <div class="c4"><div><a href="/u">reader</a><p>{ARTICLE_TEXT}?</p></div>
    <div><a href="/v">another</a><p>{ARTICLE_TEXT}!</p></div></div><div><p>The Daily, all rights</p></div>
    """: f"Flood\n{ARTICLE_TEXT}\nYes.\nWhat next\n{ARTICLE_TEXT}\nThe end.",
    f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>Flood</h1><p>{ARTICLE_TEXT}<p>See <a href="/m">the map</a> of
    the streets that are closed.<h3>2 Comments</h3><p>{ARTICLE_TEXT}!<p>Awful.</table>""": (
        f"Flood\n{ARTICLE_TEXT}\nSee the map of the streets that are closed."
    ),
    f"""<main><article class="has-comments"><header><h1>Flood</h1></header><p>Short.</p>
    <div class="share"><a href="/s">Share</a></div></article><div><p>{ARTICLE_TEXT}</p></div></main>""": (
        "Flood\nShort."
    ),
    f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>The end.</p>": f"Flood\n{ARTICLE_TEXT}\nThe end.",
    "<article>" + f"<p>{ARTICLE_TEXT}" * 3000: "\n".join([ARTICLE_TEXT] * 3000),
    f"<nav><ul>{MENU_HTML}</ul></nav>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text(generate_synthetic_pages(spark))


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), html=pa.string(), text=pa.string())


def test_extracts_main_text_from_duplicated_hand_written_pages(spark, model):
    rows = [(n or None, html, "old") for n, html in enumerate(PAGES)]
    result_df = model.extract(make_pages_df(spark, rows * 2))
    expected = [
        (n or None, text, len(text), "clash") for n, text in enumerate(PAGES.values())
    ]
    assert (
        result_df.select("page_id", "text", "n_chars", "block").collect()
        == expected * 2
    )
    assert model.extract(make_pages_df(spark, [])).count() == 0


def test_extracted_blocks_match_labels_on_held_out_pages(spark, model):
    predicted, expected = set(), set()
    for page_index, page in enumerate(
        model.extract(generate_synthetic_pages(spark, 1000, seed=1)).collect()
    ):
        predicted |= {(page_index, line) for line in page.text.splitlines()}
        expected |= {(page_index, line) for line in page.main_text.splitlines()}
    assert len(predicted & expected) >= 0.97 * len(predicted | expected)


def test_fitted_tree_is_independent_of_partitioning(spark, model):
    assert (
        fit_main_text(generate_synthetic_pages(spark).repartition(3, "html")) == model
    )


@pytest.mark.parametrize(
    "html",
    [
        "<![broken x]>a b",
        "<div>" * 20_000 + "a b",
        "</p></b>a <a href>b",
        "<p class>a b<script>c",
    ],
    ids=["section", "deep", "stray", "unclosed"],
)
def test_recovers_text_from_malformed_html(html):
    assert [block.text for block in extract_text_blocks(html)] == ["a b"]


def test_training_without_text_raises(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_main_text(
            spark.sql("SELECT string(NULL) AS html, string(NULL) AS main_text")
        )
