"""Tests for min-cut labelling against brute force, and for main text extraction on synthetic pages."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.extraction import (
    BlockModel,
    extract_main_text,
    fit_block_model,
    main_text,
)
from orderloom.llm.min_cut import source_side
from orderloom.llm.queries import main_texts, read_table
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import pages, generate_prose

FIRST, SECOND, OTHER = (generate_prose(seed, 40) for seed in range(3))
STORY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>"
TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"
NODES = st.integers(0, 6)


@pytest.fixture(scope="module")
def fitted(spark, data_dir) -> BlockModel:
    return fit_block_model(read_table(spark, str(data_dir / "sf0.01"), "pages"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 6))),
)
def test_min_cut_minimizes_cost_then_content_block_count(node_scores, edges):
    def cost(labels: tuple) -> tuple:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert tuple(source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<title>Site</title><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{STORY}</article><footer>{OTHER}",
        f"<main>{STORY}<div class='adSlot'>{OTHER}</div><section id=comments><article><p>{OTHER}</article></section>",
        f"<article><header><h1>Title</h1></header><p>{FIRST}<aside>{OTHER}</aside><p>{SECOND}<form>Write to us</form>",
        f"<div>{NAV_LINKS_HTML}</div><div>{STORY}</div><div>© 2024 Example. All rights reserved.</div>",
        f"<body class=has-sidebar><form><div class=sidebar>Elsewhere</div><div id=content>{STORY}</div></form>",
        f"<script>var a = '</p><p>no'</script><!-- <p>no --><style>p{{}}</style>{STORY}<p hidden>{OTHER}",
        f"<div class=cookie-banner><p>{OTHER}</div><ARTICLE data-x='a>b'>{STORY}</ARTICLE><div>{OTHER}</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{STORY}</table>",
    ],
)
def test_extracts_article_without_boilerplate(html, fitted):
    assert main_text(html) == main_text(html, fitted) == TEXT


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><p> a&amp;lt;b &#x1F600;\n<b>bo<i>ld</b><br>1 < 2 <span class=ad>buy</span></p><p>Of.</article>"
    assert main_text(html) == "a&lt;b 😀 bold 1 < 2\n\nOf."


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    menu = "<ul><li><a>Home</a><li><a>News</a></li><p>Welcome to our own pages</ul>"
    html = f"<div><p>{FIRST}<p>So.<p>{SECOND}</div>{menu}"
    assert main_text(html) == f"{FIRST}\n\nSo.\n\n{SECOND}"
    assert (
        main_text(html, BlockModel(adjacency=0, proximity=0))
        == f"{FIRST}\n\n{SECOND}\n\nWelcome to our own pages"
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<p><b>word ",
        "<a ",
        "</x>",
        "<!--",
        "<script>",
        '<a b="',
        "&#9999999999",
    ],
)
def test_parses_large_malformed_pages(unit):
    assert main_text(f"<article>{STORY}</article>{unit * 20_000}") == TEXT


def test_returns_one_row_per_input_row(spark):
    long_html = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, "a", STORY),
        (1, "a", STORY),
        (None, None, None),
        (2, "b", ""),
        (3, "c", NAV_LINKS_HTML),
        (4, "d", long_html),
    ]
    texts = [TEXT, TEXT, "", "", "", "\n\n".join([FIRST] * 5000)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert_rows(
        extract_main_text(pages(spark, rows)), "page_id url text n_chars", *expected
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_model_fitted_on_semantic_markup_generalizes_to_unmarked_pages(spark):
    content_html = "<p>One.<p>Two.<p>Six."
    train_rows = [
        (page_id, None, f"<nav>{NAV_LINKS_HTML}</nav><main>{content_html}</main>")
        for page_id in range(20)
    ]
    assert main_text(content_html) == ""
    assert (
        main_text(content_html, fit_block_model(pages(spark, train_rows)))
        == "One.\n\nTwo.\n\nSix."
    )
    assert (
        fit_block_model(pages(spark, []))
        == fit_block_model(pages(spark, [(1, None, None)]))
        == BlockModel()
    )


def test_extracted_text_matches_article_blocks_on_sample(spark, data_dir):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    sample_dir = str(data_dir / "sf0.01")
    page_rows = collect_rows(read_table(spark, sample_dir, "pages"), "page_id", "html")
    assert_rows(
        main_texts(spark, sample_dir),
        "page_id text",
        *((page_id, extract_article_text(html)) for page_id, html in page_rows),
    )
