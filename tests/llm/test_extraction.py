"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditroll.llm import queries
from creditroll.llm.extraction import (
    find_max_sum_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
    weights_from_counts,
)
from creditroll.llm.tables import read_table
from tests.llm.corpus import generate_words, with_colliding_columns
from tests.support import assert_rows_equal, create_df, get_query_plan, get_schema_ddl

FIRST_PARAGRAPH = "The first paragraph is long enough to be the heart of this page, and it goes on for a while."
SECOND_PARAGRAPH = (
    "The second one has a link and bold words in it, and it is not short either."
)
BODY_HTML = (
    f"<h1>A  headline</h1>\n<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>".replace(
        "a link", "<a href='/x?a>b'>a link</a>"
    ).replace("bold", "<B>bo</B>ld")
)
EXPECTED_TEXT = f"A headline\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
BOILERPLATE_TEXT = "These words are no part of the article at all. " * 20
MENU_HTML = "<ul>" + "<li><a href='/'>Some page</a></li>" * 8 + "</ul>"

LAYOUTS = [
    f"<title>{BOILERPLATE_TEXT}</title><script>var a = '</p><article>{BOILERPLATE_TEXT}';</script><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article>",
    f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><main>{BODY_HTML}</main><aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    f"<div>{BOILERPLATE_TEXT}</div><article>{BODY_HTML}</article><div><p>{BOILERPLATE_TEXT}</p></div>",
    f"<article>{BODY_HTML}<section id=comments><article><p>{BOILERPLATE_TEXT}</article></section><form>{BOILERPLATE_TEXT}</form></article>",
    f"<article>{BODY_HTML.replace('<p>', f'<div class=ad-slot>{BOILERPLATE_TEXT}</div><!-- <p>{BOILERPLATE_TEXT} --><p>')}</article>",
    f"<article>{BODY_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}<footer>{BOILERPLATE_TEXT}</footer>",
    f"<body class='sidebar'><form><div class='page with-sidebar'><article class='comments-open'>{BODY_HTML}</article>",
    f"<nav>{MENU_HTML}<article>{BODY_HTML}</article><article><h2>Teaser</h2><p>Read this too</article>",
    f"<div>{MENU_HTML}</div><div class='cookie-notice'>{BOILERPLATE_TEXT}</div><div>{BODY_HTML}</div><div>{MENU_HTML}</div><div>Imprint</div>",
    f"<p hidden>{BOILERPLATE_TEXT}<div style='display: none'>{BOILERPLATE_TEXT}</div><div id=content>{BODY_HTML}</div><div role=banner>{BOILERPLATE_TEXT}",
    f"<div class=a1><p>{FIRST_PARAGRAPH}</div><div><div class=a2>{BODY_HTML}</div><div class=a3><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div></div>",
    f"<table><tr><td class=menu>{BOILERPLATE_TEXT}<td>{BODY_HTML}<td><div class=widget>{BOILERPLATE_TEXT}</div></table><style>{BOILERPLATE_TEXT}",
]


@pytest.fixture(scope="module")
def weights(spark, tiny):
    return fit_weights(label_by_markup(read_table(spark, tiny.folder, "pages")))


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_region_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_sum_region(scores)]) == max(
        sum(scores[start:stop]) for start in bounds for stop in bounds
    )


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_removes_boilerplate(weights, page):
    assert (
        extract_page_text(page, weights)
        == extract_page_text(page, weights_from_counts({}))
        == EXPECTED_TEXT
    )


def test_preserves_short_blocks_inside_article(weights):
    page = "<article><h2>A</h2><ul><li><a>b</a><li>c &amp;amp; &#x1F3AC;&nbsp;&lt;d&gt; 1 < 2</ul><div><div>e<br>f"
    assert extract_page_text(page, weights) == "A\nb\nc &amp; 🎬 <d> 1 < 2\ne\nf"


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == kind.endswith("words") for (_, kind), weight in weights.items()
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#!-?pa",
                "nav",
                "article",
                "script",
                "<!--",
                "h1",
                "main",
                "9" * 5_000,
            ]
        )
    )
)
def test_arbitrary_input_yields_normalized_whitespace(weights, fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments), weights).split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>a ", "<!--", "<a b='", "<script ", "<i></b>", "<p " + "a" * 30, "<", "&#1"],
)
def test_malformed_markup_is_parsed_in_linear_time(weights, unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000, weights)
    assert time.process_time() - start_time < 5


def test_learns_content_boundaries_from_labelled_pages(spark):
    rng = random.Random(0)

    def generate_labelled_page():
        content, quote = (" ".join(generate_words(rng, n_words)) for n_words in (40, 3))
        page = f"<div><p>{content}</p><blockquote>{quote}</blockquote></div>"
        return page, page.index(content), page.index("</p>")

    examples = [
        *(generate_labelled_page() for _ in range(400)),
        (None, 0, 1),
        ("<p>x", None, 1),
    ]
    fitted_weights = fit_weights(
        create_df(spark, "html string, content_start int, content_end int", examples)
    )
    page, start, end = generate_labelled_page()
    assert (
        extract_page_text(page, fitted_weights)
        == page[start:end]
        != extract_page_text(page, weights_from_counts({}))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 300_000 + "🎬"
    text_by_page = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "bare  text": "bare text",
        f"<main>{long_text}": long_text,
    }
    for rows in (
        [],
        [(page_id, page) for page in text_by_page for page_id in (None, 1, 1)],
    ):
        pages_df = with_colliding_columns(
            create_df(spark, "page_id bigint, html string", rows)
        ).selectExpr("*", "1 AS text")
        extracted_df = extract_main_text(
            pages_df, fit_weights(label_by_markup(pages_df))
        )
        expected = [
            (page_id, text_by_page[page], len(text_by_page[page]))
            for page_id, page in rows
        ]
        assert_rows_equal(extracted_df.select("page_id", "text", "n_chars"), expected)


def test_query_extracts_articles_without_shuffle(spark, sample):
    pages = pq.read_table(f"{sample.folder}/pages.parquet").to_pylist()
    result_df = queries.main_texts(spark, sample.folder)
    assert (
        get_schema_ddl(result_df)
        == "page_id bigint, url string, text string, n_chars bigint"
    )
    assert "Exchange" not in get_query_plan(result_df)
    page_texts = ((page, extract_article_text(page["html"])) for page in pages)
    assert_rows_equal(
        result_df,
        [(page["page_id"], page["url"], text, len(text)) for page, text in page_texts],
    )


def test_weights_generalize_to_unseen_pages_without_article_tags(weights, sample):
    pages = pq.read_table(f"{sample.folder}/pages.parquet")["html"].to_pylist()
    n_correct = sum(
        extract_page_text(page.replace("article>", "div>"), weights)
        == extract_article_text(page)
        for page in pages
    )
    assert n_correct >= 0.98 * len(pages)
