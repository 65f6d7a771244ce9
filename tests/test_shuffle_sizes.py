"""Tests that searches over a large request log shuffle few, narrow rows. Titles and typos are synthetic."""

import random

import pytest
from creditroll.operators.assistance import suggest_spelling
from creditroll.operators.index import build_index, search_documents
from creditroll.operators.repairs import rescue_missing_titles
from tests.support import assert_rows_equal, films_of, create_df, measure_shuffle

TITLES = [
    "".join(random.Random(seed).sample("abcdefghijklmnopqrstuvwxyz", 15))
    for seed in range(100)
]
MISSPELLED_TITLES = [title[1:7] + title[8] + title[7] + title[9:] for title in TITLES]
ROWS_PER_SEARCH = 40


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def title_searches(spark, texts):
    rows = [
        (request_id, "title", text, text) for request_id, text in enumerate(texts, 1)
    ]
    return create_df(
        spark, "request_id bigint, field string, value string, query_text string", rows
    )


def test_spelling_suggestions_shuffle_few_rows_per_search(unbroadcast):
    vocabulary_df = create_df(
        unbroadcast,
        "field string, term string, df bigint",
        [("title", title, 1) for title in TITLES],
    )
    result_df = suggest_spelling(
        vocabulary_df, title_searches(unbroadcast, MISSPELLED_TITLES)
    )
    assert measure_shuffle(result_df)[0] < ROWS_PER_SEARCH * len(MISSPELLED_TITLES)
    assert_rows_equal(
        result_df.collect(),
        [
            ("title", *pair, 2, 1)
            for pair in zip(MISSPELLED_TITLES, TITLES, strict=True)
        ],
    )


def test_fuzzy_title_matching_shuffles_few_rows_per_request(unbroadcast):
    films = [
        (page_id, title, "{{Infobox film\n| director = Al\n}}")
        for page_id, title in enumerate(TITLES)
    ]
    requests_df = create_df(
        unbroadcast, "request_id bigint, title string", enumerate(MISSPELLED_TITLES)
    )
    result_df = rescue_missing_titles(
        requests_df,
        create_df(unbroadcast, "page_id bigint, title string, text string", films),
    )
    assert measure_shuffle(result_df)[0] < ROWS_PER_SEARCH * len(MISSPELLED_TITLES)
    assert_rows_equal(
        result_df.collect(),
        [(i, i, title, "title", 2) for i, title in enumerate(TITLES)],
    )
