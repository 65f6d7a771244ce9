"""Tests that facet counting prunes people who cannot reach the top k. Films and names are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from creditroll.operators.index import SearchIndex, count_terms
from creditroll.operators.search import search_facets
from creditroll.plans.scratch import materialize
from tests.support import assert_rows_equal, create_df, measure_shuffle


def run_search_facets(spark, postings, matches, per_field):
    postings = create_df(spark, "field string, term string, page_id bigint", postings)
    index = SearchIndex(
        None, postings, materialize(count_terms(postings), "term-stats"), None
    )
    return search_facets(
        index, create_df(spark, "query_id bigint, page_id bigint", matches), per_field
    )


def brute_force_facets(postings, matches, per_field):
    people_by_page = defaultdict(list)
    counts = defaultdict(Counter)
    for field, term, page_id in postings:
        if field != "title" and page_id is not None:
            people_by_page[page_id].append((field, term))
    for query_id, page_id in matches:
        for field, term in people_by_page[page_id]:
            counts[query_id, field][term] += 1
    return [
        (*group_key, rank, *facet)
        for group_key, term_counts in counts.items()
        for rank, facet in enumerate(
            sorted(term_counts.items(), key=lambda item: (-item[1], item[0]))[
                :per_field
            ],
            1,
        )
    ]


def test_broad_searches_prune_low_frequency_terms(spark):
    frequent_postings = [
        ("movie_cast", f"star {page_id % 10}", page_id) for page_id in range(100)
    ]
    rare_postings = [
        ("movie_cast", f"extra {page_id} {n}", page_id)
        for page_id in range(100)
        for n in range(20)
    ]
    matches = [
        (query_id, page_id)
        for query_id in range(50)
        for page_id in range(100)
        if page_id != query_id
    ]
    result_df = run_search_facets(spark, frequent_postings + rare_postings, matches, 10)
    assert measure_shuffle(result_df)[0] < 50 * len(rare_postings) / 5
    assert_rows_equal(
        result_df.collect(),
        brute_force_facets(frequent_postings + rare_postings, matches, 10),
    )


@pytest.mark.parametrize("per_field", [1, 3])
def test_ranking_matches_brute_force_for_ties_narrow_searches_and_edge_cases(
    cluster_like, per_field
):
    rng = random.Random(0)
    fields = ("title", "director", "movie_cast", "movie_cast")
    postings = [
        (field, f"name {rng.randrange(60)}", page_id)
        for page_id in range(200)
        for field in fields
    ]
    postings += [
        *postings[:8],
        ("director", "", 1),
        ("director", "no film", None),
        ("producer", "alone", 2),
    ]
    postings += [
        ("screenplay", term, page_id)
        for term, n_films in (("a", 2), ("z", 50))
        for page_id in range(n_films)
    ]
    match_counts = {None: 100, 1: 200, 2: 60, 3: 10, 4: 1}
    matches = [
        (query_id, page_id)
        for query_id, count in match_counts.items()
        for page_id in rng.sample(range(200), count)
    ]
    matches += [(5, 0), (5, 1), (6, None), (7, 999)]
    assert_rows_equal(
        run_search_facets(cluster_like, postings, matches, per_field),
        brute_force_facets(postings, matches, per_field),
    )
