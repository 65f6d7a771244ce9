"""Tests comparing sketch-based cardinality estimates with exact counts."""

import pytest

from creditroll.queries import indexing, people
from tests.brute_force.catalogue import build_postings, catalogue
from tests.support import collect_rows


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_terms(spark, tables):
    rows = collect_rows(indexing.approx_distinct_terms(spark, tables.folder))
    assert sorted(row[0] for row in rows) == sorted(
        {"all", *(posting[0] for posting in build_postings(tables))}
    )
    for field, n_postings, approx_terms in rows:
        terms = [
            term
            for posting_field, term, *_ in build_postings(tables)
            if field in ("all", posting_field)
        ]
        assert n_postings == len(terms)
        assert approx_terms == pytest.approx(len(set(terms)), rel=0.05, abs=2)


def test_approx_collaborator_counts(spark, tables):
    films = catalogue(tables)
    rows = collect_rows(people.approx_collaborator_counts(spark, tables.folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (person, len(pages)) for person, pages in films.films_of.items()
    )
    for person, _, estimate in rows:
        assert estimate == pytest.approx(
            len(films.collaborators(person)), rel=0.1, abs=2
        )
