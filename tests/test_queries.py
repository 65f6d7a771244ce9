"""Tests comparing each exact query with its brute-force implementation and, where available, its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from creditroll.queries import sql
from creditroll.queries.listing import QUERIES
from creditroll.sources.tables import SCHEMAS
from tests.brute_force import get_expectations
from tests.support import assert_rows_equal, collect_rows, get_schema_ddl

EXACT_EXPECTATIONS = get_expectations()
SESSION_FIXTURE_BY_DATASET = {"tiny": "spark", "odd": "cluster_like", "empty": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield (schema, rows) futures for the selected tests. Planning dominates on tiny tables, so queries run concurrently."""

    def run_query(name, session, tables):
        result_df = QUERIES[name](session, tables.folder)
        return get_schema_ddl(result_df), collect_rows(result_df)

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            (data, name): pool.submit(
                run_query,
                name,
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[data]),
                request.getfixturevalue(data),
            )
            for data, name in dict.fromkeys(
                (params["data"], params["name"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_EXPECTATIONS)
@pytest.mark.parametrize("data", ["tiny", "odd"])
def test_matches_brute_force(results, request, data, name):
    expected_schema, compute_expected = EXACT_EXPECTATIONS[name]
    actual_schema, rows = results[data, name].result()
    assert actual_schema == expected_schema
    assert_rows_equal(rows, compute_expected(request.getfixturevalue(data)))
    assert (
        rows or data == "tiny"
    ), "the odd tables should give every query something to return"


@pytest.mark.parametrize("name", [name for name in sql.names() if name in QUERIES])
@pytest.mark.parametrize("data", ["tiny"])
def test_matches_sql(results, tiny, data, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{tiny.folder}/{table}.parquet").create_view(table)
        assert_rows_equal(
            results[data, name].result()[1],
            conn.sql(sql.build_statement(name)).fetchall(),
        )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_tables_return_no_rows_or_zero_counts(results, data, name):
    _, rows = results[data, name].result()
    assert len(rows) == {
        "count_films": 1,
        "role_coverage": 8,
        "approx_distinct_terms": 1,
    }.get(name, 0)
    assert all(
        value == 0 for row in rows for value in row if not isinstance(value, str)
    )
