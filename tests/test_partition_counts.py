"""Tests that partition count, rather than partition size, grows with matching postings. Films are synthetic."""

from creditroll.operators.index import build_index, search_documents
from creditroll.operators.search import match_boolean
from creditroll.plans import sizing
from tests.support import assert_rows_equal, films_of


def test_boolean_match_partition_count_scales_with_postings(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_ROWS_PER_PARTITION", 10, raising=False)
    n_films = 20 * spark.sparkContext.defaultParallelism
    index = build_index(
        search_documents(
            films_of(spark, [(f"Red {n % 7}", "director=Al") for n in range(n_films)])
        )
    )
    clause_df = spark.sql(
        """SELECT 1L AS query_id, 1L AS clause_id, 'must' AS occur, 'prefix' AS kind, 'title' AS field,
        'red' AS value, '' AS value_to, true AS include_lo, true AS include_hi, 0 AS max_edits, 1D AS boost"""
    )
    result_df = match_boolean(index, clause_df)
    assert result_df.rdd.getNumPartitions() == n_films // 10
    assert_rows_equal(
        result_df, [(1, page_id, 1.0) for page_id in range(1, n_films + 1)]
    )
    assert_rows_equal(match_boolean(index, clause_df.limit(0)), [])
