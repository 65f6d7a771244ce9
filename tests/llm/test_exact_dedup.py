from collections import defaultdict

import pytest

from creditroll.llm import queries, sql
from creditroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from creditroll.llm.key_filter import BloomFilter
from tests.llm.corpus import ascii_lower, documents, generate_mixed_texts
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    get_schema_ddl,
)

SAME_PREFIX_AND_LENGTH_TEXTS = ["x" * 100 + "a", "X" * 100 + "b", "X" * 100 + "A"]
TEXTS = [
    *generate_mixed_texts(),
    *generate_mixed_texts()[::3],
    *SAME_PREFIX_AND_LENGTH_TEXTS,
    "É",
    "é",
    *["Hot"] * 70,
]
ROWS = [
    *enumerate(TEXTS),
    (None, "one"),
    (None, "only null ids"),
    (None, "Only null IDs"),
    *[(-1, "repeated")] * 3,
]


def expected_duplicate_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return {
        text: (ids, max((doc_id for doc_id in ids if doc_id is not None), default=None))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("prefix_chars", [1, 64])
def test_assigns_every_row_to_its_duplicate_group(cluster_like, prefix_chars):
    result = find_exact_duplicates(
        documents(cluster_like, ROWS), ["digest", "kept"], prefix_chars
    )
    assert_rows_equal(
        result,
        [
            (doc_id, keep_id, len(ids), doc_id == keep_id, "own")
            for ids, keep_id in expected_duplicate_groups().values()
            for doc_id in ids
        ],
    )


def test_keeps_one_unmodified_row_per_text(cluster_like):
    docs = documents(cluster_like, ROWS)
    deduplicated_rows = collect_rows(drop_exact_duplicates(docs))
    assert set(deduplicated_rows) <= set(collect_rows(docs))
    assert_rows_equal(
        [(row[0], ascii_lower(row[1])) for row in deduplicated_rows],
        [(keep_id, text) for text, (_, keep_id) in expected_duplicate_groups().items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, tiny, run_sql):
    result = queries.exact_duplicates(spark, tiny.folder)
    assert (
        get_schema_ddl(result)
        == "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    )
    assert_rows_equal(result, run_sql(sql.EXACT_DUPLICATES))
    assert "Python" not in get_query_plan(
        drop_exact_duplicates(spark.read.parquet(f"{tiny.folder}/documents.parquet"))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    members_df = df.filter("key % 10 = 0 OR key IS NULL")
    bloom_filter = BloomFilter(members_df, "key")
    candidates = set(collect_rows(bloom_filter.possible(df, "key")))
    assert set(collect_rows(members_df)) <= candidates
    assert len(candidates) < 2_020
    assert bloom_filter.impossible(df, "key").count() == 20_000 - len(candidates)
