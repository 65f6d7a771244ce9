import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from creditroll.llm import mixing, queries
from creditroll.llm.mixing import (
    flag_sampled_rows,
    fit_sampling_plan,
    compute_tempered_targets,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_rows_equal, create_df, get_query_plan, collect_rows

SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.55, "de": 0.45},
    "topic": {"0": 0.5, "1": 0.25, "2": 0.25},
}


@pytest.fixture(scope="module")
def docs(cluster_like):
    """Return a skewed corpus in which two thirds of the rows are web documents, most of them in English."""
    df = cluster_like.range(120_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 6 < 4 THEN 'web' WHEN id % 6 = 4 THEN 'books' WHEN id % 12 = 5 THEN 'news' END AS source",
        "if(pmod(hash(id), 10) < if(id % 6 < 4, 8, 4), 'en', 'de') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "nullif(pmod(hash(id, 2), 200), 7) AS n_tokens",
    )
    return with_colliding_columns(df)


def test_sample_matches_all_target_shares(docs):
    plan = fit_sampling_plan(docs, TARGETS, token_share=0.4)
    sampled_df = mixing.sample(docs, plan)
    total_tokens, sampled_tokens = (
        df.agg(F.sum("n_tokens")).first()[0] for df in (docs, sampled_df)
    )
    assert plan.converged
    assert plan.rates.max() == 1
    assert plan.expected_tokens == pytest.approx(0.4 * total_tokens, rel=1e-4)
    assert sampled_tokens == pytest.approx(0.4 * total_tokens, rel=0.02)
    for column, target_shares in TARGETS.items():
        assert plan.expected_shares[column] == pytest.approx(
            {None: 0} | target_shares, abs=1e-4
        )
        tokens_by_value = dict(
            collect_rows(sampled_df.groupBy(col(column).cast("string")).sum("n_tokens"))
        )
        assert all(
            tokens_by_value[value] / sampled_tokens
            == pytest.approx(target_shares[value], abs=0.01)
            for value in target_shares
            if value
        )
    assert sampled_df.columns == docs.columns
    assert "hashpartitioning" not in get_query_plan(sampled_df)


def test_raking_preserves_odds_ratio_between_columns(spark):
    rows = [
        (1, "a", "x", 400),
        (2, "a", "y", 100),
        (3, "b", "x", 200),
        (4, "b", "y", 300),
    ]
    df = create_df(spark, SCHEMA, rows)
    plan = fit_sampling_plan(
        df, {"source": {"a": 1, "b": 2}, "lang": {"x": 1, "y": 1}}, token_share=0.1
    )
    ax, ay, bx, by = (
        rate
        for _, rate in sorted(
            collect_rows(flag_sampled_rows(df, plan).select("doc_id", "probability"))
        )
    )
    assert ax * by == pytest.approx(ay * bx)
    assert (400 * ax + 100 * ay, 400 * ax + 200 * bx) == pytest.approx(
        (100 / 3, 50), rel=1e-4
    )


def test_sample_depends_on_seed_but_not_partitioning(docs):
    plan = fit_sampling_plan(docs, TARGETS, 0.2)
    subset_df = docs.filter("doc_id < 2000")
    sampled_ids = collect_rows(mixing.sample(subset_df, plan).select("doc_id"))
    assert_rows_equal(
        flag_sampled_rows(subset_df.repartition(7), plan)
        .filter("sampled")
        .select("doc_id"),
        sampled_ids,
    )
    assert set(
        collect_rows(mixing.sample(subset_df, plan, seed=1).select("doc_id"))
    ) != set(sampled_ids)


def test_handles_rare_missing_and_unlisted_values(spark):
    rows = [
        (1, "big", "x", 900),
        (None, "small", "x", 50),
        (None, "small", "x", 50),
        (2, "other", "x", 9),
    ]
    df = create_df(spark, SCHEMA, [*rows, (3, None, None, None)])
    plan = fit_sampling_plan(
        df, {"source": {"big": 1, "small": 1, "absent": 5}}, token_share=1
    )
    assert_rows_equal(
        flag_sampled_rows(df, plan).select("probability"),
        [(1 / 9,), (1.0,), (1.0,), (0.0,), (0.0,)],
    )


def test_infeasible_targets_do_not_converge(spark):
    df = create_df(spark, SCHEMA, [(1, "a", "x", 10), (2, "b", "y", 10)])
    assert not fit_sampling_plan(
        df, {"source": {"a": 9, "b": 1}, "lang": {"x": 1, "y": 9}}
    ).converged


def test_tempered_targets_upweight_rare_values_up_to_max_boost(spark):
    rows = [
        (1, "a", "x", 1_000),
        (2, "b", "x", 250),
        (3, "c", "x", 2),
        (4, "d", "x", 1),
        (5, None, "x", 3),
    ]
    targets = compute_tempered_targets(
        create_df(spark, SCHEMA, rows), ["source"], exponent=0.5, max_boost=3, n_named=3
    )
    assert targets == {"source": {"a": 1_000, "b": 500, "c": 6, None: 12}}


def test_balanced_plan_upweights_long_tail_sources_and_languages(spark):
    long_tail_rows = [(i, f"s{i}", f"l{i}", 10) for i in range(1_500)]
    df = create_df(
        spark, SCHEMA, [(-1, "big", "x", 5_000), *long_tail_rows]
    ).withColumn("topic", lit("general"))
    plan = queries.fit_balanced_sampling_plan(df)
    rates = dict(
        collect_rows(flag_sampled_rows(df, plan).select("source", "probability"))
    )
    assert plan.converged
    assert plan.targets["source"].keys() == {None, *rates}
    assert [rates[source] for _, source, *_ in long_tail_rows] == pytest.approx(
        [2 * rates["big"]] * len(long_tail_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", "x", 0)]])
def test_corpus_without_tokens_returns_empty_sample(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    assert (
        mixing.sample(
            df, fit_sampling_plan(df, compute_tempered_targets(df, ["source", "lang"]))
        ).count()
        == 0
    )


def test_query_samples_half_of_tokens(spark, sample):
    result_df = queries.source_mix(spark, sample.folder)
    n_rows, expected_token_share, n_topics = result_df.selectExpr(
        "count(*)",
        "sum(probability * n_tokens) / sum(n_tokens)",
        "count(DISTINCT topic)",
    ).first()
    assert n_rows == spark.read.parquet(f"{sample.folder}/documents.parquet").count()
    assert expected_token_share == pytest.approx(0.5, abs=1e-4)
    assert n_topics > 1
