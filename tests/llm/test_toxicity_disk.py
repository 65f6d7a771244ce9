"""Tests that toxicity fitting and scoring keep peak disk usage low. All texts and labels are synthetic."""

import random
import time
from pathlib import Path

import pytest

from creditroll.llm import gram_weights, toxicity
from creditroll.plans.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from tests.llm.test_gram_weights import DOC_SCHEMA, WEIGHTS, WORDS, make_weights_df
from tests.support import assert_rows_equal, create_df, collect_rows, measure_shuffle

TEXTS = [" ".join(random.Random(seed).choices(WORDS, k=1_000)) for seed in range(40)]


@pytest.fixture
def session(spark, tmp_path):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    return isolated_session


def make_joined_weights(spark):
    return gram_weights.NGramWeights(
        make_weights_df(spark), toxicity._extract_unigrams, 20
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_scores_are_joined_to_ids_without_shuffling_texts(session):
    model = toxicity.ToxicityModel(
        toxicity.KneserNeyPair(None, (1, 1), None, None),
        make_joined_weights(session),
        cut=1.0,
    )
    docs_df = materialize(
        create_df(session, DOC_SCHEMA, enumerate([*TEXTS, "dolt"])), "docs"
    )
    scored_df = toxicity.score_toxicity(docs_df, model).selectExpr(
        "doc_id", "doc_id % 4 AS fold", "score", "predicted"
    )
    assert measure_shuffle(scored_df)[1] < sum(map(len, TEXTS)) / 10
    assert_rows_equal(
        scored_df.filter("predicted = 1").select("doc_id"), [(len(TEXTS),)]
    )


def test_batched_scoring_preserves_rows_and_cleans_up_intermediate_files(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(gram_weights, "_JOINED_PER_PORTION", 30)
    texts = [*TEXTS, TEXTS[0], "", None]
    weights = make_joined_weights(session)
    files_before = list_shuffle_files(session)
    conf_before = session.conf.getAll
    means_df = weights.means(create_df(session, DOC_SCHEMA, enumerate(texts)))
    deadline = time.monotonic() + 10
    while list_shuffle_files(session) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(session) - files_before
    assert [path.name.rsplit("-", 1)[0] for path in tmp_path.glob("*/*")] == [
        "weight-means"
    ] * 3
    assert session.conf.getAll == conf_before
    expected = [
        sum(WEIGHTS.get(word, 0) for word in text.split()) / 1_000 if text else None
        for text in texts
    ]
    assert_rows_equal(means_df.select("row.doc_id", "mean"), enumerate(expected))


def test_batched_bigram_counts_match_single_pass(session):
    examples_df = create_df(
        session,
        "label int, text string",
        [(n % 2, text) for n, text in enumerate(TEXTS)],
    )
    results = []
    for n_occurrences in (0, 10**9):
        with scratch_folder(session, "counts") as folder:
            results.append(
                collect_rows(
                    toxicity._build_bigram_table(
                        examples_df, n_occurrences, (20, 20), folder
                    )
                )
            )
            batch_sizes = [
                session.read.parquet(str(path)).count()
                for path in Path(folder).iterdir()
            ]
    assert_rows_equal(*results)
    assert max(batch_sizes) < 0.4 * sum(batch_sizes)


def test_fit_cleans_up_labelled_texts_and_raw_bigrams(session, tmp_path):
    docs_df = create_df(session, DOC_SCHEMA, enumerate(TEXTS))
    model = toxicity.fit_toxicity(
        docs_df, session.range(len(TEXTS)).selectExpr("id AS doc_id", "0 AS toxic")
    )
    assert not [*tmp_path.rglob("labelled-texts*"), *tmp_path.rglob("bigrams*")]
    assert model.pair.tokens.count() == len(WORDS) > model.pair.bigrams.count() > 0
