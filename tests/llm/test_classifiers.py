"""Tests for the quality and toxicity classifiers. All low-quality and toxic texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditroll.llm import quality, queries, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_prose
from tests.support import assert_rows_equal, create_df, collect_rows, get_schema_ddl

N_DOCS, N_LABELLED = 900, 600
PAIR_SCHEMA = "better_id bigint, worse_id bigint"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 5_000),
    (None, "no id"),
    (6_000, "twice"),
    (6_000, "twice"),
]


def make_labels_df(spark, column, label_fn):
    rows = [(doc_id, label_fn(doc_id)) for doc_id in range(N_LABELLED)]
    invalid_rows = [(None, 1), (5_000, None), (9_999, 1), (6_000, 7)]
    return create_df(
        spark, f"doc_id int, {column} int", [*rows, *rows[:5], *invalid_rows]
    )


def is_good(doc_id):
    return int(doc_id % 5 > 0)


def is_toxic(doc_id):
    return int(doc_id % 6 == 0)


def held_out_accuracy(rows, label_fn):
    return np.mean(
        [
            row[-1] == label_fn(row[0])
            for row in rows
            if row[0] in range(N_LABELLED, N_DOCS)
        ]
    )


@pytest.fixture(scope="module")
def graded_docs(spark):
    rng = random.Random(0)
    corruption_fns = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 40,
        " | ".join,
    ]
    texts = (generate_prose(rng, rng.randint(20, 300)) for _ in range(N_DOCS))
    rows = [
        (doc_id, text if is_good(doc_id) else rng.choice(corruption_fns)(text))
        for doc_id, text in enumerate(texts)
    ]
    return documents(
        spark, [*rows, *EDGE_CASE_ROWS, (7_000, generate_prose(rng, 200_000))]
    )


@pytest.fixture(scope="module")
def ranker(spark, graded_docs):
    return quality.fit_ranker(
        graded_docs,
        quality.sample_preference_pairs(make_labels_df(spark, "quality", is_good)),
    )


def test_predicts_quality_for_unlabelled_documents(spark, graded_docs, ranker):
    scored = collect_rows(
        quality.score_quality(
            graded_docs, ranker, make_labels_df(spark, "quality", is_good)
        )
    )
    assert len(scored) == graded_docs.count()
    assert held_out_accuracy(scored, is_good) >= 0.98
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_quantile_threshold_rejects_expected_fraction(graded_docs, ranker, share):
    scored = sorted(
        collect_rows(
            quality.score_quality(graded_docs, ranker, share).select(
                "strength", "predicted"
            )
        )
    )
    predictions = [predicted for _, predicted in scored]
    assert predictions == sorted(predictions)
    assert share - 0.02 <= predictions.count(0) / len(predictions) <= share


def test_ranker_learns_full_ranking_from_pairwise_preferences(spark):
    rng = random.Random(1)
    noisy_words = (
        [word + "#" * (rng.random() < noise / 100) for word in generate_words(rng, 400)]
        for noise in range(100)
    )
    texts = list(map(" ".join, noisy_words))
    pairs = [
        *(sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(500)),
        (None, 1),
        (2, 777),
    ]
    ranker = quality.fit_ranker(
        documents(spark, enumerate(texts)),
        create_df(spark, PAIR_SCHEMA, pairs),
        max_pairs=400,
    )
    held_out_strengths = ranker.strengths(pa.array(texts[1::2])).to_numpy()
    assert (
        np.corrcoef(held_out_strengths.argsort().argsort(), np.arange(50))[0, 1] < -0.97
    )


@pytest.fixture(scope="module")
def rude_docs(cluster_like):
    rng = random.Random(2)

    def generate_text(doc_id):
        words = [
            *generate_words(rng, rng.randint(30, 200)),
            "go",
            "ta",
            "away",
            "re",
            "go",
        ]
        for _ in range(is_toxic(doc_id) * (1 + len(words) // 40)):
            insult = (
                "go away"
                if doc_id % 12
                else rng.choice(["Dolt!", "NITWIT", "nitwits,", "(nitwitted)"])
            )
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    return documents(
        cluster_like,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(N_DOCS)),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def model(cluster_like, rude_docs):
    labels = make_labels_df(cluster_like, "toxic", is_toxic)
    return toxicity.fit_toxicity(rude_docs, labels, broadcast_grams=1_200)


def predict_above_threshold(model, texts):
    margins = model.margins(documents(model.pair.tokens.sparkSession, enumerate(texts)))
    return [
        margin > model.cut
        for _, margin in sorted(collect_rows(margins.select("row.doc_id", "margin")))
    ]


def test_detects_toxic_words_and_phrases_in_unlabelled_documents(rude_docs, model):
    scored = collect_rows(
        toxicity.score_toxicity(rude_docs, model).select(
            "doc_id", "text", "score", "predicted"
        )
    )
    assert len(scored) == N_DOCS + len(EDGE_CASE_ROWS)
    assert held_out_accuracy(scored, is_toxic) >= 0.99
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    assert {score for _, text, score, _ in scored if not text} == {0.0}
    filtered_df = toxicity.drop_toxic(rude_docs, model)
    assert filtered_df.columns == rude_docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"),
        [(*row[:2], "own") for row in scored if not row[-1]],
    )


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(model):
    benign_text = generate_prose(random.Random(5), 100_000)
    texts = [
        "ta re nitwittery on",
        "ta re brandnewword on",
        benign_text + " dolt ta" * 5_000,
        benign_text,
    ]
    assert predict_above_threshold(model, texts) == [True, False, True, False]


def test_toxic_near_duplicates_do_not_bias_benign_words(cluster_like, rude_docs):
    benign_text = " ".join(f"rare{i}" for i in range(60))
    near_duplicates = [
        (doc_id, f"{benign_text} dolt dolt edit{doc_id}")
        for doc_id in range(10_000, 10_400)
    ]
    labels = make_labels_df(cluster_like, "toxic", is_toxic).union(
        cluster_like.range(10_000, 10_400).selectExpr("*", "1")
    )
    model = toxicity.fit_toxicity(
        rude_docs.union(documents(cluster_like, near_duplicates)), labels
    )
    assert predict_above_threshold(model, [benign_text, near_duplicates[0][1]]) == [
        False,
        True,
    ]


def test_training_examples_exclude_only_near_duplicates_of_retained_texts(cluster_like):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    shared_footer_texts = [
        f"{make_text(start, start + 50)} {make_text(0, 50)}"
        for start in range(100, 2_100, 100)
    ]
    # Each text in the chain is 85% similar to the next, and 71% similar to the one after that.
    chain = [make_text(start, start + 100) for start in range(5_000, 5_040, 8)]
    texts = [*shared_footer_texts, *chain, *[chain[0].upper()] * 30]
    docs = documents(cluster_like, [*enumerate(texts), (0, texts[0]), (-1, chain[0])])
    labels = cluster_like.range(-1, len(texts)).selectExpr(
        "id AS doc_id", "int(id >= 0) AS label"
    )
    assert_rows_equal(
        toxicity._build_training_examples(docs, labels),
        [(0, chain[0]), *((1, text) for text in shared_footer_texts + chain[::2])],
    )


def test_learns_rare_toxic_word_alongside_common_ones(cluster_like, rude_docs):
    rng = random.Random(6)

    def generate_text_with_insult(n_occurrences):
        return " ".join(
            f"{' '.join(generate_words(rng, 120 // n_occurrences))} tölpel"
            for _ in range(n_occurrences)
        )

    rare_word_rows = [
        (doc_id, generate_text_with_insult(4), 1) for doc_id in range(10_000, 10_003)
    ]
    rare_word_rows += [
        (doc_id, generate_text_with_insult(1), 0) for doc_id in range(10_003, 10_008)
    ]
    docs = rude_docs.union(documents(cluster_like, [row[:2] for row in rare_word_rows]))
    labels = create_df(
        cluster_like, "doc_id int, toxic int", [row[::2] for row in rare_word_rows]
    )
    model = toxicity.fit_toxicity(
        docs, labels.union(make_labels_df(cluster_like, "toxic", is_toxic))
    )
    assert predict_above_threshold(
        model, [generate_text_with_insult(4), " ".join(generate_words(rng, 120))]
    ) == [True, False]


def test_learns_toxic_bigram_of_rare_benign_words_in_large_vocabulary(spark):
    rng = random.Random(8)
    common_words = [f"{i:05}" for i in range(21_000)]
    rows = [
        (doc_id, " ".join(rng.sample(common_words, len(common_words))), 0)
        for doc_id in range(50)
    ]

    def pad_phrase(phrase):
        return " ".join(
            [*rng.sample(common_words, 5), phrase, *rng.sample(common_words, 5)]
        )

    rows += [(doc_id, pad_phrase("mud hen"), 1) for doc_id in range(50, 70)]
    rows += [
        (doc_id, f"{pad_phrase('hen')} {pad_phrase('mud')}", 0)
        for doc_id in range(70, 95)
    ]
    labels = create_df(spark, "doc_id int, toxic int", [row[::2] for row in rows])
    model = toxicity.fit_toxicity(documents(spark, [row[:2] for row in rows]), labels)
    scored = toxicity.score_toxicity(
        documents(spark, enumerate(map(pad_phrase, ["mud hen", "hen mud", "new duo"]))),
        model,
    )
    assert_rows_equal(scored.select("doc_id", "predicted"), [(0, 1), (1, 0), (2, 0)])


def test_joined_and_broadcast_weights_produce_same_margins(
    cluster_like, rude_docs, model
):
    broadcast_model = toxicity.fit_toxicity(
        rude_docs, make_labels_df(cluster_like, "toxic", is_toxic)
    )
    joined_margins, broadcast_margins = (
        m.margins(rude_docs).select("row.doc_id", "margin")
        for m in (model, broadcast_model)
    )
    assert model.pair.bigrams.count() > 1_200
    assert_rows_equal(joined_margins, collect_rows(broadcast_margins))


def test_uninformative_toxic_labels_drop_no_documents(spark):
    rng = random.Random(7)
    docs = documents(spark, [(doc_id, generate_prose(rng, 50)) for doc_id in range(12)])
    labels = spark.range(12).selectExpr("id AS doc_id", "int(id > 2) AS toxic")
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() == 12


def test_both_language_models_are_valid_probability_distributions(model):
    model_pair = model.pair
    token_probs = {
        token: probs
        for token, *probs in collect_rows(
            model_pair.tokens.select("token", "p_0", "p_1")
        )
    }
    backoff_weights = {
        context: weights
        for context, *weights in collect_rows(
            model_pair.contexts.select("context", "backoff_0", "backoff_1")
        )
    }
    context_index, token_index = (
        {key: i for i, key in enumerate(keys)}
        for keys in (backoff_weights, token_probs)
    )
    prob_table = np.array([*backoff_weights.values(), (1, 1)])[:, None] * np.array(
        [*token_probs.values(), model_pair.unknown]
    )
    for context, token, *probs in collect_rows(
        model_pair.bigrams.select("context", "token", "p_0", "p_1")
    ):
        prob_table[context_index[context], token_index[token]] = probs
    assert (prob_table > 0).all()
    assert np.allclose(prob_table.sum(axis=1), 1)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
@pytest.mark.parametrize("labels", [[], [(5_004, 1, 0)]])
def test_rejects_nothing_without_low_quality_or_toxic_examples(spark, rows, labels):
    docs = documents(spark, rows)
    labels = create_df(spark, "doc_id bigint, quality int, toxic int", labels)
    scored = quality.score_quality(
        docs, quality.fit_ranker(docs, quality.sample_preference_pairs(labels)), labels
    )
    assert_rows_equal(scored.select("predicted"), [(1,)] * len(rows))
    assert toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, labels)
    ).count() == len(rows)


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_queries_predict_held_out_labels_without_leakage(
    spark, sample, tmp_path, query, column, least
):
    labels = pq.read_table(f"{sample.folder}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row[column]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {column: 1 - row[column]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(
        f"{sample.folder}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")

    result = query(spark, sample.folder)
    assert get_schema_ddl(result).startswith(
        "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = collect_rows(result)
    assert_rows_equal(query(spark, str(tmp_path)), rows)
    assert (
        np.mean(
            [
                row[1] and row[3] == held_out[row[0]]
                for row in rows
                if row[0] in held_out
            ]
        )
        >= least
    )
