"""Tests for scoring when the weight table exceeds the broadcast limit. All texts and weights are synthetic."""

import random

import pyarrow as pa

from creditroll.llm import toxicity
from creditroll.llm.gram_weights import NGramWeights
from tests.support import assert_rows_equal, create_df, measure_shuffle

WORDS = [f"w{i}" for i in range(1_000)]
WEIGHTS = {word: i / 1_000 for i, word in enumerate(WORDS[:100])} | {"dolt": 50.0}
DOC_SCHEMA = "doc_id bigint, text string"


def make_weights_df(spark):
    unigrams = toxicity._extract_unigrams(pa.array(list(WEIGHTS)))
    rows = zip(
        unigrams.keys[unigrams.codes[0]].tolist(),
        WEIGHTS.values(),
        range(len(WEIGHTS), 0, -1),
        strict=True,
    )
    return create_df(spark, "key bigint, weight double, uses bigint", rows)


def test_weight_join_does_not_shuffle_non_toxic_texts(cluster_like):
    rng = random.Random(0)
    non_toxic_rows = [
        (doc_id, " ".join(rng.choices(WORDS, k=1_000))) for doc_id in range(100)
    ]
    non_toxic_rows += [non_toxic_rows[0], (None, "w1"), (100, None), (101, "")]
    docs_df = create_df(
        cluster_like,
        DOC_SCHEMA,
        [*non_toxic_rows, (200, "w1 dolt"), (200, "w1 dolt"), (0, "dolt")],
    )
    weights = NGramWeights(
        make_weights_df(cluster_like), toxicity._extract_unigrams, 20
    )
    model = toxicity.ToxicityModel(
        toxicity.KneserNeyPair(None, (1, 1), None, None), weights, cut=1.0
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert measure_shuffle(filtered_df)[1] < len(non_toxic_rows[0][1])
    assert_rows_equal(filtered_df.collect(), non_toxic_rows)


def test_broadcast_weights_are_collected_in_batches(spark, monkeypatch):
    weights_df = make_weights_df(spark).union(
        spark.range(700_000).selectExpr("xxhash64(id)", "1D", "1L")
    )
    original_to_arrow = type(weights_df).toArrow
    batch_sizes = []

    def to_arrow_spy(df):
        batch = original_to_arrow(df)
        batch_sizes.append(len(batch))
        return batch

    monkeypatch.setattr(type(weights_df), "toArrow", to_arrow_spy)
    weights = NGramWeights(weights_df, toxicity._extract_unigrams, 2**20)
    assert max(batch_sizes) < 300_000 < 700_000 < sum(batch_sizes)
    assert_rows_equal(
        weights.means(create_df(spark, DOC_SCHEMA, enumerate(WEIGHTS))).select(
            "row.text", "mean"
        ),
        WEIGHTS.items(),
    )
