"""Tests for joining labels to texts with minimal shuffling. All texts and labels are synthetic."""

import pytest

from creditroll.llm import key_filter, originals, toxicity
from creditroll.plans.scratch import materialize
from tests.support import assert_rows_equal, create_df, get_query_plan, measure_shuffle

DOC_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"


def test_label_join_does_not_shuffle_non_toxic_texts(cluster_like, monkeypatch):
    shuffle_bytes = []

    def materialize_spy(df, purpose, folder):
        if "hashpartitioning" in get_query_plan(df):
            shuffle_bytes.append(measure_shuffle(df)[1])
        return materialize(df, purpose, folder)

    for module in (toxicity, originals):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    rows = [
        (0, "dolt", 1),
        *((doc_id, "fine day " * 1_000, 0) for doc_id in range(1, 20)),
    ]
    docs_df = create_df(
        cluster_like, DOC_SCHEMA, [(doc_id, text) for doc_id, text, _ in rows]
    )
    labels_df = create_df(
        cluster_like, LABEL_SCHEMA, [(doc_id, label) for doc_id, _, label in rows]
    )
    assert_rows_equal(
        toxicity._join_labels(docs_df, labels_df).select("doc_id", "text", "label"),
        rows,
    )
    assert 0 < sum(shuffle_bytes) < len(rows[-1][1])


@pytest.mark.parametrize("filter_words", [4, 2**20])
def test_label_join_matches_inner_join_with_edge_cases_and_saturated_filters(
    cluster_like, monkeypatch, filter_words
):
    monkeypatch.setattr(key_filter, "_WORDS", filter_words)
    docs = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    docs += [
        docs[0],
        docs[1],
        (1, "another"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (10, " "),
    ]
    labels = {doc_id: int(doc_id % 10 == 0) for doc_id in [*range(100), 999]}
    labels_df = create_df(cluster_like, LABEL_SCHEMA, [*labels.items(), (None, 0)])
    joined_df = toxicity._join_labels(
        create_df(cluster_like, DOC_SCHEMA, docs), labels_df
    )
    expected = [
        (doc_id, text, labels[doc_id])
        for doc_id, text in docs
        if doc_id in labels and (text or "").strip()
    ]
    assert_rows_equal(joined_df.select("doc_id", "text", "label"), expected)
