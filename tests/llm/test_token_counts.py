import math
from fractions import Fraction

import pytest

from creditroll.llm import bpe
from creditroll.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from tests.llm.corpus import documents, generate_mixed_texts, with_colliding_columns
from tests.llm.test_bpe import ids_of
from tests.support import assert_rows_equal, create_df

TEXTS = [*generate_mixed_texts(), *["a third of all rows"] * 45]
TOKEN_COUNTS = sorted(len(ids_of(text)) for text in TEXTS)


@pytest.fixture(scope="module")
def histogram(cluster_like, tokenizer):
    docs_df = documents(
        cluster_like, [(i % 50 or None, text) for i, text in enumerate(TEXTS)]
    )
    return compute_length_histogram(bpe.count_tokens(docs_df, tokenizer))


def test_histogram_has_suffix_sums_for_each_length(histogram):
    def build_expected_row(length):
        longer_lengths = [other for other in TOKEN_COUNTS if other > length]
        suffix_stats = (
            min(longer_lengths, default=None),
            len(longer_lengths),
            sum(longer_lengths),
        )
        cumulative_stats = (
            1 - len(longer_lengths) / len(TOKEN_COUNTS),
            sum(min(other, length) for other in TOKEN_COUNTS),
        )
        return (
            length,
            TOKEN_COUNTS.count(length),
            *suffix_stats,
            len(TOKEN_COUNTS),
            sum(TOKEN_COUNTS),
            *cumulative_stats,
        )

    assert_rows_equal(histogram, map(build_expected_row, set(TOKEN_COUNTS)))


def test_computes_truncated_totals_for_every_context_limit(histogram):
    limits = [*range(600), TOKEN_COUNTS[-1], 10**10]
    retained_tokens = {
        limit: sum(min(length, limit) for length in TOKEN_COUNTS) for limit in limits
    }
    assert_rows_equal(
        compute_truncated_totals(histogram, limits),
        [
            (
                limit,
                n,
                sum(TOKEN_COUNTS) - n,
                sum(length > limit for length in TOKEN_COUNTS),
            )
            for limit, n in retained_tokens.items()
        ],
    )


def test_quantiles_are_exact(histogram):
    ranks = {
        percent / 100: max(math.ceil(Fraction(percent, 100) * len(TOKEN_COUNTS)), 1)
        for percent in range(101)
    }
    assert_rows_equal(
        compute_length_quantiles(histogram, list(ranks)),
        [(quantile, TOKEN_COUNTS[rank - 1]) for quantile, rank in ranks.items()],
    )


def test_null_length_is_treated_as_zero(spark):
    histogram = compute_length_histogram(
        with_colliding_columns(create_df(spark, "n_tokens int", [(None,), (9,)]))
    )
    assert_rows_equal(histogram.select("n_tokens", "n_docs"), [(0, 1), (9, 1)])


def test_empty_corpus_has_zero_totals_and_no_quantiles(spark):
    histogram = compute_length_histogram(create_df(spark, "n_tokens bigint", []))
    assert_rows_equal(compute_truncated_totals(histogram, [8]), [(8, 0, 0, 0)])
    assert_rows_equal(compute_length_quantiles(histogram, [0.5]), [])


def test_rejects_out_of_range_arguments(histogram):
    with pytest.raises(ValueError, match="negative"):
        compute_truncated_totals(histogram, [-1])
    with pytest.raises(ValueError, match="between"):
        compute_length_quantiles(histogram, [1.5])
