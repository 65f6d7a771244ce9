"""Exact token statistics from a histogram of encoded lengths.

Document counts are aggregated by length on the map side, so only the histogram is shuffled. Its suffix sums give
totals, quantiles and the effect of any context limit without rescanning the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditroll.plans.ordering import LAST, SUM, with_sliced_running_aggregates
from creditroll.plans.scratch import materialize


def _truncated_token_total(limit_col: str) -> str:
    return f"total_tokens - tokens_longer + {limit_col} * docs_longer"


def compute_length_histogram(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value. Length 0 is always included, even for empty input.

    ==============================  ===========================================================================
    ``n_tokens, n_docs``            a length and its document count; nulls count as 0, and duplicates are kept
    ``next_length``                 the next greater length, or null
    ``docs_longer, tokens_longer``  the number of longer documents and their total token count
    ``total_docs, total_tokens``    corpus-wide totals
    ``quantile``                    the fraction of documents of at most this length; null for an empty corpus
    ``truncated_tokens``            total tokens with every document truncated to this length; each additional
                                    token of context adds ``docs_longer``, up to ``next_length``
    ==============================  ===========================================================================
    """
    lengths = docs.selectExpr(
        "greatest(bigint(n_tokens), 0L) AS n_tokens", "1L AS n_docs"
    )
    zero_row = docs.sparkSession.sql("SELECT 0L, 0L")
    histogram = materialize(
        lengths.union(zero_row)
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs")),
        "lengths",
    )
    total_docs, total_tokens = histogram.selectExpr(
        "sum(n_docs)", "sum(n_docs * n_tokens)"
    ).first()
    suffix_sums = with_sliced_running_aggregates(
        histogram,
        [],
        ["n_tokens DESC"],
        next_length=(LAST, "n_tokens"),
        docs_longer=(SUM, "n_docs"),
        tokens_longer=(SUM, "n_docs * n_tokens"),
    )
    return suffix_sums.selectExpr(
        "*", f"{total_docs}L AS total_docs", f"{total_tokens}L AS total_tokens"
    ).selectExpr(
        "*",
        "try_divide(total_docs - docs_longer, total_docs) AS quantile",
        f"{_truncated_token_total('n_tokens')} AS truncated_tokens",
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``context_limit, kept_tokens, lost_tokens, cut_docs`` for each context limit in ``limits``."""
    if min(limits, default=0) < 0:
        raise ValueError("A context limit cannot be negative.")
    limits_in_bin = "filter(limits, l -> l >= n_tokens AND (next_length IS NULL OR l < next_length))"
    return (
        histogram.withColumn("limits", lit(list(limits)).cast("array<bigint>"))
        .selectExpr("*", f"explode({limits_in_bin}) AS context_limit")
        .selectExpr("*", f"{_truncated_token_total('context_limit')} AS kept_tokens")
        .selectExpr(
            "context_limit",
            "kept_tokens",
            "total_tokens - kept_tokens AS lost_tokens",
            "docs_longer AS cut_docs",
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return ``share, n_tokens``: each quantile and its nearest-rank document length. An empty corpus has no rows."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("A share must lie between 0 and 1.")
    docs_above_rank = (
        "total_docs - greatest(ceil(cast(s AS decimal(13, 12)) * total_docs), 1)"
    )
    quantiles_in_bin = f"filter(shares, s -> {docs_above_rank} BETWEEN docs_longer AND docs_longer + n_docs - 1)"
    with_quantiles = histogram.withColumn(
        "shares", lit(list(quantiles)).cast("array<double>")
    )
    return with_quantiles.selectExpr(
        f"explode({quantiles_in_bin}) AS share", "n_tokens"
    )
