"""Sum the n-gram weights of each text, using a weight table of any size.

The most frequently used weights are broadcast. If some do not fit, a Bloom filter of their keys is broadcast too, and
only n-grams that pass it are joined with the rest of the table. The split point affects cost, never the sums.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from creditroll.llm.arrays import make_arrow_udf, count_pairs, build_list_array
from creditroll.llm.key_filter import BloomFilter, filter_words, might_contain
from creditroll.llm.tables import sanitize_text
from creditroll.plans.scratch import materialize, scratch_folder, short_lived_shuffles

# Each broadcast n-gram takes 16 bytes in every Python worker.
MAX_BROADCAST_NGRAMS = 2**21

_FETCH_BATCH_SIZE = 2**18
# More non-broadcast weights mean more joined n-grams per text. Joining them all takes several times the disk space
# of the texts, so texts are scored in chunks: one per this many non-broadcast weights, up to _MAX_CHUNKS.
_JOINED_PER_PORTION = 2**22
_MAX_CHUNKS = 8


class NGrams(NamedTuple):
    """The ``lengths`` of a batch of texts and, per n-gram type, ``codes`` that index ``keys`` for every position."""

    lengths: np.ndarray
    codes: list[np.ndarray]
    keys: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each position belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def _lookup_weights(
    keys: np.ndarray, sorted_keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weight of each key, or NaN if it is not in ``sorted_keys``."""
    result = np.full(len(keys), np.nan)
    if len(sorted_keys):
        order = np.argsort(keys)
        indices = np.searchsorted(sorted_keys, keys[order]).clip(
            max=len(sorted_keys) - 1
        )
        result[order] = np.where(
            sorted_keys[indices] == keys[order], weights[indices], np.nan
        )
    return result


def _collect_weights(
    weights_df: DataFrame, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and their weights, one key range at a time to avoid holding a second copy."""
    keys = np.empty(n_rows, np.int64)
    weights = np.empty(n_rows)
    offset = 0
    n_ranges = -(-n_rows // _FETCH_BATCH_SIZE)
    for range_idx in range(n_ranges):
        start, stop = (
            2**64 * i // n_ranges - 2**63 for i in (range_idx, range_idx + 1)
        )
        batch = (
            weights_df.filter(f"key BETWEEN {start}L AND {stop - 1}L")
            .select("key", "weight")
            .toArrow()
            .sort_by("key")
        )
        keys[offset : offset + len(batch)], weights[offset : offset + len(batch)] = (
            col.to_numpy() for col in batch.columns
        )
        offset += len(batch)
    return keys, weights


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


class NGramWeights:
    """Scores texts against a materialized ``key, weight, uses`` table. N-grams missing from it have weight 0."""

    def __init__(
        self,
        weights_df: DataFrame,
        extract_ngrams: Callable[[pa.Array], NGrams],
        broadcast_grams: int,
    ) -> None:
        # Pick the broadcast cutoff from a histogram. The hash breaks ties among the many rows with equally low usage.
        priority = expr("ceil(100 * ln(uses + 1 + pmod(xxhash64(key), 64) / 64))")
        histogram = (
            weights_df.groupBy(priority.alias("worth"))
            .count()
            .toArrow()
            .sort_by([("worth", "descending")])
        )
        counts = histogram["count"].to_numpy()
        fits = np.cumsum(counts) <= broadcast_grams
        is_broadcast = priority > int(
            histogram["worth"].to_numpy()[~fits].max(initial=-1)
        )
        broadcast = weights_df.sparkSession.sparkContext.broadcast
        self._sent = broadcast(
            _collect_weights(weights_df.filter(is_broadcast), int(counts[fits].sum()))
        )
        self._rest = (
            None
            if fits.all()
            else weights_df.filter(~is_broadcast).select("key", "weight")
        )
        self._rest_filter = (
            None if self._rest is None else broadcast(filter_words(self._rest))
        )
        self._n_portions = min(
            -(-int(counts[~fits].sum()) // _JOINED_PER_PORTION), _MAX_CHUNKS
        )
        self._grams_of = extract_ngrams
        pa.default_memory_pool().release_unused()

    def _added_up(self) -> Column:
        """Return a struct of a text's broadcast weight ``sum``, its ``length``, and any n-grams to join (``rest``)."""
        broadcast_weights = self._sent
        rest_filter = self._rest_filter
        extract_ngrams = self._grams_of

        def sum_weights(texts: pa.Array) -> pa.Array:
            ngrams = extract_ngrams(texts)
            rows = ngrams.rows()
            weights = _lookup_weights(ngrams.keys, *broadcast_weights.value)
            filled_weights = np.nan_to_num(weights)
            sums = np.bincount(
                rows, sum(filled_weights[codes] for codes in ngrams.codes), len(texts)
            )
            fields = {
                "sum": sums.astype(float),
                "length": ngrams.lengths.astype(np.int64),
            }
            if rest_filter is not None:
                codes = np.concatenate(ngrams.codes)
                positions = np.flatnonzero(
                    (np.isnan(weights) & might_contain(rest_filter.value, ngrams.keys))[
                        codes
                    ]
                )
                rows, codes, counts = count_pairs(
                    np.tile(rows, len(ngrams.codes))[positions], codes[positions]
                )
                key_counts = pa.StructArray.from_arrays(
                    [ngrams.keys[codes], counts], ["key", "count"]
                )
                fields["rest"] = build_list_array(
                    key_counts, np.bincount(rows, minlength=len(texts))
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        rest_schema = (
            ""
            if rest_filter is None
            else ", rest array<struct<key: bigint, count: bigint>>"
        )
        return make_arrow_udf(
            lambda: sum_weights, f"sum double, length bigint{rest_schema}"
        )(sanitize_text()).alias("added")

    def _joined_means(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, mean`` per distinct text, including non-broadcast weights. Each row is tokenized once."""
        spark, chunk_dfs = docs.sparkSession, []
        chunk_col = (
            pmod(xxhash64(sanitize_text()), self._n_portions)
            if self._n_portions > 1
            else lit(0)
        )
        for chunk_idx in range(self._n_portions):
            with short_lived_shuffles(spark), scratch_folder(
                spark, "portion"
            ) as scratch_dir:
                chunk_dfs.append(
                    self._means_of_portion(
                        docs.filter(chunk_col == chunk_idx), scratch_dir
                    )
                )
        return reduce(DataFrame.union, chunk_dfs)

    def _means_of_portion(self, docs: DataFrame, scratch_dir: str) -> DataFrame:
        # The text_no values are arbitrary, but unique and stable once the table is materialized.
        sums_df = docs.select(_text_digest().alias("digest"), self._added_up()).select(
            "digest", "added.*"
        )
        sums_df = materialize(
            sums_df.withColumn("text_no", monotonically_increasing_id()),
            "sent-sums",
            scratch_dir,
        )
        rest_sums_df = (
            sums_df.select("text_no", inline("rest"))
            .join(self._rest.hint("merge"), "key")
            .groupBy("text_no")
            .agg(expr("sum(count * weight) AS rest"))
        )
        mean = expr("max(try_divide(sum + coalesce(rest, 0), length)) AS mean")
        means_df = (
            sums_df.drop("rest")
            .join(rest_sums_df.hint("merge"), "text_no", "left")
            .groupBy("digest")
            .agg(mean)
        )
        return materialize(means_df, "weight-means")

    def with_means(self, docs: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return a DataFrame with each row's ``mean``, and the expressions that select the original columns from it.

        Columns stay flat so that Spark can prune unused ones before the shuffle. A struct would shuffle the text too.
        """
        temp_names = [f"own_{i}" for i in range(len(docs.columns))]
        original_cols = [
            F.col(temp_name).alias(name)
            for temp_name, name in zip(temp_names, docs.columns, strict=True)
        ]
        if self._rest is None:
            sums_df = docs.select("*", self._added_up()).toDF(*temp_names, "added")
            return (
                sums_df.select(
                    *temp_names, expr("try_divide(added.sum, added.length) AS mean")
                ),
                original_cols,
            )
        hashed_df = docs.select("*", _text_digest()).toDF(*temp_names, "digest")
        return (
            hashed_df.join(
                self._joined_means(docs).hint("merge"), "digest", "left"
            ).drop("digest"),
            original_cols,
        )

    def means(self, docs: DataFrame) -> DataFrame:
        """Return ``row, mean``: each row as a struct and its ``text``'s weight per position (null if it has none)."""
        means_df, original_cols = self.with_means(docs)
        return means_df.select(struct(*original_cols).alias("row"), "mean")

    def drop_predicted(
        self, docs: DataFrame, predict: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Keep rows of ``docs`` with ``predicted = 0``, where ``predict`` derives that column from ``mean``.

        Only candidates for removal are shuffled.
        """
        if self._rest is None:
            return predict(self.means(docs)).filter("predicted = 0").select("row.*")
        dropped_df = (
            predict(self._joined_means(docs)).filter("predicted != 0").select("digest")
        )
        drop_filter = BloomFilter(dropped_df, "digest")
        candidates_df = drop_filter.possible(docs, _text_digest()).select(
            struct("*").alias("row"), _text_digest().alias("digest")
        )
        return drop_filter.impossible(docs, _text_digest()).union(
            candidates_df.join(dropped_df, "digest", "left_anti").select("row.*")
        )
