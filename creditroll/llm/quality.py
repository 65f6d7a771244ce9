"""Document quality scoring with Bradley-Terry pairwise ranking (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and one document is preferred to another with
probability ``sigmoid(strength - other strength)``. The weights minimise the logistic loss on the feature differences
of preference pairs. Strengths are only relative, so the acceptance cutoff is a quantile of all strengths.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode

from creditroll.llm.arrays import (
    EncodedItems,
    make_arrow_udf,
    strings_to_bytes,
    count_pairs,
    factorize_lists,
    get_lengths,
    build_list_array,
    tokenize_words,
)
from creditroll.llm.labels import (
    get_binary_labels,
    build_score_histogram,
    add_score_and_prediction,
)
from creditroll.llm.tables import bounded_sample, sanitize_text
from creditroll.plans.scratch import materialize

MAX_PAIRS = 20_000
THRESHOLD = 0.7

# Byte classes whose frequencies are used as features: letters, digits, whitespace, punctuation and other symbols.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "|",
    "<>{}[]",
    punctuation,
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_LENGTHS = (1, 3, 12, 24)
# Each feature gets linear spline knots at these quantiles, so that both low and high values can be penalised.
_KNOT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)


def _compute_diversity_features(
    items: EncodedItems, codes: np.ndarray
) -> list[np.ndarray]:
    """Return, per text, the fraction of ``codes`` that are distinct and the relative frequency of the most common."""
    rows, _, counts = count_pairs(items.row, codes)
    max_counts = np.zeros(len(items.per_row), np.int64)
    totals = np.maximum(items.per_row, 1)
    np.maximum.at(max_counts, rows, counts)
    return [np.bincount(rows, minlength=len(totals)) / totals, max_counts / totals]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, covering length, byte and word distributions, and repetition."""
    data, offsets = strings_to_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    words = tokenize_words(texts)
    lines = factorize_lists(pc.split_pattern(texts, "\n"))
    n_bytes, n_words, n_lines = (
        np.maximum(size, 1) for size in (np.diff(offsets), words.per_row, lines.per_row)
    )
    byte_freqs = byte_counts / n_bytes[:, None]
    word_lengths = get_lengths(words.distinct)[words.code]
    hashes = words.hashes()[words.code]
    prev_hashes = np.where(np.diff(words.row, prepend=-1) == 0, np.roll(hashes, 1), 0)
    return np.column_stack(
        [
            np.log([n_words, n_bytes / n_words, n_words / n_lines]).T,
            np.sqrt(byte_freqs @ _BYTE_CLASS_MATRIX),
            np.sqrt(byte_freqs[:, 0x80:].sum(axis=1)),
            -(byte_freqs * np.log(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            *(
                np.bincount(words.row, word_lengths <= max_length, len(texts)) / n_words
                for max_length in _WORD_LENGTHS
            ),
            *_compute_diversity_features(words, words.code),
            *_compute_diversity_features(
                words, (prev_hashes * np.uint64(31) + hashes >> 33).astype(np.int64)
            ),
            *_compute_diversity_features(lines, lines.code),
        ]
    )


class Ranker(NamedTuple):
    """A linear spline model over text features, with knots ``bends``. Without ``weights``, every text scores 0."""

    bends: np.ndarray | None = None
    weights: np.ndarray | None = None

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: the raw features plus one hinge term per feature and knot."""
        return np.hstack(
            [features, *(np.maximum(features - knot, 0) for knot in self.bends)]
        )

    def strengths(self, texts: pa.Array) -> pa.Array:
        """Compute the Bradley-Terry strength of each text."""
        if self.weights is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(
            (self.basis(extract_text_features(texts)) * self.weights)
            .sum(axis=1)
            .round(9)
        )


def sample_preference_pairs(
    labels: DataFrame, label_col: str = "quality", max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample up to ``max_pairs`` random ``better_id, worse_id`` pairs of documents labelled 1 and 0 respectively."""
    valid_labels = materialize(get_binary_labels(labels, label_col), "labels")
    better_ids, worse_ids = (
        bounded_sample(valid_labels.filter(f"label = {label}"), ["doc_id"], max_pairs)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    n_pairs = min(max_pairs, len(better_ids) * len(worse_ids))
    shuffled_worse_ids = np.random.default_rng(0).permuted(
        np.resize(worse_ids, n_pairs)
    )
    return labels.sparkSession.createDataFrame(
        pa.table(
            {
                "better_id": np.resize(better_ids, n_pairs),
                "worse_id": shuffled_worse_ids,
            }
        )
    )


def _minimise_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of ``-log sigmoid(differences @ weights)`` plus an L2 penalty using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    features = extract_text_features(texts)
    return build_list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on a sample of at most ``max_pairs`` ``better_id, worse_id`` rows.

    Pairs with a null or unknown id are ignored. Documents that share an id are deduplicated deterministically.
    """
    pair_ids = pairs.select(
        col("better_id").cast("bigint"), col("worse_id").cast("bigint")
    ).dropna()
    sampled_pairs = materialize(
        bounded_sample(pair_ids, pair_ids.columns, max_pairs), "preferences"
    )
    sampled_ids = broadcast(
        sampled_pairs.select(explode(array(*pair_ids.columns)).alias("doc_id"))
    )
    features = make_arrow_udf(lambda: _extract_feature_lists, "array<double>")(
        sanitize_text()
    )
    examples = docs.join(sampled_ids, "doc_id", "left_semi").select(
        "doc_id", features.alias("features")
    )
    examples = (
        examples.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    indices = [
        pc.index_in(column, examples["doc_id"].cast("int64"))
        for column in sampled_pairs.toArrow().columns
    ]
    better_idx, worse_idx = (
        column.to_numpy()
        for column in pa.table(indices, pair_ids.columns).drop_null().columns
    )
    if not len(better_idx):
        return Ranker()
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
    )
    knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0)
    basis = Ranker(knots).basis(feature_matrix)
    scale = np.tile(feature_matrix.std(axis=0) + 1e-2, len(knots) + 1)
    return Ranker(
        knots,
        _minimise_logistic_loss(
            (basis[better_idx] - basis[worse_idx]) / scale, l2_penalty
        )
        / scale,
    )


def strength(ranker: Ranker) -> Column:
    """Return the Bradley-Terry strength of the ``text`` column."""
    return make_arrow_udf(lambda: ranker.strengths, "double")(sanitize_text())


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject: float | DataFrame,
    label_col: str = "quality",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, strength, score, predicted`` for every row of ``docs``, including empty texts and duplicates.

    ``reject`` is either the fraction of documents to predict as 0, or a labels DataFrame from which to derive the
    fraction that best matches ``label_col`` (0 if there are no valid labels). The score increases with strength and
    crosses ``threshold`` at that quantile. Texts that tie at the quantile are all accepted.
    """
    scored = materialize(
        docs.select("doc_id", strength(ranker).alias("raw")), "strengths"
    )
    if isinstance(reject, DataFrame):
        histogram = build_score_histogram(
            scored.join(
                materialize(get_binary_labels(reject, label_col), "labels"),
                "doc_id",
                "left",
            )
        )
        best_cutoff = histogram.best_cut()
        reject = 0.0 if best_cutoff is None else histogram.share_below(best_cutoff)
    else:
        histogram = build_score_histogram(
            scored.selectExpr("raw", "int(NULL) AS label")
        )
    predictions = add_score_and_prediction(
        scored, col("raw") - histogram.quantile(reject), threshold
    )
    return predictions.withColumnRenamed("raw", "strength")
