"""Shared classifier utilities: label cleaning, the holdout split, and threshold selection from score histograms."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, exp, expr

# Bins are narrow near 0 and widen with magnitude (asinh scale), so a histogram has at most 20,001 rows.
_BINS_PER_UNIT = 1_000
_MAX_BIN = 10_000


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id, label``, ignoring null ids and values other than 0 and 1. Conflicting labels resolve to 1."""
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


class ScoreHistogram(NamedTuple):
    """Histogram of document scores: the bounds, total row count and per-label counts of each non-empty bin."""

    lows: np.ndarray
    highs: np.ndarray
    rows: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    def _cuts(self, bin_mask: np.ndarray) -> np.ndarray:
        """Return candidate thresholds: below the first selected bin, between adjacent ones, and above the last."""
        lows = self.lows[bin_mask]
        highs = self.highs[bin_mask]
        return np.concatenate(
            [lows[:1] - 1, (highs[:-1] + lows[1:]) / 2, highs[-1:] + 1]
        )

    def best_cut(self) -> float | None:
        """Return the threshold that minimizes classification errors, or None if there are no labels."""
        has_labels = self.zeros + self.ones > 0
        if not has_labels.any():
            return None
        errors = np.concatenate([[0], np.cumsum((self.ones - self.zeros)[has_labels])])
        best_thresholds = self._cuts(has_labels)[errors == errors.min()]
        return float(best_thresholds[len(best_thresholds) // 2])

    def share_below(self, score: float) -> float:
        """Return the fraction of all rows that fall in bins below ``score``."""
        return float(self.rows[self.highs <= score].sum() / max(self.rows.sum(), 1))

    def quantile(self, fraction: float) -> float:
        """Return the highest threshold between bins with at most ``fraction`` of the rows below it. Ties stay above it."""
        if not len(self.rows):
            return 0.0
        n_bins_below = np.searchsorted(
            np.cumsum(self.rows) / self.rows.sum(), fraction, "right"
        )
        return float(self._cuts(self.rows > 0)[n_bins_below])


def build_score_histogram(scored_df: DataFrame) -> ScoreHistogram:
    """Count all rows of ``scored_df`` by binned ``raw`` score and by ``label``, which may be null."""
    bin_expr = f"greatest(least(floor(asinh(raw) * {_BINS_PER_UNIT}), {_MAX_BIN}), -{_MAX_BIN}) AS place"
    counts = scored_df.groupBy(expr(bin_expr)).agg(
        count("*"), *(count_if(col("label") == label) for label in (0, 1))
    )
    bins, *counts = (
        column.to_numpy() for column in counts.toArrow().sort_by("place").columns
    )
    return ScoreHistogram(
        np.sinh(bins / _BINS_PER_UNIT), np.sinh((bins + 1) / _BINS_PER_UNIT), *counts
    )


def add_score_and_prediction(
    df: DataFrame, margin: Column, threshold: float
) -> DataFrame:
    """Add a sigmoid ``score`` that equals ``threshold`` where ``margin`` is 0, and the resulting ``predicted`` label."""
    score = 1 / (1 + exp(-margin - math.log(threshold / (1 - threshold))))
    return df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
