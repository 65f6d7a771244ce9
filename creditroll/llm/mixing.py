"""Sample a corpus to target token shares using iterative proportional fitting (Deming and Stephan, 1940).

Targets specify the desired token share of each value in columns such as source, language and topic. Tokens are
summed per cell (stratum), that is, per combination of values. The cells' sampling rates are then raked: scaled to
each column's targets in turn until all targets are met. Each document is sampled at the rate of its cell. No text is
shuffled, and a source of any size reduces to a few cells. Only cells present in the data are collected to the
driver, as a few numbers each.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from creditroll.llm.tables import uniform

# Maps column -> value -> weight. The None key covers nulls and all unlisted values, which otherwise get weight 0.
Targets = Mapping[str, Mapping[str | None, float]]

_TOKEN_SUM = "sum(greatest(n_tokens, 0)) AS tokens"


class SamplingPlan(NamedTuple):
    """Per-cell sampling rates, with the expected token count and token shares.

    ``cells`` has one row per cell, holding its level in each column.
    ``converged`` is false if the corpus cannot meet all targets at once, e.g. when a source has only one language.
    """

    targets: Targets
    cells: np.ndarray
    rates: np.ndarray
    expected_tokens: float
    expected_shares: Targets
    converged: bool


def _get_named_values(weights: Mapping[str | None, float]) -> list[str]:
    return [value for value in weights if value is not None]


def _get_level_columns(targets: Targets) -> list[str]:
    return [f"level_{i}" for i in range(len(targets))]


def _assign_strata(docs: DataFrame, targets: Targets) -> DataFrame:
    """Return each ``row`` as a struct, with its level in each target column. Null and unlisted values get level 0."""
    level_cols = _get_level_columns(targets)
    value_cols = (
        col(column).cast("string").alias(f"of_{level}")
        for column, level in zip(targets, level_cols, strict=True)
    )
    df = docs.select(struct("*").alias("row"), *value_cols)
    for level, named_values in zip(
        level_cols, map(_get_named_values, targets.values()), strict=True
    ):
        lookup = pa.table(
            {
                f"of_{level}": pa.array(named_values, pa.string()),
                level: np.arange(len(named_values)) + 1,
            }
        )
        df = df.join(
            broadcast(docs.sparkSession.createDataFrame(lookup)), f"of_{level}", "left"
        )
    return df.select("row", *level_cols).fillna(0, level_cols)


def compute_tempered_targets(
    docs: DataFrame,
    columns: Sequence[str],
    exponent: float = 0.7,
    max_boost: float = 2.0,
    n_named: int | None = None,
) -> Targets:
    """Compute targets that flatten each column's distribution, weighting values by ``n_tokens ** exponent``.

    The boost relative to the largest value is capped at ``max_boost``, so a rare value cannot starve the others.
    Every value gets a target, including null. If ``n_named`` is set, only that many of the largest values get their
    own target and the rest share the null target.
    """
    total_tokens = docs.selectExpr(_TOKEN_SUM).first().tokens or 0
    targets = {}
    for column in columns:
        token_counts = docs.groupBy(col(column).cast("string").alias("value")).agg(
            expr(_TOKEN_SUM)
        )
        ranked = sorted(
            token_counts.filter("value IS NOT NULL").collect(),
            key=lambda row: (-row.tokens, row.value),
        )
        tokens = dict(ranked[:n_named])
        tokens[None] = total_tokens - sum(tokens.values())
        max_tokens = max(tokens.values())
        targets[column] = {
            value: count
            and count * min((max_tokens / count) ** (1 - exponent), max_boost)
            for value, count in tokens.items()
        }
    return targets


def _normalize_to_shares(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1)


def fit_sampling_plan(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    tolerance: float = 1e-6,
    max_iterations: int = 1_000,
) -> SamplingPlan:
    """Fit rates that sample ``token_share`` of the ``n_tokens`` in ``docs``, in the proportions given by ``targets``.

    Sampling is without replacement, so rates are capped at 1 and fewer tokens are kept if a value cannot fill its
    share. The weight of a value with no tokens is redistributed to the others. A null ``n_tokens`` counts as 0.
    """
    if not targets:
        raise ValueError("The targets must name at least one column.")
    if not 0 < token_share <= 1 or any(
        weight < 0 for weights in targets.values() for weight in weights.values()
    ):
        raise ValueError(
            "Weights cannot be negative, and the token share must be above 0 and at most 1."
        )
    keys = _get_level_columns(targets)
    token_counts = (
        _assign_strata(docs, targets)
        .select(*keys, "row.n_tokens")
        .groupBy(*keys)
        .agg(expr(_TOKEN_SUM))
    )
    table = token_counts.toArrow().sort_by([(key, "ascending") for key in keys])
    cells = np.column_stack([table[key].to_numpy() for key in keys])
    tokens = table["tokens"].to_numpy().astype(float)

    budget, marginals = token_share * tokens.sum(), []
    for levels, weights in zip(cells.T, targets.values(), strict=True):
        target_shares = np.array(
            [weights.get(value, 0) for value in (None, *_get_named_values(weights))],
            float,
        )
        available = np.bincount(levels, tokens, len(target_shares))
        target_shares = _normalize_to_shares(target_shares * (available > 0))
        budget = min(
            [budget, *(available[target_shares > 0] / target_shares[target_shares > 0])]
        )
        marginals.append((levels, target_shares))

    rates = np.full(len(cells), float(token_share))
    error = math.inf
    for _ in range(max_iterations):
        error = 0.0
        for levels, target_shares in marginals:
            sampled = np.bincount(levels, tokens * rates, len(target_shares))
            error = max(error, np.abs(sampled - budget * target_shares).max())
            rates = np.minimum(
                rates
                * (budget * target_shares / np.where(sampled > 0, sampled, 1))[levels],
                1,
            )
        if error <= tolerance * budget:
            break

    expected_shares = {}
    for (column, weights), (levels, target_shares) in zip(
        targets.items(), marginals, strict=True
    ):
        sampled = _normalize_to_shares(
            np.bincount(levels, tokens * rates, len(target_shares))
        )
        expected_shares[column] = dict(
            zip((None, *_get_named_values(weights)), sampled.tolist(), strict=True)
        )
    return SamplingPlan(
        targets,
        cells,
        rates,
        float(tokens @ rates),
        expected_shares,
        bool(error <= tolerance * budget),
    )


def _join_sampling_rates(docs: DataFrame, plan: SamplingPlan, seed: int) -> DataFrame:
    cells = dict(zip(_get_level_columns(plan.targets), plan.cells.T, strict=True))
    rates = docs.sparkSession.createDataFrame(
        pa.table(cells | {"probability": plan.rates})
    )
    return (
        _assign_strata(docs, plan.targets)
        .join(broadcast(rates), list(cells), "left")
        .fillna(0.0, ["probability"])
        .withColumn("sampled", uniform(lit(seed), "row.doc_id") < col("probability"))
    )


def flag_sampled_rows(docs: DataFrame, plan: SamplingPlan, seed: int = 0) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag to ``docs``.

    The random draw depends only on ``seed`` and ``doc_id``, so rows with the same id, or a null id, share a draw.
    Cells not seen when fitting the plan get probability 0.
    """
    input_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("probability", "sampled")
    )
    return _join_sampling_rates(docs, plan, seed).select(
        *input_cols, "probability", "sampled"
    )


def sample(docs: DataFrame, plan: SamplingPlan, seed: int = 0) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_sampled_rows` marks as sampled, unchanged."""
    return _join_sampling_rates(docs, plan, seed).filter("sampled").select("row.*")
