"""Ranking and running aggregates over ordered groups, without shuffling a large group to a single task.

``order`` is a list of SQL sort expressions such as ``"score DESC"``, and must have no ties within a group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from creditroll.plans.scratch import materialize
from creditroll.plans.skew import has_hot_key

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """SQL templates for an aggregate over preceding rows that can be computed per slice (range partition)."""

    over_window: str
    of_slice: str
    combined: str


SUM = RunningAggregate(
    "coalesce(sum({value}) {window}, 0)",
    "sum({value})",
    "coalesce({before}, 0) + {within}",
)
FIRST = RunningAggregate(
    "first({value}, true) {window}",
    "min_by({value}, nvl2({value}, _place, NULL))",
    "coalesce({before}, {within})",
)
LAST = RunningAggregate(
    "last({value}, true) {window}",
    "max_by({value}, nvl2({value}, _place, NULL))",
    "coalesce({within}, {before})",
)


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Convert the SQL sort expressions in ``order`` to columns for ``orderBy``."""
    return [
        (
            expr(item.removesuffix(" DESC")).desc()
            if item.endswith(" DESC")
            else expr(item)
        )
        for item in order
    ]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a new 1-based ``rank`` column.

    Spark applies a small window group limit before and after the shuffle, so each input partition sends at most
    ``k`` rows per group. If ``k`` is too large for that optimization, a skew-aware running count is used instead.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return df.selectExpr(
            "*", f"row_number() {_over_clause(keys, order)} AS rank"
        ).filter(f"rank <= {k}")
    counted_df = with_running_aggregates(df, keys, order, _ahead=(SUM, "1"))
    return counted_df.filter(f"_ahead < {k}").selectExpr(
        "* EXCEPT (_ahead)", "int(_ahead + 1) AS rank"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("rank")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: tuple[RunningAggregate, str],
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each row's group. ``keys`` must not be null.

    ``offset=(SUM, "size")`` sums an expression; ``FIRST`` and ``LAST`` return its first or last
    non-null value. Uses a regular window function unless a group is too large for one task.
    """
    if has_hot_key(df, keys):
        return with_sliced_running_aggregates(df, keys, order, **columns)
    window = _over_clause(keys, order, _PRECEDING_ROWS_FRAME)
    agg_exprs = (
        f"{agg.over_window.format(value=value, window=window)} AS {name}"
        for name, (agg, value) in columns.items()
    )
    return df.selectExpr("*", *agg_exprs)


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: tuple[RunningAggregate, str],
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for groups known to be large. With no ``keys``, all rows form one group.

    Rows are range-partitioned into evenly sized slices. Each slice is aggregated independently, then combined
    with the partial aggregates of the preceding slices.
    """
    if not keys:
        return with_sliced_running_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], order, **columns
        ).drop("_all")
    sort_cols = sort_columns([*keys, *order])
    sliced_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        ),
        "slices",
    )
    prior_slices_window = _over_clause(keys, ["_slice"], _PRECEDING_ROWS_FRAME)
    in_slice_window = _over_clause([*keys, "_slice"], ["_place"], _PRECEDING_ROWS_FRAME)
    partial_aggs = []
    carry_exprs = []
    final_exprs = []
    for name, (agg, value) in columns.items():
        partial_aggs.append(expr(f"{agg.of_slice.format(value=value)} AS {name}"))
        carry_exprs.append(
            f"{agg.over_window.format(value=name, window=prior_slices_window)} AS _before_{name}"
        )
        in_slice_expr = agg.over_window.format(value=value, window=in_slice_window)
        final_exprs.append(
            f"{agg.combined.format(before=f'_before_{name}', within=in_slice_expr)} AS {name}"
        )

    # At most one group spans each slice boundary, so this has fewer rows than there are partitions.
    carry_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*partial_aggs)
        .selectExpr(
            *keys,
            "_slice",
            *carry_exprs,
            f"count(*) {prior_slices_window} AS _slices_before",
        )
        .filter("_slices_before > 0")
    )
    return sliced_df.join(broadcast(carry_df), [*keys, "_slice"], "left").selectExpr(
        *df.columns, *final_exprs
    )
