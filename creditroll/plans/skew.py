"""Join strategies for skewed data, where one key accounts for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr, lit, size, struct

from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import (
    is_small,
    rows_per_task,
    shuffle_partitions,
    will_be_broadcast,
)

# Use more salts than partitions so that hash partitioning still distributes rows evenly.
_SALTS_PER_PARTITION = 4
# Salt tables with up to this many rows are broadcast; larger ones use a regular join.
_MAX_BROADCAST_ROWS = 1_000_000
# Below this fraction of the broadcast threshold, processing the whole input in one task is cheaper than counting keys.
_SKEW_TOLERANCE_RATIO = 0.25
# Use enough hash buckets that a bucket without a hot key stays well below the per-task row limit.
_BUCKETS_PER_PARTITION = 256
# A key is common if it accounts for more than 1/N of the rows, so there are always fewer than N common keys.
_MAX_COMMON_KEYS = 2**18


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys cast to their types in ``df``, so equal int and bigint keys hash the same."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) AS _key"


def _get_key_counts(
    df: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    return (
        key_counts.selectExpr(key, "count")
        if key_counts
        else df.groupBy(expr(key)).count()
    )


def _get_max_salts(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _build_salt_table(hot_keys_df: DataFrame) -> DataFrame | None:
    """Materialize ``hot_keys_df`` for joining to both sides, with a broadcast hint if small. Return None if empty."""
    n_hot_keys = hot_keys_df.count()
    if not n_hot_keys:
        return None
    salts_df = materialize(hot_keys_df, "salts")
    return broadcast(salts_df) if n_hot_keys <= _MAX_BROADCAST_ROWS else salts_df


def _with_salt_counts(df: DataFrame, key: str, salts_df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("*", key)
        .join(salts_df, "_key", "left")
        .drop("_key")
        .fillna(1, salts_df.columns[1:])
    )


def _assign_salt(df: DataFrame, salt_col: str, salt_by: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with a single salt value derived from the hash of ``salt_by``."""
    return df.withColumn(salt_col, expr(f"pmod(xxhash64({salt_by}), {salt_col})"))


def _replicate_per_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Explode the salt count in ``salt_col`` into one copy of the row per salt value."""
    return df.withColumn(salt_col, expr(f"explode(sequence(0L, {salt_col} - 1))"))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the per-task row limit. Requires a full scan if ``df`` is large."""
    if is_small(df, _SKEW_TOLERANCE_RATIO):
        return False
    return (
        _get_key_counts(df, _key_hash(df, keys))
        .filter(f"count > {rows_per_task(df.sparkSession)}")
        .count()
        > 0
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: str,
    how: str = "inner",
    fan_out: int = 1,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    The result matches a regular join. Each hot key gets a number of salts based on its row count. Its rows are
    salted by the hash of the ``salt_by`` columns, and only its lookup rows are replicated for each salt.
    ``how`` must be an inner or left-sided join type, and ``fan_out`` is the maximum number of lookup rows per key.

    Salting is skipped if Spark will broadcast the lookup. Keys in a stream cannot be counted, so each gets one salt
    per shuffle partition. Unless ``key_counts`` provides the keys and their ``count``, a large ``df`` is
    scanned more than once and should be cheap to read.
    """
    spark, keys = df.sparkSession, list(keys)
    if is_small(df, _SKEW_TOLERANCE_RATIO) or will_be_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    if df.isStreaming:
        df, lookup_df = (
            side.withColumn("_salt", lit(shuffle_partitions(spark)))
            for side in (df, lookup_df)
        )
    else:
        key_expr = _key_hash(df, keys)
        max_rows = max(1, rows_per_task(spark) // fan_out)
        hot_keys_df = _get_key_counts(df, key_expr, key_counts).filter(
            f"count > {max_rows}"
        )
        salts_df = _build_salt_table(
            hot_keys_df.selectExpr(
                "_key",
                f"least(ceil(count / {max_rows}), {_get_max_salts(df)}) AS _salt",
            )
        )
        if salts_df is None:
            return df.join(lookup_df, keys, how)
        df, lookup_df = (
            _with_salt_counts(side, key_expr, salts_df) for side in (df, lookup_df)
        )
    return (
        _assign_salt(df, "_salt", salt_by)
        .join(_replicate_per_salt(lookup_df, "_salt"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def hybrid_broadcast_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, salt_by: str
) -> DataFrame:
    """Inner join on a long-tailed key, such as a word, where a small fraction of the keys covers most of ``df``.

    ``lookup_df`` has one row per key, with its frequency in ``count``. Only common keys are broadcast, so their rows
    avoid a shuffle; the rest use a :func:`salted_join`. Both sides are scanned more than once.
    """
    (total_count,) = lookup_df.selectExpr("coalesce(sum(count), 0)").first()
    is_common = col("count") > total_count / _MAX_COMMON_KEYS
    common_df = broadcast(lookup_df.filter(is_common))
    rare_df = lookup_df.filter(~is_common)
    rare_joined_df = salted_join(
        df.join(common_df, key, "left_anti"),
        rare_df.hint("merge"),
        [key],
        salt_by=salt_by,
        key_counts=rare_df,
    )
    return df.join(common_df, key).unionByName(rare_joined_df)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_by: str,
    right_by: str,
) -> DataFrame:
    """Inner join two DataFrames that may both have skewed keys, using two-dimensional salting.

    A key whose output exceeds the per-task row limit is split into near-square tiles. Each side is salted along
    its own axis, by the hash of ``left_by`` or ``right_by``, and replicated along the other. Neither side is
    broadcast, as exploded rows can be far larger than Spark's estimate. Large inputs are scanned more than once.
    """
    keys, salts_df = list(keys), None
    key_expr = _key_hash(left, keys)
    max_rows = rows_per_task(left.sparkSession)
    if not (
        is_small(left, _SKEW_TOLERANCE_RATIO) and is_small(right, _SKEW_TOLERANCE_RATIO)
    ):
        salts_df = _build_salt_table(
            _get_key_counts(left, key_expr)
            .selectExpr("_key", "double(count) AS n_left")
            .join(
                _get_key_counts(right, key_expr)
                .withColumnRenamed("count", "n_right")
                .hint("merge"),
                "_key",
            )
            .filter(f"n_left * n_right > {max_rows}")
            .selectExpr(
                "*",
                f"least(ceil(n_left * n_right / {max_rows}), {_get_max_salts(left)}) AS tiles",
            )
            .selectExpr(
                "*", "least(ceil(sqrt(tiles * n_left / n_right)), tiles) AS _row"
            )
            .selectExpr("_key", "_row", "ceil(tiles / _row) AS _column")
        )
    if salts_df is not None:
        left = _replicate_per_salt(
            _assign_salt(_with_salt_counts(left, key_expr, salts_df), "_row", left_by),
            "_column",
        )
        right = _replicate_per_salt(
            _assign_salt(
                _with_salt_counts(right, key_expr, salts_df), "_column", right_by
            ),
            "_row",
        )
        keys += ["_row", "_column"]
    return left.join(right.hint("merge"), keys).drop("_row", "_column")


def _compute_group_salts(keys_df: DataFrame) -> DataFrame | None:
    """Compute salt counts ``_row, _column`` per hot key from ``_key, is_left`` rows, or None if no key is hot.

    Counting every key would shuffle about one row per key. Instead, hash buckets are counted first, and keys are
    counted only in buckets that are large enough to contain a hot key.
    """
    spark = keys_df.sparkSession
    max_rows = rows_per_task(keys_df.sparkSession)

    def find_oversized_groups(df: DataFrame, group_col: str) -> DataFrame:
        count_exprs = expr("count_if(is_left) AS n_left"), expr(
            "count_if(NOT is_left) AS n_right"
        )
        return (
            df.groupBy(group_col)
            .agg(*count_exprs)
            .filter(f"greatest(n_left, n_right) > {max_rows}")
        )

    n_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    keys_df = keys_df.selectExpr("*", f"pmod(xxhash64(_key), {n_buckets}) AS _bucket")
    hot_buckets_df = _build_salt_table(
        materialize(
            find_oversized_groups(keys_df, "_bucket").select("_bucket"),
            "crowded-buckets",
        )
    )
    if hot_buckets_df is None:
        return None
    hot_keys_df = materialize(
        find_oversized_groups(keys_df.join(hot_buckets_df, "_bucket"), "_key"),
        "hot-keys",
    )
    return _build_salt_table(
        hot_keys_df.selectExpr(
            "_key",
            f"ceil(n_left / {max_rows}) AS _row",
            f"ceil(n_right / {max_rows}) AS _column",
        )
    )


def tiled_cogroup(
    left: DataFrame, right: DataFrame, key: str, *, left_by: str, right_by: str
) -> DataFrame:
    """Collect the distinct rows of each ``key`` present on both sides into ``left, right`` arrays, without the key.

    A side that exceeds the per-task row limit for a key is salted by the hash of ``left_by`` or ``right_by``, and
    each salt is paired with every salt of the other side. Large inputs are scanned more than once.
    """

    def nest_values(df: DataFrame, side: str, *key_cols: str) -> DataFrame:
        return df.select(
            *key_cols,
            struct(*(name for name in df.columns if name not in key_cols)).alias(side),
        )

    def union_sides(*key_cols: str) -> DataFrame:
        return nest_values(left, "left", *key_cols).unionByName(
            nest_values(right, "right", *key_cols), allowMissingColumns=True
        )

    keys, salts_df = [key], None
    if not (
        is_small(left, _SKEW_TOLERANCE_RATIO) and is_small(right, _SKEW_TOLERANCE_RATIO)
    ):
        keys_df = left.selectExpr(f"{key} AS _key", "true AS is_left").union(
            right.selectExpr(key, "false")
        )
        salts_df = _compute_group_salts(keys_df)
    if salts_df is not None:
        left, right = (
            _with_salt_counts(side, f"{key} AS _key", salts_df).filter(
                "_row > 0 AND _column > 0"
            )
            for side in (left, right)
        )
        left, right = _replicate_per_salt(
            _assign_salt(left, "_row", left_by), "_column"
        ), _replicate_per_salt(_assign_salt(right, "_column", right_by), "_row")
        keys += ["_row", "_column"]
    return (
        union_sides(*keys)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(collect_set("left").alias("left"), collect_set("right").alias("right"))
        .filter((size("left") > 0) & (size("right") > 0))
        .select("left", "right")
    )
