"""Size checks for choosing between small-input and large-input query plans."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.creditroll.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 50_000
# Aggregating this many narrow rows takes tens of megabytes, even if every key is distinct.
_ROWS_PER_PARTITION = 2**17


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def is_small(df: DataFrame, threshold_ratio: float = 1.0) -> bool:
    """Return whether every source table of ``df`` is at most ``threshold_ratio`` times the broadcast threshold.

    Checks file sizes only and does not trigger a job. Streams and inputs of unknown size are never small.
    """
    if df.isStreaming:
        return False
    max_bytes = threshold_ratio * broadcast_limit(df.sparkSession)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(_bytes(leaves.apply(i)) <= max_bytes for i in range(leaves.size()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast join threshold."""
    return _bytes(df._jdf.queryExecution().optimizedPlan()) <= broadcast_limit(
        df.sparkSession
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive row-level work.

    Spark reads a few megabytes as a single split. A large input already has many splits and is not shuffled.
    """
    if not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def partition_by(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """Repartition ``df`` by ``keys``. A small input gets one partition per core, so Spark does not coalesce them.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory that narrow rows use. If
    ``n_rows`` is given, the partition count is derived from it instead.
    """
    if n_rows is None:
        return (
            repartition_if_small(df, *keys) if is_small(df) else df.repartition(*keys)
        )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, math.ceil(n_rows / _ROWS_PER_PARTITION)), *keys)
