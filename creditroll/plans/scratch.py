"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results that are read more than once, or that end a loop iteration, are written as Parquet. Unlike
cached blocks, the files survive executor loss, allow column pruning in later steps, and give
Spark accurate sizes for join planning.
"""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creditroll.plans.sizing import is_small
from creditroll.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be set except in local mode, which falls back to the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


@lru_cache(maxsize=16)
def _create_run_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique directory for this run, which is deleted when the application exits."""
    run_dir = f"{parent.rstrip('/')}/creditroll-{uuid.uuid4().hex}"
    HadoopPath(spark, run_dir).create_temporary_folder()
    return run_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, valid until the application exits."""
    return f"{_create_run_dir(spark, get_checkpoint_dir(spark))}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory for large tables. It is deleted on exit, so they must not be read afterwards."""
    path = scratch_path(spark, purpose)
    temp_dir = HadoopPath(spark, path)
    temp_dir.create_folder()
    try:
        yield path
    finally:
        temp_dir.remove_if_own()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session already sets this option.

    By default, shuffle files accumulate until the JVM runs garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(
    rows: DataFrame, purpose: str, scratch_dir: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. ``scratch_dir`` can be a :func:`scratch_folder` to write to."""
    spark = rows.sparkSession
    path = f"{scratch_dir}/{purpose}" if scratch_dir else scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize the result of a loop iteration and return it with its row count."""
    materialized_df = materialize(rows, purpose)
    return materialized_df, materialized_df.count()


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is small enough to recompute cheaply."""
    return rows if is_small(rows) else materialize(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, so that multiple writes can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
