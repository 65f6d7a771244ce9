"""Resumable end-to-end pipeline for parsing, indexing and searching."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs.indexing import index_packed_csv
from creditroll.jobs.parsing import parse_dump_to_csv
from creditroll.jobs.searching import run_saved_searches
from creditroll.sources.files import HadoopPath

log = logging.getLogger(__name__)

_STAGE_MARKER_FILE = "_BUILT_FROM"


def _compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and a checksum of all rows."""
    n_rows, checksum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0)))"
    ).first()
    return f"{n_rows}:{checksum}"


def _run_stage(
    spark: SparkSession,
    output_path: str,
    input_fingerprint: str,
    stage: Callable[[], None],
) -> None:
    """Run a stage unless its completion marker matches the input fingerprint."""
    marker = HadoopPath(spark, f"{output_path}/{_STAGE_MARKER_FILE}")
    if marker.exists():
        if marker.read_text() == input_fingerprint:
            log.info("Keeping the finished %s", output_path)
            return
        marker.write_text("")
    stage()
    marker.write_text(input_fingerprint)


def run_search_pipeline(
    spark: SparkSession, dump_path: str, clauses: DataFrame, work_path: str
) -> DataFrame:
    """Parse and index XML dumps, run every search in ``clauses``, and write and return the ranked hits.

    Outputs go to the ``films`` (CSV), ``index`` and ``hits`` directories under ``work_path``. A rerun skips
    stages that already completed with the same dump files and searches, and recomputes the rest.
    """
    csv_path, index_path, hits_path = (
        f"{work_path}/{name}" for name in ("films", "index", "hits")
    )
    dump_fingerprint = _compute_fingerprint(
        spark.read.format("binaryFile").load(dump_path).drop("content")
    )
    search_fingerprint = f"{dump_fingerprint} {_compute_fingerprint(clauses)}"
    _run_stage(
        spark,
        csv_path,
        dump_fingerprint,
        lambda: parse_dump_to_csv(spark, dump_path, csv_path, parts=None),
    )
    _run_stage(
        spark,
        index_path,
        dump_fingerprint,
        lambda: index_packed_csv(spark, [csv_path], index_path),
    )
    _run_stage(
        spark,
        hits_path,
        search_fingerprint,
        lambda: run_saved_searches(clauses, index_path, hits_path),
    )
    return spark.read.parquet(hits_path)
