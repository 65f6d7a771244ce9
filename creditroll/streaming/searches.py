"""Streaming jobs over search requests: per-request answers and hourly counts.

Requests are deduplicated without a watermark, however late they arrive, so every request ID is kept in state.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditroll.operators.index import TERM_KEY, SearchIndex
from creditroll.operators.requests import chosen_requests
from creditroll.operators.search import known_terms, short_answers
from creditroll.plans.scratch import cached
from creditroll.plans.skew import salted_join
from creditroll.sources.files import HadoopPath, overwrite_table
from creditroll.sources.versioned_table import VersionedTable
from creditroll.streaming.control import Stream

_ANSWER_SCHEMA = "request_id bigint, field string, n_hits int, best_page_id bigint, best_title string"
_VOLUME_KEY = ["hour_start", "field"]
_VOLUME_SCHEMA = "hour_start timestamp, field string, n_requests bigint, n_unanswered bigint, version bigint, deleted boolean"


def _foreach_batch_with_lookup(
    requests: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``batch_fn`` on each non-empty batch of deduplicated requests, left-joined to ``lookup_fn(batch)``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Counting materializes the batch, so its size is known. If small, the index is scanned but not shuffled.
            if batch.count():
                batch_fn(
                    salted_join(
                        batch,
                        lookup_fn(batch),
                        TERM_KEY,
                        salt_by="request_id",
                        how="left",
                    ),
                    batch_id,
                )

    term_requests = chosen_requests(requests).selectExpr(
        "request_id", "asked_at", "field", "value AS term"
    )
    return term_requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(
        process_batch
    )


def start_answers(
    requests: DataFrame, index: SearchIndex, config: Stream
) -> StreamingQuery:
    """Write the hit count and top-ranked film for each request whose menu option selects a field.

    Each micro-batch looks up its distinct terms and overwrites its own output partition, so batch replays
    are idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answers = batch.selectExpr(
            "request_id",
            "field",
            "coalesce(n_hits, 0) AS n_hits",
            "best_page_id",
            "best_title",
        )
        overwrite_table(answers, f"{config.output}/batch={batch_id}")

    return config.start(
        requests.sparkSession,
        _foreach_batch_with_lookup(
            requests, partial(short_answers, index), write_batch
        ),
    )


def read_answers(spark: SparkSession, config: Stream) -> DataFrame:
    """Read the answers that :func:`start_answers` has written so far."""
    if not HadoopPath(spark, config.output).exists():
        return spark.createDataFrame([], _ANSWER_SCHEMA)
    return spark.read.schema(_ANSWER_SCHEMA).parquet(config.output).drop("batch")


def get_volume_table(spark: SparkSession, config: Stream) -> VersionedTable:
    """Return the output table of :func:`start_volume_counts`: ``hour_start, field, n_requests, n_unanswered``."""
    return VersionedTable(spark, config.output, _VOLUME_KEY, _VOLUME_SCHEMA)


def _aggregate_hourly_counts(requests: DataFrame) -> DataFrame:
    utc_hour = (
        "timestamp_seconds(unix_seconds(asked_at) - pmod(unix_seconds(asked_at), 3600))"
    )
    return requests.groupBy(expr(f"{utc_hour} AS hour_start"), "field").agg(
        expr("count(*) AS new_requests"), expr("count_if(df IS NULL) AS new_unanswered")
    )


def start_volume_counts(
    requests: DataFrame, term_stats: DataFrame, config: Stream
) -> StreamingQuery:
    """Count total and zero-hit requests per UTC hour and field. Late requests are bucketed by event time.

    Each row stores the ID of the last batch merged into it as its version, so replays are not double-counted.
    """
    table = get_volume_table(requests.sparkSession, config)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            _aggregate_hourly_counts(batch)
            .join(table.versions(), _VOLUME_KEY, "left")
            .filter(f"version IS NULL OR version < {batch_id}")
            .selectExpr(
                *_VOLUME_KEY,
                "coalesce(n_requests, 0) + new_requests AS n_requests",
                "coalesce(n_unanswered, 0) + new_unanswered AS n_unanswered",
                f"{batch_id}L AS version",
                "false AS deleted",
            )
        )

    return config.start(
        requests.sparkSession,
        _foreach_batch_with_lookup(
            requests, partial(known_terms, term_stats), upsert_batch
        ),
    )
