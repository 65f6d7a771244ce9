"""Configure and start streaming queries with this package's defaults."""

import threading
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# RocksDB keeps deduplication state on disk, off the heap. Changelog checkpointing uploads only new ids per batch.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class Stream(NamedTuple):
    """Storage location, trigger and partitioning settings for a streaming query.

    ``folder`` holds both the output and the checkpoint. With a trigger ``interval`` such as "1 minute" the query
    keeps running; without one, it processes the available data and stops. ``partitions`` overrides the session's
    number of shuffle partitions, which is fixed for the lifetime of a stateful query's checkpoint.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    @property
    def output(self) -> str:
        """The query's output directory."""
        return f"{self.folder}/output"

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, then restore the session config. This is safe because a query copies it on startup."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _QUERY_START_LOCK:
            query_conf = {
                key: spark.conf.get(key, default)
                for key, default in _STATE_STORE_DEFAULTS.items()
            }
            if self.partitions:
                query_conf["spark.sql.shuffle.partitions"] = str(self.partitions)
            original_conf = {key: spark.conf.get(key, None) for key in query_conf}
            _apply_spark_conf(spark, query_conf)
            try:
                return writer.start()
            finally:
                _apply_spark_conf(spark, original_conf)


def _apply_spark_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
