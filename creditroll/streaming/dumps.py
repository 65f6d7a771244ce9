"""Streaming job that parses dump files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditroll.jobs.parsing import select_films_and_damaged_records
from creditroll.operators.films import to_csv_records, pack_films, parse_films
from creditroll.sources.dumps import IS_DAMAGED
from creditroll.streaming.control import Stream


def start_dump_parsing(records: DataFrame, config: Stream) -> StreamingQuery:
    """Start a query that appends a packed film record for every film page in a stream of dump records.

    Corrupt records go to separate partitions of the same output, so Spark's file sink commits valid and
    corrupt records atomically and exactly once.
    """
    parsed = to_csv_records(
        pack_films(parse_films(select_films_and_damaged_records(records)))
    )
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", config.output)
    )
    return config.start(records.sparkSession, writer)


def _read_output(spark: SparkSession, config: Stream, origin: str) -> DataFrame:
    schema = (
        f"{origin}, id string, title string, text string, record string, status string"
    )
    return spark.read.schema(schema).parquet(config.output)


def read_parsed_records(
    spark: SparkSession, config: Stream, origin: str = "file string"
) -> DataFrame:
    """Read the film records written so far. ``origin`` is the DDL for the column that identifies the source file."""
    return (
        _read_output(spark, config, origin)
        .filter("status = 'usable'")
        .drop("record", "status")
    )


def read_corrupt_records(
    spark: SparkSession, config: Stream, origin: str = "file string"
) -> DataFrame:
    """Read the truncated and malformed records written so far, with their raw XML."""
    return (
        _read_output(spark, config, origin)
        .filter(IS_DAMAGED)
        .drop("id", "title", "text")
    )
