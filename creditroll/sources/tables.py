"""Schemas and readers for the input tables, each a file or directory ``<name>.parquet`` under one base directory."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.sources.files import bounded_stream_reader

SCHEMAS = {
    "wiki_pages": "id bigint, title string, revision array<struct<timestamp: timestamp, text: string>>",
    "page_edits": "rev_id bigint, page_id bigint, edited_at timestamp, deleted boolean, title string, text string",
    "dump_files": "file_id bigint, file_name string, xml string",
    "packed_films": "id string, title string, text string",
    "report_files": "file_id bigint, report string, offsets string",
    "title_requests": "request_id bigint, title string",
    "search_requests": (
        "request_id bigint, session_id bigint, asked_at timestamp, menu_option string, query_text string"
    ),
    "search_clauses": (
        "clause_id bigint, query_id bigint, field string, kind string, value string, value_to string, "
        "include_lo boolean, include_hi boolean, max_edits int, occur string, boost double"
    ),
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``base_dir``."""
    return read_with_schema(spark, f"{base_dir}/{table_name}.parquet", table_name)


def stream_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that arrive at ``path`` with the declared schema of ``table_name``."""
    return bounded_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)


def stream_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Stream ``table_name`` from ``base_dir``. The braces make the path a glob, so it may match a single file."""
    return stream_with_schema(spark, f"{base_dir}/{{{table_name}}}.parquet", table_name)
