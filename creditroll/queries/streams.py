"""Queries that stream all available rows of a table and return the stream's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.model import MENU_FIELDS
from creditroll.plans.scratch import materialize, scratch_path
from creditroll.queries import inputs
from creditroll.sources.dumps import split_dump_values, parse_records
from creditroll.sources.tables import read_table, stream_table
from creditroll.streaming import dumps, edits, searches
from creditroll.streaming.control import Stream


def _open_table_stream(
    spark: SparkSession, tables: str, name: str
) -> tuple[DataFrame, Stream]:
    """Return a streaming DataFrame over a table and a stream config with a new scratch directory."""
    return stream_table(spark, tables, name), Stream(scratch_path(spark, "stream"))


def stream_parse_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the dump files and return the packed film records, each with its source file id."""
    stream_df, config = _open_table_stream(spark, tables, "dump_files")
    dumps.start_dump_parsing(
        parse_records(split_dump_values(stream_df)), config
    ).awaitTermination()
    return dumps.read_parsed_records(spark, config, origin="file_id bigint")


def stream_film_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the stream of page edits into the packed film table and return the table."""
    stream_df, config = _open_table_stream(spark, tables, "page_edits")
    edits.start_film_upserts(
        stream_df, read_table(spark, tables, "wiki_pages"), config
    ).awaitTermination()
    return edits.get_film_table(spark, config).read()


def stream_saved_search_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one alert per watched title or name and film page that matches it after an edit."""
    stream_df, config = _open_table_stream(spark, tables, "page_edits")
    edits.start_alerts(
        stream_df, read_table(spark, tables, "search_clauses"), config
    ).awaitTermination()
    return edits.get_alert_table(spark, config).read()


def stream_search_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hit count and the top film for each incoming search request."""
    stream_df, config = _open_table_stream(spark, tables, "search_requests")
    searches.start_answers(
        stream_df, inputs.save_and_reload_index(spark, tables), config
    ).awaitTermination()
    return searches.read_answers(spark, config)


def stream_search_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Count total and zero-result searches per hour and field."""
    stream_df, config = _open_table_stream(spark, tables, "search_requests")
    vocabulary = materialize(
        inputs.vocabulary(spark, tables, list(MENU_FIELDS.values())), "vocabulary"
    )
    searches.start_volume_counts(stream_df, vocabulary, config).awaitTermination()
    return searches.get_volume_table(spark, config).read()
