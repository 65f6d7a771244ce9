"""Queries over the raw XML exports in ``dump_files``."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.text import title_key
from creditroll.jobs import end_to_end, parsing
from creditroll.plans.scratch import scratch_path
from creditroll.plans.skew import salted_join
from creditroll.sources.directories import read_title_directory
from creditroll.sources.packed_csv import read_packed_csv
from creditroll.sources.reports import credit_block_expr
from creditroll.sources.staging import stage_dumps
from creditroll.sources.tables import read_table


def _stage_dump_files(spark: SparkSession, tables: str) -> str:
    return stage_dumps(read_table(spark, tables, "dump_files"))


def read_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Return every parseable page record with its id, title, revision count and last revision text."""
    return parsing.load_dump(
        spark, _stage_dump_files(spark, tables), scratch_path(spark, "pages")
    )


def validate_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid, malformed, incomplete and duplicate records in each dump file."""
    return parsing.validate_dumps(
        read_table(spark, tables, "dump_files"), scratch_path(spark, "quarantine")
    )


def parse_dump_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Convert all film pages in the dumps to CSV records with packed crew and cast."""
    csv_path = scratch_path(spark, "films")
    parsing.parse_dump_to_csv(spark, _stage_dump_files(spark, tables), csv_path)
    return read_packed_csv(spark, csv_path)


def summarize_dump_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Convert all film pages in the dumps to CSV records with a normalised production summary and the cast."""
    csv_path = scratch_path(spark, "summaries")
    parsing.summarize_dump_to_csv(spark, _stage_dump_files(spark, tables), csv_path)
    return read_packed_csv(spark, csv_path)


def export_credit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export the credit report and return each block with its page id from the exported title directory."""
    output_path = scratch_path(spark, "export")
    films_df = parsing.export_credit_report(
        spark, _stage_dump_files(spark, tables), output_path
    )
    blocks_df = films_df.selectExpr(
        "title",
        f"{credit_block_expr('title')} AS block",
        f"{title_key('title')} AS title_key",
    )
    directory_df = read_title_directory(
        spark, f"{output_path}/{parsing.TITLE_DIRECTORY_DIR}"
    )
    joined_df = salted_join(
        blocks_df, directory_df, ["title_key"], salt_by="block", how="left"
    )
    return joined_df.selectExpr("title", "block", "page_id AS directory_page_id")


def dump_to_search_results(spark: SparkSession, tables: str) -> DataFrame:
    """Run every saved search against the films in the dumps and return the ranked hits."""
    clauses_df = read_table(spark, tables, "search_clauses")
    hits_df = end_to_end.run_search_pipeline(
        spark, _stage_dump_files(spark, tables), clauses_df, scratch_path(spark, "run")
    )
    return hits_df.select("query_id", "rank", "page_id", "score", "title")
