"""Queries over the saved credit reports and title directories in ``report_files``."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs import searching
from creditroll.operators import reports
from creditroll.operators.films import format_list_columns
from creditroll.plans.scratch import scratch_path
from creditroll.sources.directories import parse_offsets
from creditroll.sources.reports import (
    split_report_values,
    parse_blocks_with_offsets,
    read_report_chunks,
)
from creditroll.sources.staging import stage_texts
from creditroll.sources.tables import read_table


def _read_report_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "report_files")


def read_credit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Read the reports from staged text files and return one row per credit line."""
    staging_dir = stage_texts(_read_report_files(spark, tables), "report")
    return reports.parse_report_credits(
        parse_blocks_with_offsets(read_report_chunks(spark, staging_dir))
    )


def collect_credits(spark: SparkSession, tables: str) -> DataFrame:
    """Return one crew row per film in the reports, with an ordered list of names for each role."""
    credits = reports.parse_report_credits(
        parse_blocks_with_offsets(
            split_report_values(_read_report_files(spark, tables))
        )
    )
    return format_list_columns(reports.collect_credits(credits))


def lookup_report_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest report block for each requested title, if one exists."""
    requests = read_table(spark, tables, "title_requests")
    return searching.lookup_report_titles(
        requests, stage_texts(_read_report_files(spark, tables), "report")
    )


def lookup_by_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Look up each requested title in the saved directories and return its block, or flag the entry as stale."""
    staging_dirs = (
        stage_texts(_read_report_files(spark, tables), column)
        for column in ("report", "offsets")
    )
    requests = read_table(spark, tables, "title_requests")
    return searching.lookup_by_directory(
        requests, *staging_dirs, scratch_path(spark, "directory-problems")
    )


def read_title_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Return the titles and byte offsets in the saved directories. Unreadable directories are reported separately."""
    report_files = _read_report_files(spark, tables)
    searching.list_unreadable_directories(
        report_files, scratch_path(spark, "unreadable-directories")
    )
    return parse_offsets(report_files)


def audit_title_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each saved title offset with the actual offset in the report."""
    report_files = _read_report_files(spark, tables)
    return reports.audit_offsets(
        parse_offsets(report_files),
        parse_blocks_with_offsets(split_report_values(report_files)),
    )
