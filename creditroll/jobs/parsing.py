"""Jobs that ingest XML dumps. Each job reads the XML once and quarantines corrupt records."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.infobox import has_infobox
from creditroll.operators.dump_health import summarize_dump_health
from creditroll.operators.films import (
    to_csv_records,
    pack_films,
    parse_films,
    summarize_films,
)
from creditroll.operators.titles import title_directory
from creditroll.plans.scratch import cached, materialize, run_concurrently
from creditroll.sources.directories import write_title_directory
from creditroll.sources.dumps import (
    IS_DAMAGED,
    split_dump_values,
    parse_records,
    read_dump,
)
from creditroll.sources.files import (
    check_no_path_overlap,
    overwrite_table,
    safe_overwrite_writer,
)
from creditroll.sources.packed_csv import DEFAULT_PARTS, write_packed_csv
from creditroll.sources.reports import SINGLE_LINE_TITLE_EXPR, write_credit_report

log = logging.getLogger(__name__)

# Spark ignores paths that start with an underscore, so this can be nested inside an output directory.
QUARANTINE_DIR = "_quarantine"
REPORT_DIR = "report"
TITLE_DIRECTORY_DIR = "directory"
ALTERED_TITLES_DIR = "_altered_titles"


def select_films_and_damaged_records(records: DataFrame) -> DataFrame:
    """Filter dump records to complete film pages and corrupt records, keeping the raw XML only for the latter."""
    return records.filter(
        f"{IS_DAMAGED} OR status = 'usable' AND {has_infobox('text')}"
    ).selectExpr(
        "* EXCEPT (n_revisions, record)", f"if({IS_DAMAGED}, record, NULL) AS record"
    )


def _write_quarantine(records: DataFrame, path: str) -> None:
    safe_overwrite_writer(
        records.filter(IS_DAMAGED).selectExpr("file", "status AS reason", "record"),
        path,
    ).parquet(path)


def load_dump(spark: SparkSession, dump_path: str, table_path: str) -> DataFrame:
    """Load dumps into a Parquet table partitioned by record status, and return its readable pages."""
    check_no_path_overlap(spark, dump_path, table_path)
    records = read_dump(spark, dump_path).selectExpr(
        "* EXCEPT (record)", f"if({IS_DAMAGED}, record, NULL) AS record"
    )
    table = overwrite_table(records, table_path, "status")
    return table.filter(f"NOT {IS_DAMAGED}").select(
        "page_id", "title", "n_revisions", "text"
    )


def validate_dumps(dump_files: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the unusable records in a table of dump files, and return a health summary per file."""
    records = materialize(
        parse_records(split_dump_values(dump_files)).selectExpr(
            "file_id",
            "file_name",
            "status",
            "page_id",
            "if(status = 'usable', NULL, record) AS record",
        ),
        "record-statuses",
    )
    unusable = records.filter("status != 'usable'").selectExpr(
        "file_id", "file_name", "status AS reason", "record"
    )
    overwrite_table(unusable, quarantine_path)
    return summarize_dump_health(dump_files, records)


def _dump_to_csv(
    spark: SparkSession,
    dump_path: str,
    csv_path: str,
    parts: int | None,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    check_no_path_overlap(spark, dump_path, csv_path)
    with cached(
        transform(select_films_and_damaged_records(read_dump(spark, dump_path)))
    ) as records:
        write_packed_csv(
            to_csv_records(records.filter("status = 'usable'")), csv_path, parts
        )
        _write_quarantine(records, f"{csv_path}/{QUARANTINE_DIR}")


def parse_dump_to_csv(
    spark: SparkSession,
    dump_path: str,
    csv_path: str,
    parts: int | None = DEFAULT_PARTS,
) -> None:
    """Write one CSV record with packed crew and cast for each film page in the dumps."""
    _dump_to_csv(
        spark, dump_path, csv_path, parts, lambda pages: pack_films(parse_films(pages))
    )


def summarize_dump_to_csv(
    spark: SparkSession,
    dump_path: str,
    csv_path: str,
    parts: int | None = DEFAULT_PARTS,
) -> None:
    """Write one CSV record with a normalized production summary and the cast for each film page in the dumps."""
    _dump_to_csv(spark, dump_path, csv_path, parts, summarize_films)


def export_credit_report(
    spark: SparkSession, dump_path: str, output_path: str
) -> DataFrame:
    """Write the credit report and title directory for the films in the dumps, and return those films.

    The report format does not support line breaks in titles, so affected films are also listed in a separate table.
    """
    output_paths = [
        f"{output_path}/{name}"
        for name in (
            REPORT_DIR,
            TITLE_DIRECTORY_DIR,
            QUARANTINE_DIR,
            ALTERED_TITLES_DIR,
        )
    ]
    check_no_path_overlap(spark, dump_path, *output_paths)
    report_path, directory_path, quarantine_path, altered_titles_path = output_paths
    parsed = materialize(
        parse_films(select_films_and_damaged_records(read_dump(spark, dump_path))).drop(
            "movie_cast"
        ),
        "films",
    )
    films = parsed.filter("status = 'usable'")
    n_films, n_altered, *_ = run_concurrently(
        spark,
        films.count,
        lambda: overwrite_table(
            films.filter(f"title != {SINGLE_LINE_TITLE_EXPR}").select(
                "page_id", "title"
            ),
            altered_titles_path,
        ).count(),
        lambda: write_credit_report(films, report_path),
        lambda: write_title_directory(title_directory(films), directory_path),
        lambda: _write_quarantine(parsed, quarantine_path),
    )
    log.info("Parsed %d films into %s", n_films, output_path)
    if n_altered:
        log.warning(
            "%d titles are written without their line breaks; see %s",
            n_altered,
            altered_titles_path,
        )
    return films
