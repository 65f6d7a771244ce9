"""Jobs that build the persisted index from film CSVs or pages and update it incrementally."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators.edits import PAGE_KEY, edit_versions, snapshot_versions
from creditroll.operators.films import (
    REJECTION_REASON,
    to_csv_records,
    combine_records,
    pack_films,
    parse_films,
    unpack_films,
)
from creditroll.operators.pages import filter_by_infobox
from creditroll.operators.single_search import search_term
from creditroll.plans.scratch import materialize, run_concurrently
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.versions import effective_changes
from creditroll.sources.files import check_no_path_overlap, safe_overwrite_writer
from creditroll.sources.index_store import (
    indexed_versions,
    load_index,
    save_index,
    update_index,
)
from creditroll.sources.packed_csv import (
    BACKSLASH_ESCAPE,
    COLUMNS,
    read_csv_rows,
    write_packed_csv,
)

log = logging.getLogger(__name__)

REJECTED_DIR = "_rejected"


def _split_valid_and_rejected(
    spark: SparkSession, paths: Sequence[str], escape: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV part files once and return the valid records and the rejected records with their ``reason``."""
    reason_expr = f"nvl2(unreadable, 'unreadable', {REJECTION_REASON}) AS reason"
    rows = materialize(
        read_csv_rows(spark, *paths, escape=escape).selectExpr("*", reason_expr),
        "csv-rows",
    )
    return rows.filter("reason IS NULL").select(*COLUMNS), rows.filter(
        "reason IS NOT NULL"
    )


def _write_rejected(rejected: DataFrame, output_path: str) -> None:
    path = f"{output_path}/{REJECTED_DIR}"
    safe_overwrite_writer(rejected, path).parquet(path)


def combine_packed_csv(
    spark: SparkSession, part_paths: Sequence[str], csv_path: str
) -> None:
    """Merge the CSV output of several parse runs into one CSV directory with one record per page."""
    for path in part_paths:
        check_no_path_overlap(spark, path, csv_path)
    records, rejected = _split_valid_and_rejected(spark, part_paths)
    write_packed_csv(to_csv_records(combine_records(records)), csv_path, parts=None)
    _write_rejected(rejected, csv_path)


def migrate_legacy_csv(
    spark: SparkSession, part_paths: Sequence[str], csv_path: str
) -> None:
    """Convert legacy backslash-escaped part files to the current CSV dialect and layout, without deduplicating."""
    for path in part_paths:
        check_no_path_overlap(spark, path, csv_path)
    records, rejected = _split_valid_and_rejected(spark, part_paths, BACKSLASH_ESCAPE)
    write_packed_csv(pack_films(unpack_films(records)), csv_path, parts=None)
    _write_rejected(rejected, csv_path)


def validate_index(spark: SparkSession, index_path: str) -> None:
    """Reload a persisted index and check that searching for one of its titles returns at least one hit."""
    index = load_index(spark, index_path)
    for document in index.documents.select("title_term").take(1):
        n_hits = search_term(index, "title", document.title_term).count()
        if not n_hits:
            raise RuntimeError(
                f"The index at {index_path} does not find its own title {document.title_term!r}."
            )
        log.info(
            "The index at %s has %d hits for the title %r",
            index_path,
            n_hits,
            document.title_term,
        )


def index_packed_csv(
    spark: SparkSession, csv_paths: Sequence[str], index_path: str
) -> None:
    """Index the films in all CSV part files, overwriting any existing index."""
    records, rejected = _split_valid_and_rejected(spark, csv_paths)
    run_concurrently(
        spark,
        lambda: save_index(unpack_films(combine_records(records)), index_path),
        lambda: _write_rejected(rejected, index_path),
    )


def _parse_film_versions(versions: DataFrame) -> DataFrame:
    return parse_films(
        repartition_if_small(filter_by_infobox(versions.filter("NOT deleted")))
    )


def index_snapshot(snapshot: DataFrame, index_path: str) -> None:
    """Index the film pages of a wiki snapshot, storing page versions so :func:`refresh_index` can update it."""
    versions = snapshot_versions(snapshot)
    save_index(_parse_film_versions(versions), index_path, versions)


def refresh_index(edits: DataFrame, index_path: str) -> int:
    """Apply page edits to a persisted index and return the number of changed pages.

    Only the latest edit of each page is parsed. Edits that were already applied or are older than the indexed
    version are ignored, so a refresh is idempotent and safe to retry after an interruption.
    """
    current_versions = indexed_versions(edits.sparkSession, index_path)
    changes = materialize(
        effective_changes(current_versions, edit_versions(edits), PAGE_KEY),
        "winning-edits",
    )
    n_pages = changes.count()
    if n_pages:
        update_index(_parse_film_versions(changes), changes, index_path)
    log.info("Refreshed %d pages in %s", n_pages, index_path)
    return n_pages
