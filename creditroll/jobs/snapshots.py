"""Jobs that load a wiki snapshot and its edits into persisted tables."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators.edits import (
    PAGE_KEY,
    PAGE_VERSION_SCHEMA,
    edit_versions,
    snapshot_versions,
)
from creditroll.operators.films import parse_films
from creditroll.operators.infoboxes import release_facts
from creditroll.operators.pages import film_pages
from creditroll.plans.versions import get_latest_records
from creditroll.sources.files import overwrite_table
from creditroll.sources.versioned_table import VersionedTable


def load_film_table(
    snapshot: DataFrame, table_path: str, cast_source: str = "mentions"
) -> DataFrame:
    """Overwrite the table at ``table_path`` with the snapshot's films, using typed array columns, and return it."""
    return overwrite_table(parse_films(film_pages(snapshot), cast_source), table_path)


def load_release_facts(snapshot: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table at ``table_path`` with the typed release facts of the snapshot's films, and return it."""
    return overwrite_table(release_facts(film_pages(snapshot)), table_path)


def get_page_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of current pages: ``page_id, title, text, rev_id``."""
    return VersionedTable(spark, path, PAGE_KEY, PAGE_VERSION_SCHEMA)


def create_page_table(snapshot: DataFrame, path: str) -> None:
    """Create or replace the page table from a snapshot."""
    get_page_table(snapshot.sparkSession, path).replace(snapshot_versions(snapshot))


def merge_page_edits(edits: DataFrame, path: str) -> None:
    """Merge inserts, updates, renames and deletes into the page table. Stale and duplicate edits have no effect."""
    get_page_table(edits.sparkSession, path).merge(
        get_latest_records(edit_versions(edits), PAGE_KEY)
    )
