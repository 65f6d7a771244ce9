"""Input loaders shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditroll.model import INDEXED_FIELDS
from creditroll.operators import pages
from creditroll.operators.films import combine_records, unpack_films
from creditroll.operators.index import (
    SearchIndex,
    build_index,
    build_postings,
    count_terms,
    search_documents,
)
from creditroll.operators.requests import resolve_requests
from creditroll.plans.scratch import materialize, scratch_path
from creditroll.sources.index_store import load_index, save_index
from creditroll.sources.tables import read_table


def load_complete_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot pages that have both a title and text."""
    return pages.flatten_pages(read_table(spark, tables, "wiki_pages"))


def load_film_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot pages that have a film infobox."""
    return pages.film_pages(read_table(spark, tables, "wiki_pages"))


def catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the packed records into typed film rows, one per page."""
    return unpack_films(combine_records(read_table(spark, tables, "packed_films")))


def postings(
    spark: SparkSession, tables: str, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Build the catalogue's postings, for queries that read them only once."""
    return build_postings(search_documents(catalogue(spark, tables)), fields)


def vocabulary(
    spark: SparkSession, tables: str, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Return the catalogue's terms with their document frequencies."""
    return count_terms(postings(spark, tables, fields))


def index(spark: SparkSession, tables: str) -> SearchIndex:
    """Build the catalogue's index, for queries that need no stored fields."""
    return build_index(search_documents(catalogue(spark, tables)))


def load_stored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize the catalogue's documents, so queries that both index and display them decode them only once."""
    return materialize(search_documents(catalogue(spark, tables)), "documents")


def build_and_save_index(spark: SparkSession, tables: str) -> str:
    """Save the catalogue's index and return its path."""
    path = scratch_path(spark, "index")
    save_index(catalogue(spark, tables), path)
    return path


def save_and_reload_index(spark: SparkSession, tables: str) -> SearchIndex:
    """Save the catalogue's index and reload it from storage."""
    return load_index(spark, build_and_save_index(spark, tables))


def load_resolved_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load the search log and resolve the field and value of each request."""
    return resolve_requests(read_table(spark, tables, "search_requests"))
