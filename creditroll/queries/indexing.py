"""Queries that build the keyword index from the packed records in ``packed_films``."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs import indexing
from creditroll.operators import films, index, repairs
from creditroll.plans.scratch import scratch_path
from creditroll.queries import inputs
from creditroll.sources.index_store import load_index
from creditroll.sources.packed_csv import BACKSLASH_ESCAPE, read_packed_csv
from creditroll.sources.staging import stage_records
from creditroll.sources.tables import read_table


def combine_packed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Combine all appended CSV parts and deduplicate them to one record per page."""
    csv_path = scratch_path(spark, "combined")
    indexing.combine_packed_csv(
        spark, [stage_records(read_table(spark, tables, "packed_films"))], csv_path
    )
    return read_packed_csv(spark, csv_path).selectExpr(
        "bigint(id) AS page_id", "title", "text"
    )


def migrate_legacy_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite backslash-escaped CSV parts in the dialect and layout that indexing expects, and return the records."""
    csv_path = scratch_path(spark, "migrated")
    legacy_path = stage_records(
        read_table(spark, tables, "packed_films"), BACKSLASH_ESCAPE
    )
    indexing.migrate_legacy_csv(spark, [legacy_path], csv_path)
    return read_packed_csv(spark, csv_path)


def index_packed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Build, save and validate the index from the CSV, then reload it and return all postings."""
    path = scratch_path(spark, "index")
    indexing.index_packed_csv(
        spark, [stage_records(read_table(spark, tables, "packed_films"))], path
    )
    indexing.validate_index(spark, path)
    saved_index = load_index(spark, path)
    postings_df = index.postings_with_stats(saved_index).join(
        saved_index.documents, "page_id"
    )
    return postings_df.select("field", "term", "page_id", "dl", "df", "n_docs", "title")


def unpack_records(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each packed film into crew and cast rows."""
    return films.explode_credits(inputs.catalogue(spark, tables))


def recover_glued_casts(spark: SparkSession, tables: str) -> DataFrame:
    """Recover the full cast from legacy records, where regular unpacking finds only the first actor."""
    return repairs.recover_glued_casts(
        films.combine_records(read_table(spark, tables, "packed_films"))
    )


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the index's stored fields for each film."""
    return films.format_list_columns(
        index.search_documents(inputs.catalogue(spark, tables))
    )


def filter_title_contains(
    spark: SparkSession, tables: str, text: str = "terminator"
) -> DataFrame:
    """Return the films whose title term contains ``text``."""
    return index.filter_title_contains(search_documents(spark, tables), text).select(
        "page_id", "title", "title_term"
    )


def build_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Build the postings, with one row per field, term and film."""
    return inputs.postings(spark, tables)


def index_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the term and field statistics used for ranking."""
    return index.index_stats(inputs.index(spark, tables))


def score_bm25(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the BM25 relevance score of every posting."""
    return index.score_bm25(inputs.index(spark, tables))


def approx_distinct_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct terms per field, to size an index before building it."""
    return index.approx_distinct_terms(inputs.postings(spark, tables))
