"""Queries that apply the change feed in ``page_edits`` to the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs import indexing, snapshots
from creditroll.operators import edits
from creditroll.operators.index import postings_with_stats
from creditroll.plans.scratch import scratch_path
from creditroll.plans.sizing import repartition_if_small
from creditroll.sources.index_store import load_index
from creditroll.sources.tables import read_table


def merge_page_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all edits into the snapshot and return the resulting page table."""
    path = scratch_path(spark, "pages")
    snapshots.create_page_table(read_table(spark, tables, "wiki_pages"), path)
    snapshots.merge_page_edits(read_table(spark, tables, "page_edits"), path)
    return snapshots.get_page_table(spark, path).read()


def refresh_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the snapshot, apply the edits to the saved index and return all postings."""
    path = scratch_path(spark, "index")
    indexing.index_snapshot(read_table(spark, tables, "wiki_pages"), path)
    indexing.refresh_index(read_table(spark, tables, "page_edits"), path)
    return postings_with_stats(load_index(spark, path)).select(
        "field", "term", "page_id", "dl", "df", "n_docs"
    )


def credit_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crew credits added or removed by edits since the snapshot."""
    return edits.credit_changes(
        read_table(spark, tables, "wiki_pages"), read_table(spark, tables, "page_edits")
    )


def credit_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return when each crew credit was added to a page and when it was removed."""
    return edits.credit_history(
        repartition_if_small(read_table(spark, tables, "page_edits"))
    )
