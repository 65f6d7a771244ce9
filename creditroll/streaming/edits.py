"""Streaming jobs over page edits: film table upserts and saved-search alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from creditroll.operators.edits import (
    PAGE_KEY,
    PAGE_VERSION_SCHEMA,
    edit_versions,
    packed_film_versions,
    snapshot_versions,
)
from creditroll.operators.films import parse_films
from creditroll.operators.index import TERM_KEY, build_postings, search_documents
from creditroll.operators.pages import drop_incomplete, filter_by_infobox
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join
from creditroll.plans.versions import get_latest_records
from creditroll.sources.versioned_table import VersionedTable
from creditroll.streaming.control import Stream

_ALERT_KEY = ("clause_id", "page_id")
_ALERT_SCHEMA = "clause_id bigint, page_id bigint, first_edited_at timestamp, n_edits bigint, version bigint, deleted boolean"


def get_film_table(spark: SparkSession, config: Stream) -> VersionedTable:
    """Return the output table of :func:`start_film_upserts`: ``page_id, title, rev_id`` and the packed ``text``."""
    return VersionedTable(spark, config.output, PAGE_KEY, PAGE_VERSION_SCHEMA)


def start_film_upserts(
    edits: DataFrame, snapshot: DataFrame, config: Stream
) -> StreamingQuery:
    """Upsert edits into the packed film table. ``snapshot`` is read only to initialize the table on the first run.

    The table's merge resolves conflicting versions by edit time, so the streaming query is stateless.
    """
    table = get_film_table(edits.sparkSession, config)
    if not table.exists():
        table.replace(
            packed_film_versions(repartition_if_small(snapshot_versions(snapshot)))
        )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        table.merge(
            packed_film_versions(
                get_latest_records(
                    repartition_if_small(edit_versions(batch), *PAGE_KEY), PAGE_KEY
                )
            )
        )

    return config.start(
        edits.sparkSession, edits.writeStream.foreachBatch(upsert_batch)
    )


def get_alert_table(spark: SparkSession, config: Stream) -> VersionedTable:
    """Return the output table of :func:`start_alerts`: ``clause_id, page_id, first_edited_at, n_edits``."""
    return VersionedTable(spark, config.output, _ALERT_KEY, _ALERT_SCHEMA)


def _match_edits_to_clauses(edits: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return one row per edit and non-negated term clause whose term appears in the edited film page."""
    term_clauses = clauses.filter(
        "kind = 'term' AND occur IS DISTINCT FROM 'must_not'"
    ).selectExpr("clause_id", "field", "lower(value) AS term")
    films = parse_films(
        filter_by_infobox(drop_incomplete(edits.filter("deleted IS NOT TRUE")))
    )
    postings = build_postings(
        search_documents(films, "rev_id", "edited_at"),
        keys=["page_id", "rev_id", "edited_at"],
    )
    return salted_join(postings, term_clauses, TERM_KEY, salt_by="rev_id").select(
        *_ALERT_KEY, "rev_id", "edited_at"
    )


def start_alerts(
    edits: DataFrame, clauses: DataFrame, config: Stream
) -> StreamingQuery:
    """Upsert one alert per non-negated term clause and film page with an edit that matches the term.

    An alert's edit count increases monotonically, so using it as the row version makes batch replays idempotent.
    """
    spark = edits.sparkSession
    alerts = (
        _match_edits_to_clauses(edits, clauses)
        .dropDuplicates(["clause_id", "rev_id"])
        .groupBy(*_ALERT_KEY)
        .agg(expr("min(edited_at) AS first_edited_at"), expr("count(*) AS n_edits"))
        .selectExpr("*", "n_edits AS version", "false AS deleted")
    )
    table = get_alert_table(spark, config)
    writer = alerts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _batch_id: table.merge(batch)
    )
    return config.start(spark, writer)
