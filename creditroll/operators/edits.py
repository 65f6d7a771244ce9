"""Order page edits relative to the snapshot and track the resulting credit changes.

Snapshot pages and edits are normalised to one schema, *page versions*: ``page_id, title, text, rev_id,
version, deleted``. A version with a null title or text is treated as a deletion.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions.infobox import has_infobox, parse_infobox_lists
from creditroll.functions.sqltext import evaluate_once, unpivot
from creditroll.model import PAGE_VERSION_TYPE, ROLES
from creditroll.operators.films import pack_films, parse_films
from creditroll.operators.pages import current_pages
from creditroll.plans.ordering import LAST, SUM, with_running_aggregates
from creditroll.plans.scratch import materialize, materialize_if_large
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join
from creditroll.plans.versions import get_latest_records

PAGE_KEY = ("page_id",)
PAGE_VERSION_SCHEMA = f"page_id bigint, title string, text string, rev_id bigint, version {PAGE_VERSION_TYPE}, deleted boolean"


def _to_page_versions(
    pages: DataFrame, rev_id_expr: str, deleted_expr: str
) -> DataFrame:
    """Convert pages to versions ordered by timestamp. The snapshot wins ties, as it already includes those edits."""
    return pages.selectExpr(
        "page_id",
        "title",
        "text",
        f"{rev_id_expr} AS rev_id",
        f"struct(edited_at, {rev_id_expr} IS NULL AS in_snapshot, {rev_id_expr} AS rev_id) AS version",
        f"{deleted_expr} OR title IS NULL OR text IS NULL AS deleted",
    )


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Return one version per snapshot page. Incomplete pages are included so that they supersede older edits."""
    return _to_page_versions(current_pages(snapshot), "bigint(NULL)", "false")


def edit_versions(edits: DataFrame) -> DataFrame:
    """Return one page version per edit."""
    return _to_page_versions(edits, "rev_id", "deleted IS TRUE")


def film_versions(versions: DataFrame) -> DataFrame:
    """Convert page versions to film versions, marking any that is not a film page as deleted."""
    is_deleted = evaluate_once(f"deleted OR NOT {has_infobox('text')}")
    return versions.selectExpr(
        "* EXCEPT (deleted)", f"{is_deleted} AS deleted"
    ).selectExpr("* EXCEPT (text)", "if(deleted, NULL, text) AS text")


def packed_film_versions(versions: DataFrame) -> DataFrame:
    """Return film versions with the page text replaced by the packed record."""
    return pack_films(parse_films(film_versions(versions)))


def _credit_set_sql(text_col: str, deleted_col: str) -> str:
    """Build SQL for the distinct (role, name) pairs of a film page. Deleted and non-film pages give an empty array."""
    credit = "named_struct('role', entry.key, 'name', name)"
    pairs = f"flatten(transform({parse_infobox_lists(text_col, ROLES)}, entry -> transform(entry.items, name -> {credit})))"
    return f"if({deleted_col} IS NOT TRUE AND {has_infobox(text_col)}, array_distinct({pairs}), array())"


def _diff_credits(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per credit added or removed between the ``before`` and ``after`` arrays."""
    diffs = [
        ("'added'", "array_except(after, before)"),
        ("'removed'", "array_except(before, after)"),
    ]
    by_change = df.selectExpr(*passthrough_columns, unpivot("change, credits", diffs))
    return by_change.selectExpr(*passthrough_columns, "inline(credits)", "change")


def credit_changes(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the net crew credits added or removed by the edits. Only edited pages are parsed."""
    base_versions = snapshot_versions(snapshot).join(
        edits.select("page_id").distinct(), "page_id", "left_semi"
    )
    changed = (
        get_latest_records(edit_versions(edits), PAGE_KEY)
        .join(
            base_versions.selectExpr(
                "page_id", "struct(text, version, deleted) AS old"
            ),
            "page_id",
            "left",
        )
        .filter("old IS NULL OR version > old.version")
    )
    credit_sets = repartition_if_small(changed).selectExpr(
        "page_id",
        f"{_credit_set_sql('old.text', 'old.deleted')} AS before",
        f"{_credit_set_sql('text', 'deleted')} AS after",
    )
    return _diff_credits(credit_sets, "page_id")


def credit_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per page, credit and interval of consecutive versions containing it.

    Each version is diffed against the previous one, and only the differences are passed downstream. A credit's
    changes alternate between added and removed, so the next change after an addition closes its interval.
    """
    parsed = edits.selectExpr(
        "page_id",
        "rev_id",
        "edited_at",
        f"{_credit_set_sql('text', 'deleted')} AS after",
    )
    versions = materialize(parsed.distinct(), "versions")
    numbered = with_running_aggregates(
        versions,
        PAGE_KEY,
        ["edited_at", "rev_id"],
        version_no=(SUM, "1"),
        previous=(LAST, "after"),
    ).selectExpr("*", "coalesce(previous, array()) AS before")
    changes = materialize_if_large(
        _diff_credits(numbered, "page_id", "rev_id", "edited_at", "version_no"),
        "credit-changes",
    )
    intervals = with_running_aggregates(
        changes,
        ["page_id", "role", "name"],
        ["version_no DESC"],
        ending=(LAST, "struct(version_no, edited_at)"),
    ).filter("change = 'added'")
    version_counts = versions.groupBy("page_id").agg(
        expr("count(*) AS n_page_versions")
    )
    return salted_join(
        materialize_if_large(intervals, "credit-runs"),
        version_counts,
        PAGE_KEY,
        salt_by="rev_id",
    ).selectExpr(
        "page_id",
        "role",
        "name",
        "rev_id AS from_rev_id",
        "edited_at AS valid_from",
        "ending.edited_at AS valid_to",
        "coalesce(ending.version_no, n_page_versions) - version_no AS n_versions",
    )
