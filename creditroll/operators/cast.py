"""Extract cast rows from film pages."""

from pyspark.sql import DataFrame

from creditroll.functions.cast import cast_mentions, cast_section
from creditroll.functions.text import distinct_lower

DEFAULT_CAST_LIMIT = 11


def _explode_cast(pages: DataFrame, cast_expr: str, *page_columns: str) -> DataFrame:
    return pages.selectExpr(
        "page_id", *page_columns, f"posexplode({cast_expr}) AS (pos, member)"
    ).select("page_id", "pos", *page_columns, "member.*")


def extract_cast_mentions(pages: DataFrame) -> DataFrame:
    """Return one row per "Actor Name as Character Name" phrase anywhere in a page, including prose."""
    return _explode_cast(pages, cast_mentions("text"))


def extract_cast_section(pages: DataFrame) -> DataFrame:
    """Return one row per parseable bullet in a page's Cast section."""
    return _explode_cast(pages, cast_section("text"))


def first_cast(pages: DataFrame, n: int = DEFAULT_CAST_LIMIT) -> DataFrame:
    """Return the first ``n`` cast mentions of each page, with the page title."""
    return _explode_cast(pages, f"slice({cast_mentions('text')}, 1, {n})", "title")


def cast_method_agreement(pages: DataFrame) -> DataFrame:
    """Compute the per-page Jaccard similarity of the actors found in cast mentions and in the Cast section."""
    return (
        pages.selectExpr(
            "page_id",
            f"{distinct_lower(cast_mentions('text') + '.actor')} AS mentioned",
            f"{distinct_lower(cast_section('text') + '.actor')} AS listed",
        )
        .selectExpr(
            "page_id",
            "size(mentioned) AS n_mentioned",
            "size(listed) AS n_listed",
            "size(array_intersect(mentioned, listed)) AS n_both",
        )
        .selectExpr(
            "*", "try_divide(n_both, n_mentioned + n_listed - n_both) AS agreement"
        )
    )
