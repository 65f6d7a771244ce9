"""Wiki page transformations: select the current revision, filter to film pages and normalize text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditroll.functions import text, wikitext
from creditroll.functions.infobox import FILM_TEMPLATE, has_infobox
from creditroll.plans.sizing import repartition_if_small


def current_pages(snapshot: DataFrame) -> DataFrame:
    """Return every snapshot page with the text and timestamp (``edited_at``) of its last listed revision."""
    return snapshot.selectExpr(
        "id AS page_id",
        "title",
        "try_element_at(revision.text, -1) AS text",
        "try_element_at(revision.timestamp, -1) AS edited_at",
    )


def drop_incomplete(
    pages: DataFrame, required_cols: Sequence[str] = ("page_id", "title", "text")
) -> DataFrame:
    """Drop pages with a null in any of ``required_cols``. Empty strings count as present."""
    return pages.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
    )


def flatten_pages(snapshot: DataFrame) -> DataFrame:
    """Return the complete pages of a snapshot. Missing text never falls back to an earlier revision."""
    return drop_incomplete(current_pages(snapshot).drop("edited_at"))


def filter_by_infobox(pages: DataFrame, template: str = FILM_TEMPLATE) -> DataFrame:
    """Return the pages that open an infobox of exactly this template, ignoring comments."""
    return pages.filter(has_infobox("text", template))


def film_pages(snapshot: DataFrame) -> DataFrame:
    """Return the complete film pages of a snapshot, repartitioned if needed so extraction uses all cores."""
    return repartition_if_small(filter_by_infobox(flatten_pages(snapshot)))


def count_films(snapshot: DataFrame) -> DataFrame:
    """Count all pages, complete pages and film pages in a single scan, returning one row."""
    is_complete = "title IS NOT NULL AND text IS NOT NULL"
    return current_pages(snapshot).selectExpr(
        "count(*) AS n_pages",
        f"count_if({is_complete}) AS n_complete",
        f"count_if({is_complete} AND {has_infobox('text')}) AS n_films",
    )


def resolve_links(pages: DataFrame) -> DataFrame:
    """Replace the links in each page's text with their labels, and count the links replaced."""
    return pages.selectExpr(
        "page_id",
        f"{wikitext.replace_links_with_labels('text')} AS text",
        f"size({wikitext.links('text')}) AS n_links",
    )


def normalize_text(pages: DataFrame) -> DataFrame:
    """Normalize each page's text to lower-case ASCII words and field punctuation."""
    return pages.selectExpr("page_id", f"{text.normalized('text')} AS normalized")


def normalize_titles(pages: DataFrame) -> DataFrame:
    """Derive each page's search term and directory key from its title."""
    return pages.selectExpr(
        "page_id",
        f"{text.title_term('title')} AS title_term",
        f"{text.title_key('title')} AS title_key",
    )
