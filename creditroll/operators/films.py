"""The typed film table and its single-string export formats.

Operators that convert between ``text`` and film columns pass all other columns through, such as a file name or
revision id. Extraction never fails: malformed markup produces a film with empty lists.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions import packed
from creditroll.functions.cast import format_cast, cast_mentions, cast_section
from creditroll.functions.infobox import parse_infobox_lists, get_field_items
from creditroll.functions.sqltext import let, matches, quote, unpivot
from creditroll.functions.text import normalized
from creditroll.model import CAST_ROLE, ROLES
from creditroll.operators.infoboxes import NAME_AND_ROLES
from creditroll.plans.sizing import repartition_if_small

CAST_METHODS = {"mentions": cast_mentions, "section": cast_section}

# Fixed literals in a summary record.
SUMMARY_PREFIX = "production info"
SUMMARY_CAST_MARKER = ", movie cast |"

_DECIMAL_ID = r"\A[0-9]{1,18}\z"

# The reason a record cannot be indexed, or null if it is valid.
REJECTION_REASON = f"""CASE
    WHEN id = 'id' AND title = 'title' AND text = 'text' THEN 'header'
    WHEN id IS NULL OR NOT {matches("id", _DECIMAL_ID)} THEN 'bad_id'
    WHEN title IS NULL OR title = '' THEN 'no_title'
    WHEN text IS NULL OR text = '' THEN 'no_text'
END"""


def parse_films(pages: DataFrame, cast_from: str = "mentions") -> DataFrame:
    """Replace each film page's ``text`` with eight crew lists and the cast, without a shuffle.

    ``cast_from`` is "mentions" to match phrases across the whole page or "section" to parse the Cast section.
    """
    parsed = pages.selectExpr(
        "* EXCEPT (text)",
        f"{parse_infobox_lists('text', ROLES)} AS lists",
        f"{CAST_METHODS[cast_from]('text')} AS movie_cast",
    )
    crew_exprs = (f"{get_field_items('lists', role)} AS {role}" for role in ROLES)
    return parsed.selectExpr("* EXCEPT (lists, movie_cast)", *crew_exprs, "movie_cast")


def pack_films(films: DataFrame) -> DataFrame:
    """Serialize each film's crew and cast columns into the packed ``text``."""
    return films.selectExpr(
        f"* EXCEPT ({', '.join(ROLES)}, movie_cast)",
        f"{packed.format_packed_record()} AS text",
    )


def unpack_films(packed_films: DataFrame) -> DataFrame:
    """Deserialize each packed ``text``, in either layout, into eight crew lists and the cast."""
    records = packed_films.selectExpr(
        "* EXCEPT (text)", f"{packed.strip_brackets('text')} AS text"
    )
    crew_exprs = (f"{packed.unpack_names('text', role)} AS {role}" for role in ROLES)
    return records.selectExpr(
        "* EXCEPT (text)", *crew_exprs, f"{packed.unpack_cast('text')} AS movie_cast"
    )


def to_csv_records(packed_films: DataFrame) -> DataFrame:
    """Convert packed films to CSV records by replacing ``page_id`` with a decimal string ``id``."""
    return packed_films.selectExpr("string(page_id) AS id", "* EXCEPT (page_id)")


def combine_parts(*parts: DataFrame) -> DataFrame:
    """Union the parts by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, parts)


def combine_records(records: DataFrame) -> DataFrame:
    """Deduplicate the records of any number of parse runs to one packed film per page id.

    The record with the lexicographically greatest text is kept, so a complete record takes precedence over a
    truncated copy and the result does not depend on input order. For large inputs, partial aggregation keeps
    one record per page in each task, which removes duplicates before the shuffle.
    """
    valid_records = records.filter(f"{REJECTION_REASON} IS NULL").selectExpr(
        "try_cast(id AS bigint) AS page_id", "title", "text"
    )
    return (
        repartition_if_small(valid_records, "page_id")
        .groupBy("page_id")
        .agg(expr("max(struct(text, title)) AS best"))
        .select("page_id", "best.title", "best.text")
    )


def explode_credits(films: DataFrame) -> DataFrame:
    """Return one row per film and credited name, for both crew and cast. ``character_name`` is null for crew."""
    crew = [(quote(role), role, "NULL") for role in ROLES]
    cast = (quote(CAST_ROLE), "movie_cast.actor", "movie_cast.character_name")
    return (
        films.selectExpr("page_id", unpivot("role, names, characters", [*crew, cast]))
        .selectExpr("page_id", "role", "posexplode(names) AS (pos, name)", "characters")
        .selectExpr(
            "page_id", "role", "pos", "name", "characters[pos] AS character_name"
        )
    )


def format_list_columns(films: DataFrame) -> DataFrame:
    """Format any crew and cast list columns as semicolon-separated strings for display."""
    format_exprs = {role: f"array_join({role}, '; ')" for role in ROLES} | {
        "movie_cast": format_cast("movie_cast")
    }
    return films.selectExpr(
        *(f"{format_exprs.get(column, column)} AS {column}" for column in films.columns)
    )


def _summary_sql(text_col: str) -> str:
    field_exprs = ", ".join(
        f"'{key} = ' || nullif(array_join({get_field_items('lists', key)}, ' '), '')"
        for key in NAME_AND_ROLES
    )
    summary_expr = let(
        "lists",
        parse_infobox_lists(text_col, NAME_AND_ROLES),
        f"concat_ws(' | ', '{SUMMARY_PREFIX}', {field_exprs})",
    )
    return normalized(summary_expr)


def production_summary(pages: DataFrame) -> DataFrame:
    """Return one normalised summary line per film page, with its infobox name and crew."""
    return pages.selectExpr("page_id", f"{_summary_sql('text')} AS summary")


def summarize_films(pages: DataFrame) -> DataFrame:
    """Replace each film page's ``text`` with its production summary followed by its cast mentions."""
    cast_expr = format_cast(cast_mentions("text"))
    return pages.selectExpr(
        "* EXCEPT (text)",
        f"{_summary_sql('text')} || '{SUMMARY_CAST_MARKER}' || {cast_expr} AS text",
    )
