"""Extract infobox fields and crew credits from film pages, and profile the infobox contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from creditroll.functions import facts
from creditroll.functions.infobox import (
    FILM_TEMPLATE,
    extract_infobox_body,
    infobox_entries,
    parse_infobox_lists,
    get_field_items,
    parse_list_items,
)
from creditroll.functions.sqltext import quote, quote_all, unpivot
from creditroll.model import ROLES
from creditroll.plans.scratch import materialize

NAME_AND_ROLES = ("name", *ROLES)


def extract_infobox(pages: DataFrame, template: str = FILM_TEMPLATE) -> DataFrame:
    """Extract the ``body`` of each page's first infobox, or null if the infobox is unclosed."""
    return pages.selectExpr(
        "page_id", f"{extract_infobox_body('text', template)} AS body"
    )


def infobox_fields(
    infoboxes: DataFrame, keys: Sequence[str] | None = NAME_AND_ROLES
) -> DataFrame:
    """Return one row per top-level field whose key is in ``keys``, or every field if ``keys`` is None.

    ``field_pos`` is the field's position in the infobox before filtering.
    """
    fields = infoboxes.selectExpr(
        "page_id", f"posexplode({infobox_entries('body')}) AS (field_pos, entry)"
    ).select("page_id", "field_pos", "entry.*")
    return fields if keys is None else fields.filter(f"key IN ({quote_all(keys)})")


def split_list_values(fields: DataFrame) -> DataFrame:
    """Explode each field's value into one row per list item, with its position within the field."""
    return fields.selectExpr(
        "*", f"posexplode({parse_list_items('value')}) AS (pos, item)"
    ).select("page_id", "field_pos", "pos", "key", "item")


def extract_credits(
    pages: DataFrame, roles: Sequence[str] = ROLES, template: str = FILM_TEMPLATE
) -> DataFrame:
    """Return one row per page, role and credited name, numbered within the role in source order."""
    unpivot_expr = unpivot(
        "role, names", ((quote(role), get_field_items("lists", role)) for role in roles)
    )
    return (
        pages.selectExpr(
            "page_id", f"{parse_infobox_lists('text', roles, template)} AS lists"
        )
        .selectExpr("page_id", unpivot_expr)
        .selectExpr("page_id", "role", "posexplode(names) AS (pos, name)")
    )


def _join_items_sql(value: str) -> str:
    return f"nullif(array_join({parse_list_items(value)}, '; '), '')"


def release_facts(film_pages: DataFrame) -> DataFrame:
    """Extract each film's release date, running time, budget, countries and studios. Requires no shuffle.

    Missing values are null. If an infobox key is duplicated, the first occurrence is used.
    """
    parsers = {
        "released": (facts.film_date, "released"),
        "runtime": (facts.minutes, "runtime_minutes"),
        "budget": (facts.amount, "budget"),
        "country": (_join_items_sql, "countries"),
        "studio": (_join_items_sql, "studios"),
    }
    value_exprs = (
        f"get(filter(entries, entry -> entry.key = '{key}'), 0).value AS {key}"
        for key in parsers
    )
    return (
        film_pages.selectExpr(
            "page_id",
            "title",
            f"{infobox_entries(extract_infobox_body('text'))} AS entries",
        )
        .selectExpr("page_id", "title", *value_exprs)
        .selectExpr(
            "page_id",
            "title",
            *(f"{parse(key)} AS {alias}" for key, (parse, alias) in parsers.items()),
        )
    )


def role_coverage(film_pages: DataFrame) -> DataFrame:
    """For each crew role, count the films with the field, the films with a parsed name, and the distinct people."""
    crew_lists = materialize(
        film_pages.selectExpr(f"{parse_infobox_lists('text', ROLES)} AS lists"),
        "crew-lists",
    )
    film_counts_sql = ", ".join(
        f"""named_struct(
            'role', '{role}',
            'n_films', count(*),
            'n_with_field', count_if(array_contains(lists.key, '{role}')),
            'n_with_name', count_if(exists(lists, entry -> entry.key = '{role}' AND size(entry.items) > 0)))"""
        for role in ROLES
    )
    people_counts = (
        crew_lists.selectExpr("inline(lists) AS (role, names)")
        .selectExpr("role", "explode(names) AS name")
        .groupBy("role")
        .agg(
            expr("count(*) AS n_credits"),
            expr("count(DISTINCT lower(name)) AS n_people"),
        )
    )
    # Both sides have one row per role, so the broadcast is safe.
    return (
        crew_lists.selectExpr(f"inline(array({film_counts_sql}))")
        .join(broadcast(people_counts), "role", "left")
        .fillna(0)
    )


def infobox_key_census(infoboxes: DataFrame) -> DataFrame:
    """For each infobox key, count its occurrences, the pages that use it, and the pages with a non-empty value.

    Keys are deduplicated within each page's row, so the only shuffle is of partial counts.
    """
    key_lists = [
        ("'field'", "entries.key"),
        ("'film'", "array_distinct(entries.key)"),
        ("'filled'", "array_distinct(filter(entries, entry -> entry.value != '').key)"),
    ]
    return (
        infoboxes.selectExpr(f"{infobox_entries('body')} AS entries")
        .selectExpr(unpivot("counted, keys", key_lists))
        .selectExpr("counted", "explode(keys) AS key")
        .groupBy("key")
        .agg(
            expr("count_if(counted = 'field') AS n_fields"),
            expr("count_if(counted = 'film') AS n_films"),
            expr("count_if(counted = 'filled') AS n_filled"),
        )
        .selectExpr("*", f"key IN ({quote_all(ROLES)}) AS is_role")
    )
