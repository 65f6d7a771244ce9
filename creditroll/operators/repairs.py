"""Fuzzy-match misspelled title requests and parse cast lists that have no delimiters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions.cast import ACTOR_CHARACTER_SEPARATOR
from creditroll.functions.infobox import has_infobox
from creditroll.functions.packed import CAST_MARKER, strip_brackets
from creditroll.functions.sqltext import matches, quote_all, unpivot
from creditroll.functions.text import SPACE_AND_TAB, after, title_key, title_term, trim
from creditroll.operators.films import unpack_films
from creditroll.operators.people import explode_film_people, film_people
from creditroll.operators.redirects import follow_redirects, page_outline
from creditroll.operators.terms import near_terms
from creditroll.operators.titles import missing_titles, title_directory
from creditroll.plans.ordering import first_per_group
from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join

# Film alias types, in descending order of priority.
_ALIAS_KINDS = ("title", "redirect", "short_title")
# A requested title needs more than this many characters per edit; otherwise short titles would match anything.
_CHARACTERS_PER_EDIT = 3

# Matched against the two characters around a split point. A name starts with an uppercase or caseless letter.
_CANDIDATE_SPLIT_PATTERN = r"\A\S[\p{Lu}\p{Lo}]"
_LIKELY_SPLIT_PATTERN = r"\A(?:[\p{Ll}\p{Lo}\p{M}]\p{Lu}|\p{Ll}\p{Lo})"


def _build_film_aliases(outline: DataFrame) -> DataFrame:
    """Map each lowercase alias (``term``) to its highest-priority film and the alias ``kind``."""
    films = outline.filter("is_film").select("page_id", "title")
    resolved_redirects = follow_redirects(outline).join(outline, "page_id")
    redirect_aliases = resolved_redirects.selectExpr(
        "final_page_id AS page_id", "title AS alias"
    )
    film_redirects = salted_join(redirect_aliases, films, ["page_id"], salt_by="alias")
    title_aliases = films.selectExpr(
        "*", unpivot("kind, term", [(0, title_key("title")), (2, title_term("title"))])
    )
    aliases = title_aliases.union(
        film_redirects.selectExpr("page_id", "title", "1", title_key("alias"))
    )
    return first_per_group(aliases, ["term"], ["kind", "page_id DESC"])


def rescue_missing_titles(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Fuzzy-match each request whose title is missing from the directory to the most likely film.

    The trimmed title is compared with film titles, redirects to films, and titles without their suffix.
    The match with the lowest edit distance (``edits``) is returned, with its alias type in ``matched``.
    """
    outline = page_outline(pages, f"{has_infobox('text')} AS is_film")
    unmatched = missing_titles(requests, title_directory(outline.filter("is_film")))
    normalized = materialize(
        unmatched.selectExpr(
            "request_id", f"{title_key(trim('title', SPACE_AND_TAB))} AS value"
        ),
        "missing",
    )
    aliases = materialize(
        _build_film_aliases(outline).selectExpr("'title' AS field", "*"), "film-aliases"
    )
    query_values = normalized.filter("value != ''").selectExpr(
        "'title' AS field", "value"
    )
    fuzzy_matches = near_terms(
        repartition_if_small(query_values, "value").distinct(),
        repartition_if_small(aliases),
    )
    candidates = fuzzy_matches.filter(f"length(value) > {_CHARACTERS_PER_EDIT} * edits")
    best_matches = first_per_group(
        candidates, ["value"], ["edits", "kind", "page_id DESC"]
    )
    return salted_join(
        normalized, best_matches, ["value"], salt_by="request_id"
    ).selectExpr(
        "request_id",
        "page_id",
        "title",
        f"array({quote_all(_ALIAS_KINDS)})[kind] AS matched",
        "edits",
    )


def _generate_candidate_splits(packed_films: DataFrame) -> DataFrame:
    """Generate candidate splits of the text between two " as " separators into a character name and the next actor."""
    boundary_chars = "substr(joint, cut, 2)"
    inner_positions = f"filter(sequence(1, length(joint)), cut -> {matches(boundary_chars, _CANDIDATE_SPLIT_PATTERN)})"
    split_positions = f"""CASE
        WHEN joint_no = 0 THEN array(0)
        WHEN joint_no = n_entries THEN array(length(joint))
        ELSE array_append({inner_positions}, length(joint))
    END"""
    return (
        packed_films.filter("startswith(text, '[')")
        .selectExpr(
            "page_id",
            f"split({after(strip_brackets('text'), CAST_MARKER)}, '{ACTOR_CHARACTER_SEPARATOR}') AS joints",
        )
        .selectExpr("*", "size(joints) - 1 AS n_entries")
        .selectExpr(
            "page_id", "n_entries", "posexplode_outer(joints) AS (joint_no, joint)"
        )
        .selectExpr("*", f"explode({split_positions}) AS cut")
        .selectExpr(
            "page_id",
            "joint_no",
            "cut",
            f"{trim('left(joint, cut)', SPACE_AND_TAB)} AS character_name",
            f"{trim('substr(joint, cut + 1)', SPACE_AND_TAB)} AS actor",
            f"{matches(boundary_chars, _LIKELY_SPLIT_PATTERN)} AS looks_glued",
        )
        .selectExpr("*", "lower(actor) AS person")
    )


def recover_glued_casts(packed_films: DataFrame) -> DataFrame:
    """Parse the full cast of each legacy-format record, which has no delimiters between entries.

    In "Ada Lund as CookGreta Gallo as Pilot" a character name is concatenated with the next actor. The text
    is split before the longest name credited anywhere in the catalogue (``known``). The fallback is the
    last lowercase-to-uppercase boundary that leaves an actor name of at least two words.
    """
    candidate_splits = materialize(
        _generate_candidate_splits(packed_films), "cast-cuts"
    )
    credited_people = (
        explode_film_people(film_people(unpack_films(packed_films)))
        .selectExpr("person", "true AS credited")
        .distinct()
    )
    flagged_splits = salted_join(
        candidate_splits,
        credited_people,
        ["person"],
        salt_by="page_id, joint_no",
        how="left",
    ).selectExpr("*", "credited IS NOT NULL AS known")
    sort_order = [
        "known DESC",
        "if(known, cut, 0)",
        "looks_glued DESC",
        "contains(actor, ' ') DESC",
        "cut DESC",
    ]
    unpivot_rows = [
        ("joint_no - 1", "NULL", "character_name", "NULL"),
        ("joint_no", "actor", "NULL", "known"),
    ]
    return (
        first_per_group(flagged_splits, ["page_id", "joint_no"], sort_order)
        .selectExpr("page_id", unpivot("pos, name, plays, is_known", unpivot_rows))
        .groupBy("page_id", "pos")
        .agg(
            expr("max(name) AS actor"),
            expr("max(plays) AS character_name"),
            expr("max(is_known) AS known"),
        )
        .filter("actor != '' AND character_name IS NOT NULL")
    )
