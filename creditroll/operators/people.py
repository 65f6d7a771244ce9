"""Aggregations over people and their films. A person is identified by lower-cased name, across crew and cast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from creditroll.functions.spelling import deletion_key, edit_distance
from creditroll.functions.sqltext import evaluate_once, quote, quote_all, unpivot
from creditroll.functions.text import distinct_lower
from creditroll.model import CAST_ROLE, ROLES
from creditroll.plans.ordering import top_per_group
from creditroll.plans.scratch import materialize, materialize_if_large
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join

TOP_PEOPLE = 50

_NAMES_BY_ROLE = {role: role for role in ROLES} | {CAST_ROLE: "movie_cast.actor"}
_ROLES_BY_BIT = sorted(_NAMES_BY_ROLE)
ALL_PEOPLE_EXPR = distinct_lower(f"concat({', '.join(_NAMES_BY_ROLE.values())})")

# HyperLogLog sketches with 2**12 registers: exact at low cardinality, with a standard error of 1.6 percent otherwise.
_SKETCH_BITS = 12


def film_people(films: DataFrame) -> DataFrame:
    """Return each film with an array of its distinct ``people``."""
    return films.selectExpr("page_id", f"{ALL_PEOPLE_EXPR} AS people")


def explode_film_people(people_by_film: DataFrame) -> DataFrame:
    """Explode the output of :func:`film_people` to one row per film and ``person``, with the film's ``n_people``."""
    # With a plain explode, Spark would evaluate the array a second time just to filter out empty arrays.
    return (
        people_by_film.selectExpr("page_id", "size(people) AS n_people", "people")
        .selectExpr("page_id", "n_people", "explode_outer(people) AS person")
        .filter("person IS NOT NULL")
    )


def count_films_per_person(credits: DataFrame) -> DataFrame:
    """Return ``person, n_films``. The input must have one row per film and person."""
    return credits.groupBy("person").agg(expr("count(*) AS n_films"))


def explode_person_roles(films: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per film, role and distinct person, with ``extra_cols``. ``pos`` starts at 0 for each role."""
    unpivot_expr = unpivot(
        "role, names", ((quote(role), names) for role, names in _NAMES_BY_ROLE.items())
    )
    return films.selectExpr(*extra_cols, unpivot_expr).selectExpr(
        *extra_cols, "role", f"posexplode({distinct_lower('names')}) AS (pos, person)"
    )


def build_role_bitmasks(films: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per film and person, where ``roles`` is a bitmask of the person's roles in the film."""
    role_bit = f"shiftleft(1, int(array_position(array({quote_all(_ROLES_BY_BIT)}), role)) - 1)"
    credits = explode_person_roles(films, "page_id", *extra_cols)
    return credits.groupBy("page_id", *extra_cols, "person").agg(
        expr(f"bit_or({role_bit}) AS roles")
    )


def role_names_sql(bitmask: str) -> str:
    """Return SQL that decodes a :func:`build_role_bitmasks` bitmask into sorted, comma-separated role names."""
    name_exprs = (
        f"if(bit_get({bitmask}, {bit}) = 1, '{role}', NULL)"
        for bit, role in enumerate(_ROLES_BY_BIT)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def person_filmography(films: DataFrame) -> DataFrame:
    """Return each person's films and roles. One row per film, rather than an array, scales to any filmography."""
    credits = materialize_if_large(build_role_bitmasks(films, "title"), "filmographies")
    return salted_join(
        credits, count_films_per_person(credits), ["person"], salt_by="page_id"
    ).selectExpr(
        "person", "page_id", "title", f"{role_names_sql('roles')} AS roles", "n_films"
    )


def top_people_per_role(films: DataFrame, k: int = TOP_PEOPLE) -> DataFrame:
    """Return the top ``k`` people by film count in each role, with their share of the films that credit the role."""
    counts = materialize(
        explode_person_roles(films)
        .groupBy("role", "person")
        .agg(expr("count(*) AS n_films"), expr("count_if(pos = 0) AS n_named_first")),
        "role-counts",
    )
    # One row per role. Each film that credits a role lists exactly one person first, so the sum counts films.
    role_totals = counts.groupBy("role").agg(expr("sum(n_named_first) AS n_filled"))
    return (
        top_per_group(counts, ["role"], ["n_films DESC", "person"], k)
        .join(broadcast(role_totals), "role")
        .selectExpr("role", "rank", "person", "n_films", "n_films / n_filled AS share")
    )


def director_collaborators(films: DataFrame, min_films: int = 2) -> DataFrame:
    """Return the people who hold the same role in at least ``min_films`` of a director's films.

    Credits are paired with directors within each film's row, which avoids a self-join. The pair of a
    director with their own director credit gives their total film count.
    """
    films_with_directors = films.selectExpr(
        "*", f"{distinct_lower('director')} AS directors"
    )
    pair_counts = materialize(
        explode_person_roles(films_with_directors, "directors")
        .selectExpr("explode_outer(directors) AS director", "person", "role")
        .filter("director IS NOT NULL")
        .groupBy("director", "person", "role")
        .agg(expr("count(*) AS n_films"))
        .filter(f"n_films >= {min_films}"),
        "collaborations",
    )
    totals = pair_counts.filter("person = director AND role = 'director'").selectExpr(
        "director", "n_films AS n_directed"
    )
    return salted_join(
        pair_counts.filter("person != director"), totals, ["director"], salt_by="person"
    ).selectExpr(
        "director", "person", "role", "n_films", "n_films / n_directed AS share"
    )


def approx_collaborator_counts(films: DataFrame) -> DataFrame:
    """Return each person's film count and approximate number of distinct collaborators.

    Builds a HyperLogLog sketch of each film's people, then merges the sketches per person. The cost is
    linear in the number of credits rather than quadratic in cast size.
    """
    sketches = (
        explode_film_people(film_people(films))
        .groupBy("page_id")
        .agg(
            expr("collect_list(person) AS people"),
            expr(f"hll_sketch_agg(xxhash64(person), {_SKETCH_BITS}) AS met"),
        )
    )
    return (
        sketches.selectExpr("explode(people) AS person", "met")
        .groupBy("person")
        .agg(
            expr("count(*) AS n_films"),
            expr(
                "greatest(hll_sketch_estimate(hll_union_agg(met)) - 1, 0) AS approx_collaborators"
            ),
        )
    )


def name_variants(people: DataFrame) -> DataFrame:
    """Return all pairs of ``people`` (person, n_films) whose names have an edit distance of exactly one.

    Uses symmetric delete blocking: names are compared only if deleting at most one character from each makes
    them equal. This bounds the candidate pairs by the name length times the number of pairs returned. In a run
    of repeated letters, only the first is deleted.
    """
    deletion_keys = (
        repartition_if_small(people)
        .selectExpr("*", "explode(sequence(0, length(person))) AS position")
        .filter(
            "position < 2 OR substr(person, position, 1) != substr(person, position - 1, 1)"
        )
        .selectExpr(
            f"{deletion_key('person', 'position')} AS shortened", "person", "n_films"
        )
    )
    left, right = (
        deletion_keys.toDF("shortened", f"person_{side}", f"n_films_{side}")
        for side in "ab"
    )
    return (
        left.join(right.hint("merge"), "shortened")
        .filter("person_a < person_b")
        .selectExpr(
            "*", f"{evaluate_once(edit_distance('person_a', 'person_b'))} AS edits"
        )
        .filter("edits = 1")
        .select("person_a", "person_b", "n_films_a", "n_films_b")
        .distinct()
    )
