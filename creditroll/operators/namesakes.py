"""Entity resolution for people: disambiguate shared names and merge spelling variants.

Credits with the same name are clustered into one *career* when their films share a crew or cast colleague, directly
or transitively. A rare spelling is merged into a career of a name one edit away on the same evidence. Each name's
longest career is one person. Another career is a separate person if it meets both a minimum share of the name's
films and a minimum film count. Smaller careers are treated as the first person's work with other colleagues.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from creditroll.functions import ties
from creditroll.functions.sqltext import unpivot
from creditroll.operators.people import (
    count_films_per_person,
    name_variants,
    role_names_sql,
    build_role_bitmasks,
)
from creditroll.plans.components import connected_components
from creditroll.plans.ordering import first_per_group, top_per_group
from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import rows_per_task
from creditroll.plans.skew import salted_join, tiled_join

# Pickle the merge code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(ties)

# A spelling is a candidate typo if a name one edit away has at least this many times as many films.
_CANONICAL_SPELLING_RATIO = 2
# Thresholds for treating another career as a separate person: a minimum share of the name's films and a minimum
# film count. The count is one lower if the career has no role in common with the longest career.
_DISTINCT_CAREER_MIN_SHARE = 0.2
_DISTINCT_CAREER_MIN_FILMS = 3
# People with identical film sets link the same credits. A link excludes at most three of them as the shared colleague
# (the name and its two spellings), so this many representatives produce the same links as the full group.
_MAX_REPRESENTATIVES = 4


def _find_canonical_spellings(people: DataFrame) -> DataFrame:
    """Return ``person, usual, n_usual``: each candidate typo, its canonical spelling and that name's film count."""
    cols_a = ("person_a", "n_films_a")
    cols_b = ("person_b", "n_films_b")
    candidates = (
        name_variants(people)
        .selectExpr(
            unpivot(
                "person, n_films, usual, n_usual", [cols_a + cols_b, cols_b + cols_a]
            )
        )
        .filter(f"n_usual >= {_CANONICAL_SPELLING_RATIO} * n_films")
    )
    return first_per_group(candidates, ["person"], ["n_usual DESC", "usual"]).select(
        "person", "usual", "n_usual"
    )


def _get_colleagues(recurring_credits: DataFrame) -> DataFrame:
    """Return ``page_id, colleague`` for people with multiple films, keeping a few representatives per film set."""
    credits = recurring_credits.filter("n_films > 1").select("page_id", "person")
    checksums = (
        expr(f"bit_xor(xxhash64({seed}, page_id)) AS films_{seed}") for seed in (0, 1)
    )
    film_sets = materialize(
        credits.groupBy("person").agg(expr("count(*) AS count"), *checksums),
        "film-sets",
    )
    representatives = top_per_group(
        film_sets, ["count", "films_0", "films_1"], ["person"], _MAX_REPRESENTATIVES
    ).select("person")
    selected_credits = salted_join(
        credits, representatives, ["person"], salt_by="page_id", key_counts=film_sets
    )
    return materialize(
        selected_credits.selectExpr("page_id", "person AS colleague"), "colleagues"
    )


def _find_large_films(recurring_credits: DataFrame, colleagues: DataFrame) -> DataFrame:
    """Find films whose people have fewer total credits than pairs among them. This affects only the query plan."""
    film_stats = recurring_credits.groupBy("page_id").agg(
        expr("count(*) AS n_people"),
        expr("sum(n_films + coalesce(n_usual, 0)) AS n_credits"),
    )
    large_films = film_stats.join(
        colleagues.groupBy("page_id").count(), "page_id"
    ).filter("n_credits < n_people * count")
    n_parts_expr = (
        f"ceil(n_credits / {rows_per_task(recurring_credits.sparkSession)}) AS n_parts"
    )
    return materialize(large_films.selectExpr("page_id", n_parts_expr), "large-films")


def _build_teams_by_colleague(
    named_credits: DataFrame, colleagues: DataFrame
) -> DataFrame:
    """Group credits into one team per name and colleague, merging overlapping teams.

    Each credit holds its film's colleagues in one array, which avoids exploding every pair of people into a row.
    """
    crews = colleagues.groupBy("page_id").agg(expr("collect_list(colleague) AS crew"))
    n_shares_expr = f"ceil(if(name = person, n_films, n_usual) / {rows_per_task(named_credits.sparkSession)}) AS n_shares"
    return (
        named_credits.selectExpr("credit", "page_id", "person", "name", n_shares_expr)
        .join(crews.hint("merge"), "page_id")
        .selectExpr(
            "credit",
            "name",
            "n_shares",
            "pmod(xxhash64(credit), n_shares) AS share",
            "array_remove(array_remove(crew, person), name) AS colleagues",
        )
        .repartition("name", "share")
        .sortWithinPartitions("name", "share")
        .mapInArrow(ties.merged_teams, "b bigint, team bigint")
    )


def _build_teams_by_film(named_credits: DataFrame, films: DataFrame) -> DataFrame:
    """Build one team per credit of ``films``: all same-name credits whose film shares a colleague with its film.

    The colleagues two films share are a subset of the names they share, so a single join finds both.
    """
    left_credits = named_credits.join(films, "page_id").selectExpr(
        "page_id AS film",
        "n_parts",
        "credit AS a",
        "name",
        "person = name AND n_films > 1 AS recurs",
    )
    right_credits = named_credits.selectExpr(
        "page_id", "credit AS b", "name", "person = name AS as_spelt"
    )
    is_other_person = "other -> other.a != a AND other.b != b AND other.name != name"
    return (
        tiled_join(left_credits, right_credits, ["name"], left_by="a", right_by="b")
        # Rows of the same credit are similar, so they compress well when kept together.
        .selectExpr(
            "*",
            "pmod(xxhash64(page_id), n_parts) AS part",
            "recurs AND as_spelt AS is_colleague",
        )
        .repartition("film", "part")
        .groupBy("film", "part", "page_id")
        .agg(expr("collect_list(struct(a, b, name, is_colleague)) AS shared"))
        .filter("size(shared) > 1")
        .selectExpr(
            "shared",
            f"slice(filter(shared, one -> one.is_colleague), 1, {_MAX_REPRESENTATIVES}) AS colleagues",
        )
        .selectExpr("colleagues", "inline(shared)")
        .filter(f"exists(colleagues, {is_other_person})")
        .selectExpr("b", "xxhash64(a) AS team")
    )


def teams(credits: DataFrame) -> DataFrame:
    """Return ``b, team``, where the team keys link each ``credit`` to all same-name credits that share a colleague.

    All colleagues are considered. Each film is either expanded into pairs of its people or compared with their other
    films, whichever produces fewer rows, so a very large crew need not have quadratic cost.
    """
    people = materialize(count_films_per_person(credits), "people")
    candidates = people.join(
        _find_canonical_spellings(people), "person", "left"
    ).filter("n_films > 1 OR usual IS NOT NULL")
    film_counts = people.withColumnRenamed("n_films", "count")
    hashed_credits = salted_join(
        credits, candidates, ["person"], salt_by="page_id", key_counts=film_counts
    ).withColumns(
        {
            "person": xxhash64("person"),
            "usual": expr("nvl2(usual, xxhash64(usual), NULL)"),
        }
    )
    recurring_credits = materialize(
        hashed_credits.select("credit", "page_id", *candidates.columns),
        "recurring-credits",
    )
    named_credits = recurring_credits.selectExpr(
        "*", "explode(nvl2(usual, array(person, usual), array(person))) AS name"
    )
    colleagues = _get_colleagues(recurring_credits)
    large_films = _find_large_films(recurring_credits, colleagues)
    small_film_teams = _build_teams_by_colleague(
        *(
            df.join(large_films, "page_id", "left_anti")
            for df in (named_credits, colleagues)
        )
    )
    return small_film_teams.union(_build_teams_by_film(named_credits, large_films))


def _assign_careers(credits: DataFrame) -> DataFrame:
    """Link credits to each team's first credit and use the connected component as ``career``, null if unlinked."""
    memberships = materialize(teams(credits), "teams")
    first_credits = materialize(
        memberships.groupBy("team")
        .agg(expr("min(b) AS a"), expr("count(*) AS count"))
        .filter("count > 1"),
        "firsts",
    )
    edges = salted_join(
        memberships, first_credits, ["team"], salt_by="b", key_counts=first_credits
    ).filter("a != b")
    careers = connected_components(edges.select("a", "b").distinct())
    return credits.join(careers.toDF("credit", "career"), "credit", "left").drop(
        "credit"
    )


def _summarize_careers(credits: DataFrame) -> DataFrame:
    """Return each career's most frequent spelling, first film under that spelling, film count and roles."""
    roles_expr = "bit_or(roles) AS roles"
    return (
        credits.groupBy("career", "person")
        .agg(
            expr("count(*) AS n_films"),
            expr("min(page_id) AS first_page_id"),
            expr(roles_expr),
        )
        .groupBy("career")
        .agg(
            expr("min(struct(-n_films, person, first_page_id)) AS commonest"),
            expr("sum(n_films) AS n_films"),
            expr(roles_expr),
        )
        .select(
            "career", "commonest.person", "commonest.first_page_id", "n_films", "roles"
        )
    )


def _summarize_names(careers: DataFrame) -> DataFrame:
    """Return each name's ``longest`` career, total film count and ``count`` of careers."""
    return careers.groupBy("person").agg(
        expr("min(struct(-n_films, first_page_id, roles)) AS longest"),
        expr("sum(n_films) AS n_under_name"),
        expr("count(*) AS count"),
    )


def _assign_person_ids(careers: DataFrame, name_stats: DataFrame) -> DataFrame:
    is_distinct_person = (
        f"n_films >= {_DISTINCT_CAREER_MIN_SHARE} * n_under_name "
        f"AND n_films >= {_DISTINCT_CAREER_MIN_FILMS} - int(roles & longest.roles = 0)"
    )
    person_id_expr = f"person || '#' || if({is_distinct_person}, first_page_id, longest.first_page_id) AS person_id"
    careers_with_stats = salted_join(
        careers, name_stats, ["person"], salt_by="first_page_id", key_counts=name_stats
    )
    return careers_with_stats.selectExpr(*careers.columns, person_id_expr)


def separate_namesakes(films: DataFrame) -> DataFrame:
    """Return one row per film and lower-cased credited ``name``, with its ``roles`` and resolved identity.

    ``person`` is the individual's canonical spelling. ``person_id`` appends the id of one of their films
    to distinguish people with the same name.
    """
    # The ids are arbitrary, but unique and stable once materialized.
    indexed_credits = build_role_bitmasks(films).selectExpr(
        "*", "monotonically_increasing_id() AS credit"
    )
    credits = materialize(
        _assign_careers(materialize(indexed_credits, "credits")), "career-credits"
    )
    linked_credits = credits.filter("career IS NOT NULL")
    careers = materialize(_summarize_careers(linked_credits), "careers")
    # An unlinked credit is a singleton career, so it can skip the aggregation and the join back.
    singletons = credits.filter("career IS NULL").selectExpr(
        "*", "page_id AS first_page_id", "1L AS n_films"
    )
    name_stats = materialize(
        _summarize_names(careers.union(singletons.select(*careers.columns))), "names"
    )
    identities = _assign_person_ids(careers, name_stats).select(
        "career", "person", "person_id"
    )
    career_sizes = careers.withColumnRenamed("n_films", "count")
    resolved = salted_join(
        linked_credits.withColumnRenamed("person", "name"),
        identities,
        ["career"],
        salt_by="page_id",
        key_counts=career_sizes,
    )
    resolved = resolved.union(
        _assign_person_ids(singletons, name_stats)
        .selectExpr("*", "person AS name")
        .select(*resolved.columns)
    )
    return resolved.selectExpr(
        "page_id", "name", f"{role_names_sql('roles')} AS roles", "person", "person_id"
    )
