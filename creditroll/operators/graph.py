"""Graph algorithms on the collaboration network.

The network is modelled as a bipartite graph of people and films, with one edge per credit. Person-to-person
edges would grow quadratically with cast size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, lower

from creditroll.operators.people import (
    explode_film_people,
    count_films_per_person,
    film_people,
)
from creditroll.plans.components import connected_components, relabel
from creditroll.plans.scratch import materialize, materialize_with_count
from creditroll.plans.sizing import rows_per_task
from creditroll.plans.skew import salted_join

DAMPING = 0.85
ITERATIONS = 20

_ITERATIONS_PER_CHECKPOINT = 10


def _materialize_credits(films: DataFrame) -> DataFrame:
    return materialize(explode_film_people(film_people(films)), "credits")


def _get_first_film_per_person(credits: DataFrame) -> DataFrame:
    first_films = credits.groupBy("person").agg(
        expr("min(page_id) AS film"), expr("count(*) AS count")
    )
    return materialize(first_films, "first-films")


def _assign_components(credits: DataFrame) -> DataFrame:
    """Return ``person, network``, where ``network`` is the id of one film in the person's connected component.

    Each film is linked to the first film of each of its people. This gives the same connectivity as the
    credits with a much smaller graph of integer ids.
    """
    people = _get_first_film_per_person(credits)
    edges = salted_join(
        credits, people, ["person"], salt_by="page_id", key_counts=people
    ).filter("page_id != film")
    components = connected_components(edges.selectExpr("film AS a", "page_id AS b"))
    members = relabel(
        people.selectExpr("person", "film AS network"),
        "network",
        components,
        salt_by="person",
    )
    return materialize(members, "network-members")


def collaboration_components(films: DataFrame) -> DataFrame:
    """Return each person's connected component, labelled by its alphabetically first member, and its size."""
    members = _assign_components(_materialize_credits(films))
    sizes = members.groupBy("network").agg(
        expr("min(person) AS component"), expr("count(*) AS n_people")
    )
    return salted_join(members, sizes, ["network"], salt_by="person").drop("network")


def _build_chain_shortcuts(credits: DataFrame, source: Column) -> DataFrame:
    """Return ``start, person, length`` for the paths from both ends of an unbranched chain to each interior person.

    An interior person has exactly two films, each with one other person. Pointer jumping doubles the path
    length in every pass, so the search does not need one iteration per link of a long chain.
    """
    inner_flags = credits.groupBy("person").agg(
        expr("count(*) = 2 AND every(n_people = 2) AS is_inner")
    )
    pair_credits = credits.filter("n_people = 2").select("page_id", "person")
    paths = (
        pair_credits.join(
            inner_flags.filter("is_inner").filter(col("person") != source),
            "person",
            "left_semi",
        )
        .join(pair_credits.toDF("page_id", "start"), "page_id")
        .filter("start != person")
        .selectExpr(
            "person",
            "page_id AS first_film",
            "start",
            "page_id AS last_film",
            "1 AS length",
        )
    )
    paths, n_paths = materialize_with_count(paths, "chains")
    # Paths around a cycle never terminate, so cap the passes. Every acyclic chain converges within this bound.
    for iteration in range(n_paths.bit_length()):
        if paths.filter(f"length = {2**iteration}").isEmpty():
            break
        next_paths = paths.toDF(
            "via", "via_film", "next_start", "next_film", "next_length"
        )
        extended_paths = paths.join(
            next_paths, expr("start = via AND last_film != via_film"), "left"
        ).selectExpr(
            "person",
            "first_film",
            "nvl(next_start, start) AS start",
            "nvl(next_film, last_film) AS last_film",
            "length + nvl(next_length, 0) AS length",
        )
        paths = materialize(extended_paths, "chains")
    return paths.select("start", "person", "length")


def _get_min_distance(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(expr("min(distance) AS distance"))


def collaboration_distance(films: DataFrame, source: str | None = None) -> DataFrame:
    """Return each person's degrees of separation from ``source``, by default the person with the most films.

    Each iteration joins the frontier (people whose distance just decreased) with the static credits and writes
    only the improved distances. There is no iteration limit. Unreachable people get a null distance.
    """
    credits = _materialize_credits(films)
    people = materialize(credits.groupBy("person").count(), "people")
    if source is None:
        top_person = people.orderBy(desc("count"), "person").first()
        source = top_person.person if top_person else ""
    source_col = lower(lit(source))
    shortcuts = _build_chain_shortcuts(credits, source_col)
    visited = frontier = people.filter(col("person") == source_col).selectExpr(
        "person", "0 AS distance"
    )
    for iteration in count(1):
        film_distances = _get_min_distance(
            salted_join(
                credits, frontier, ["person"], salt_by="page_id", key_counts=people
            ),
            "page_id",
        )
        via_film = credits.join(film_distances, "page_id").selectExpr(
            "person", "distance + 1 AS distance"
        )
        via_chain = salted_join(
            shortcuts, frontier.toDF("start", "distance"), ["start"], salt_by="person"
        )
        candidates = _get_min_distance(
            via_film.union(via_chain.selectExpr("person", "distance + length")),
            "person",
        )
        improved = candidates.join(
            visited.toDF("who", "known"),
            expr("person = who AND known <= distance"),
            "left_anti",
        )
        frontier, n_improved = materialize_with_count(improved, "frontier")
        if not n_improved:
            break
        visited = visited.union(frontier)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            visited = materialize(visited, "reached")
    return _get_min_distance(
        visited.union(people.selectExpr("person", "NULL")), "person"
    )


def _build_indexed_edges(films: DataFrame) -> DataFrame:
    """Return the credits with integer person ids, salting a prolific person's credits into ``n_shares`` buckets."""
    credits = _materialize_credits(films)
    # The ids are arbitrary, but unique and stable once materialized.
    indexed_people = count_films_per_person(credits).selectExpr(
        "*",
        "monotonically_increasing_id() AS person_no",
        f"ceil(n_films / {rows_per_task(films.sparkSession)}) AS n_shares",
    )
    people = materialize(indexed_people, "people")
    film_counts = people.withColumnRenamed("n_films", "count")
    edges = salted_join(
        credits, people, ["person"], salt_by="page_id", key_counts=film_counts
    )
    return materialize(
        edges.selectExpr(
            "* EXCEPT (person)", "pmod(xxhash64(page_id), n_shares) AS share"
        ),
        "edges",
    )


def _propagate_values(
    edges: DataFrame, node_values: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each node's value onto its edges. A shuffle hash join avoids sorting the edges in every iteration."""
    if "share" in join_keys:
        node_values = node_values.selectExpr(
            "*", "explode(sequence(0L, n_copies - 1)) AS share"
        )
    return edges.join(node_values.hint("shuffle_hash"), join_keys)


def credit_graph_pagerank(
    films: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each film's PageRank in the credit graph after an even number of ``iterations``.

    The graph is bipartite, so the final film ranks depend on only one side in each iteration and the other
    side is never computed. Unless a person's credits are salted, the aggregation and the following join
    share the same partitioning, so each iteration needs a single shuffle.
    """
    if iterations <= 0 or iterations % 2:
        raise ValueError("The number of iterations must be even and positive.")
    # Spark infers these null filters for some joins only. Applying them to all lets every iteration reuse one shuffle.
    edges = _build_indexed_edges(films).filter(
        "page_id IS NOT NULL AND person_no IS NOT NULL"
    )
    graph_stats = edges.selectExpr(
        "count(DISTINCT page_id) + count(DISTINCT person_no)", "max(share) > 0"
    )
    n_nodes, is_salted = graph_stats.first()
    person_keys = ["person_no", "share"] if is_salted else ["person_no"]

    # Ranks are stored as multiples of the initial rank, 1 / n_nodes.
    def aggregate_rank(degree_col: str) -> Column:
        return expr(f"1 - {damping}D + {damping}D * sum(value / {degree_col}) AS value")

    film_messages = edges.selectExpr("*", "1.0D AS value")
    for iteration in range(2, iterations + 1, 2):
        person_ranks = film_messages.groupBy("person_no").agg(
            aggregate_rank("n_people"), expr("max(n_shares) AS n_copies")
        )
        person_messages = _propagate_values(edges, person_ranks, person_keys)
        film_ranks = person_messages.groupBy("page_id").agg(
            aggregate_rank("n_films"), expr("int(count(*)) AS n_edges")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            film_ranks = materialize(film_ranks, "film-values")
        film_messages = _propagate_values(edges, film_ranks, ["page_id"])
    return film_ranks.selectExpr(
        "page_id", "n_edges AS n_people", f"try_divide(value, {n_nodes}) AS score"
    )
