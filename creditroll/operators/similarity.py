"""Find pairs of films with largely the same people using an exact set-similarity join.

The join uses prefix and position filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Each film's people are sorted by ascending frequency. Two films with enough
overlap must share a person in the prefixes of both lists, so only people in the prefix become join keys,
and the high-frequency ones in the suffix never do.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.operators.people import (
    explode_film_people,
    count_films_per_person,
    film_people,
)
from creditroll.plans.scratch import materialize, materialize_if_large
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join

MIN_SHARED = 3

# A person with more films than this is not a selective join key, so a second person is added to form a composite key.
_MAX_FILMS_FOR_SINGLE_KEY = 32
# Keeps floating-point error in the filters from rejecting a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def _order_people_by_frequency(films: DataFrame, min_shared: int) -> DataFrame:
    """Return each film's people count and its people who appear in multiple films, sorted by ascending frequency."""
    credits = explode_film_people(
        materialize(film_people(films), "film-people").filter(
            f"size(people) >= {min_shared}"
        )
    )
    recurring_people = count_films_per_person(credits).filter("n_films > 1")
    return (
        salted_join(credits, recurring_people, ["person"], salt_by="page_id")
        .groupBy("page_id", "n_people")
        .agg(expr("sort_array(collect_list(struct(n_films, person))) AS ordered"))
        .filter(f"size(ordered) >= {min_shared}")
        .selectExpr(
            "page_id",
            "n_people",
            "ordered.person AS people",
            "ordered.n_films AS careers",
        )
    )


def _build_join_keys(
    ordered_people: DataFrame, min_overlap_ratio: float, min_shared: int
) -> DataFrame:
    """Build the prefix join keys that match a film to films sharing at least ``min_overlap_ratio`` of its people.

    ``room`` is the upper bound on the overlap if the key's person is the first one in common.
    """
    second_positions = (
        "sequence(place + 1, n_early)" if min_shared > 1 else "array(place)"
    )
    required_overlap = f"greatest({min_shared}, int(ceil({min_overlap_ratio}D * n_people - {_EPSILON})))"
    return (
        ordered_people.selectExpr(
            "*", f"size(people) - {required_overlap} + 1 AS n_early"
        )
        .filter("n_early > 0")
        .selectExpr("*", "explode(sequence(0, n_early - 1)) AS place")
        .selectExpr(
            "*",
            f"explode(if(careers[place] > {_MAX_FILMS_FOR_SINGLE_KEY}, {second_positions}, array(place))) AS second",
        )
        .selectExpr(
            "xxhash64(people[place], people[second]) AS key",
            "page_id",
            "n_people",
            "size(people) - place AS room",
        )
    )


def similar_films(
    films: DataFrame, min_jaccard: float, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return all film pairs with at least ``min_shared`` people in common and ``min_jaccard`` Jaccard similarity."""
    ordered_people = materialize(
        _order_people_by_frequency(films, min_shared), "ordered-people"
    )
    # Sets of sizes x and y reach the threshold when their overlap is at least this fraction of x + y.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    large_keys = _build_join_keys(
        repartition_if_small(ordered_people), min_jaccard, min_shared
    ).toDF("key", "large", "n_large", "large_room")
    small_keys = _build_join_keys(
        repartition_if_small(ordered_people), 2 * overlap_ratio, min_shared
    ).toDF("key", "small", "n_small", "small_room")
    candidate_pairs = materialize_if_large(
        salted_join(
            large_keys,
            small_keys,
            ["key"],
            salt_by="large",
            fan_out=_MAX_FILMS_FOR_SINGLE_KEY,
        )
        .filter("n_small < n_large OR n_small = n_large AND small < large")
        .filter(
            f"least(large_room, small_room) >= {overlap_ratio}D * (n_large + n_small) - {_EPSILON}"
        )
        .selectExpr("large", "small", "n_large + n_small AS n_credits")
        .distinct(),
        "similar-candidates",
    )
    return (
        candidate_pairs.join(
            ordered_people.selectExpr("page_id AS small", "people AS small_people"),
            "small",
        )
        .join(
            ordered_people.selectExpr("page_id AS large", "people AS large_people"),
            "large",
        )
        .selectExpr(
            "*", "size(array_intersect(small_people, large_people)) AS n_shared"
        )
        .selectExpr(
            "least(small, large) AS page_id_a",
            "greatest(small, large) AS page_id_b",
            "n_shared",
            "n_shared / (n_credits - n_shared) AS jaccard",
        )
        .filter(f"n_shared >= {min_shared} AND jaccard >= {min_jaccard}D")
    )
