"""Recommend actors that a director is likely to cast next.

People tend to collaborate within communities (the ``circle`` column), which are detected by label propagation
over the credits. Candidates are the most-credited actors in the director's community, followed by the
most-credited actors overall. Directors and actors are never cross joined, so the cost scales only with the
number of credits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions.text import distinct_lower
from creditroll.learning.holdout import ModelResult, is_held_out
from creditroll.operators.people import ALL_PEOPLE_EXPR, explode_film_people
from creditroll.plans.ordering import SUM, top_per_group, with_running_aggregates
from creditroll.plans.scratch import materialize, materialize_if_large
from creditroll.plans.skew import salted_join

N_RECOMMENDATIONS = 10
N_ITERATIONS = 2

_PAIR_KEYS = ["director", "actor"]
_POOL_KEYS = ["is_circle", "circle"]


def _get_majority_community(votes: DataFrame, key_col: str) -> DataFrame:
    """Return the most frequent community for each ``key_col`` value.

    Ties are broken by a hash of the community ID, which is unbiased and consistent across keys.
    """
    tie_breaker = "xxhash64(circle) / 1e20D"
    counts = votes.groupBy(key_col, "circle").count()
    return counts.groupBy(key_col).agg(
        expr(f"max_by(circle, count + {tie_breaker}) AS circle")
    )


def detect_film_communities(
    credits: DataFrame, n_iterations: int = N_ITERATIONS
) -> DataFrame:
    """Assign each film to a community by label propagation, returning ``page_id, circle``.

    In each iteration, people take the most frequent label among their films, then films take the most frequent
    label among their people.
    """
    person_votes = credits.selectExpr("person", "page_id AS circle")
    for _ in range(n_iterations):
        person_labels = _get_majority_community(person_votes, "person")
        film_votes = salted_join(credits, person_labels, ["person"], salt_by="page_id")
        film_labels = materialize(
            _get_majority_community(film_votes, "page_id"), "circles"
        )
        person_votes = credits.join(film_labels, "page_id")
    return film_labels


def _get_director_actor_pairs(
    films: DataFrame, actors_expr: str = "actors"
) -> DataFrame:
    by_director = films.selectExpr("explode(directors) AS director", "actors")
    return by_director.selectExpr("director", f"explode({actors_expr}) AS actor")


def _expand_to_candidate_pools(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its community pool and once for the global pool."""
    return df.selectExpr(
        "* EXCEPT (circle)", "stack(2, true, circle, false, 0L) AS (is_circle, circle)"
    )


def _generate_candidates(train_df: DataFrame, k: int) -> DataFrame:
    """Return at least the ``k`` most-credited actors per director and pool, excluding past collaborators.

    For a director who has worked with n actors, only the top n + k ranks of each pool are needed.
    """
    labeled_films = train_df.join(
        detect_film_communities(explode_film_people(train_df)), "page_id"
    )
    credit_counts = (
        _expand_to_candidate_pools(
            labeled_films.selectExpr("circle", "explode(actors) AS actor")
        )
        .groupBy(*_POOL_KEYS, "actor")
        .count()
    )
    rankings = with_running_aggregates(
        materialize_if_large(credit_counts, "workloads"),
        _POOL_KEYS,
        ["count DESC", "actor"],
        place=(SUM, "1"),
    )

    known_pairs = _get_director_actor_pairs(
        train_df, "array_append(actors, director)"
    ).distinct()
    director_communities = _get_majority_community(
        labeled_films.selectExpr("explode(directors) AS director", "circle"), "director"
    )
    candidate_ranks = _expand_to_candidate_pools(
        director_communities.join(known_pairs.groupBy("director").count(), "director")
    ).selectExpr(
        "director", *_POOL_KEYS, f"explode(sequence(0L, count + {k - 1})) AS place"
    )
    return (
        salted_join(
            materialize_if_large(candidate_ranks, "places"),
            rankings,
            [*_POOL_KEYS, "place"],
            salt_by="director",
        )
        .join(known_pairs, _PAIR_KEYS, "left_anti")
        .selectExpr(
            *_PAIR_KEYS,
            "is_circle",
            "if(is_circle, count, count / (count + 1)) AS score",
        )
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    scored = candidates.groupBy(*_PAIR_KEYS).agg(expr("max(score) AS score"))
    return top_per_group(scored, ["director"], ["score DESC", "actor"], k).select(
        "director", "rank", "actor", "score"
    )


def _evaluate_recommendations(
    recommendations: DataFrame, baseline: DataFrame, test_df: DataFrame
) -> dict[str, int]:
    """Count directors who cast a recommended actor in the test set, for the model and the popularity baseline."""
    predictions = recommendations.selectExpr(*_PAIR_KEYS, "true AS learned").union(
        baseline.selectExpr(*_PAIR_KEYS, "false")
    )
    return (
        predictions.join(
            _get_director_actor_pairs(test_df).distinct(), _PAIR_KEYS, "left_semi"
        )
        .selectExpr(
            "count(DISTINCT director) FILTER (WHERE learned) AS hits",
            "count(DISTINCT director) FILTER (WHERE NOT learned) AS hits_by_popularity",
        )
        .first()
        .asDict()
    )


def recommend_actors(films: DataFrame, k: int = N_RECOMMENDATIONS) -> ModelResult:
    """Recommend ``k`` actors that each director has not yet directed, based on the training films.

    A score of 1 or more is the actor's film count in the director's community. Scores below 1 indicate
    globally popular actors used to backfill the list.
    """
    casts = materialize(
        films.selectExpr(
            "page_id",
            f"{ALL_PEOPLE_EXPR} AS people",
            f"{distinct_lower('director')} AS directors",
            f"{distinct_lower('movie_cast.actor')} AS actors",
        ),
        "casts",
    )
    candidates = materialize(
        _generate_candidates(casts.filter(f"NOT {is_held_out('page_id')}"), k), "offers"
    )
    recommendations = _rank_candidates(candidates, k)
    baseline = _rank_candidates(candidates.filter("NOT is_circle"), k)
    return ModelResult(
        recommendations,
        _evaluate_recommendations(
            recommendations, baseline, casts.filter(is_held_out("page_id"))
        ),
    )
