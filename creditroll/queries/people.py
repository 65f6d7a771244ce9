"""Queries over the people and films in ``packed_films`` and their collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators import graph, namesakes, people, similarity, titles
from creditroll.queries.inputs import catalogue


def person_filmography(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's films and their roles in each film."""
    return people.person_filmography(catalogue(spark, tables))


def top_people_per_role(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 50 most credited people in each crew role and in the cast."""
    return people.top_people_per_role(catalogue(spark, tables))


def director_collaborators(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crew members and actors that each director works with repeatedly."""
    return people.director_collaborators(catalogue(spark, tables))


def approx_collaborator_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct collaborators for each person."""
    return people.approx_collaborator_counts(catalogue(spark, tables))


def name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of credited names that differ by a single typo."""
    credits_df = people.explode_film_people(
        people.film_people(catalogue(spark, tables))
    )
    return people.name_variants(people.count_films_per_person(credits_df))


def separate_namesakes(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each credited name in each film to an individual, disambiguating people who share a name."""
    return namesakes.separate_namesakes(catalogue(spark, tables))


def ambiguous_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find titles shared by multiple films, such as remakes."""
    return titles.ambiguous_titles(catalogue(spark, tables))


def similar_films(spark: SparkSession, tables: str) -> DataFrame:
    """Find film pairs, such as sequels, whose credited people have a Jaccard similarity of at least 0.5."""
    return similarity.similar_films(catalogue(spark, tables), min_jaccard=0.5)


def approx_similar_films(spark: SparkSession, tables: str) -> DataFrame:
    """Find similar film pairs at a lower Jaccard threshold, for "more like this" lists.

    These lists could tolerate a few missed pairs. However, with about a dozen people per film the exact join
    needs fewer join keys per film than MinHash banding would, so the result is exact.
    """
    return similarity.similar_films(catalogue(spark, tables), min_jaccard=0.4).drop(
        "n_shared"
    )


def collaboration_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of people linked by shared films."""
    return graph.collaboration_components(catalogue(spark, tables))


def collaboration_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's degrees of separation from the most credited person."""
    return graph.collaboration_distance(catalogue(spark, tables))


def credit_graph_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each film's PageRank in the credit graph, for use as a tiebreaker between search hits."""
    return graph.credit_graph_pagerank(catalogue(spark, tables))
