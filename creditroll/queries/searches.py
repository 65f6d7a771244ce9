"""Queries that run the structured searches in ``search_clauses`` against the films in ``packed_films``."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators import search, single_search
from creditroll.operators.films import combine_records
from creditroll.operators.index import build_index
from creditroll.queries import inputs
from creditroll.sources.tables import read_table


def _read_clauses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_clauses")


def _match_clauses_of_kind(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    return search.match_clauses(
        inputs.index(spark, tables),
        _read_clauses(spark, tables).filter(f"kind = '{kind}'"),
    )


def match_term(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name that exactly matches each term clause, scored by BM25."""
    return _match_clauses_of_kind(spark, tables, "term")


def match_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name that starts with the text of each prefix clause."""
    return _match_clauses_of_kind(spark, tables, "prefix")


def match_wildcard(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name that matches each wildcard pattern (``*`` and ``?``)."""
    return _match_clauses_of_kind(spark, tables, "wildcard")


def match_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name that matches each regular expression."""
    return _match_clauses_of_kind(spark, tables, "regex")


def match_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name in each lexicographic range."""
    return _match_clauses_of_kind(spark, tables, "range")


def match_all(spark: SparkSession, tables: str) -> DataFrame:
    """Return every film for each match-all clause, the base set for exclusion searches."""
    films = combine_records(read_table(spark, tables, "packed_films"))
    return search.match_all_films(
        films, _read_clauses(spark, tables).filter("kind = 'all'")
    )


def match_fuzzy(spark: SparkSession, tables: str) -> DataFrame:
    """Return the films with a title or name within an edit distance of two from each fuzzy clause."""
    return _match_clauses_of_kind(spark, tables, "fuzzy")


def match_boolean(spark: SparkSession, tables: str) -> DataFrame:
    """Return all scored matches for each search, combining its clauses with AND, OR and NOT."""
    return search.match_boolean(
        inputs.index(spark, tables), _read_clauses(spark, tables)
    )


def search_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 films for each search, with their stored fields."""
    return search.search_batch(
        build_index(inputs.load_stored_documents(spark, tables)),
        _read_clauses(spark, tables),
    )


def count_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Count the returned films and the total matches for each search."""
    return search.count_hits(_read_clauses(spark, tables), match_boolean(spark, tables))


def search_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent directors, producers, screenwriters and actors among each search's matches."""
    index = inputs.index(spark, tables)
    return search.search_facets(
        index, search.match_boolean(index, _read_clauses(spark, tables))
    )


def top_films_of_director(
    spark: SparkSession, tables: str, director: str = "Orvel Tandrisk"
) -> DataFrame:
    """Return a director's top 50 films, ranking those with no co-director first."""
    return single_search.search_records(
        read_table(spark, tables, "packed_films"), "director", director
    )
