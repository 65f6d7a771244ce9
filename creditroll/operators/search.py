"""Match, score and rank films for batches of queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from creditroll.functions.scoring import HIT_ORDER, IDF, bm25
from creditroll.model import MAX_HITS, PEOPLE_FIELDS
from creditroll.operators.films import format_list_columns
from creditroll.operators.index import (
    TERM_KEY,
    SearchIndex,
    lookup_postings,
    with_field_stats,
    within_reach,
)
from creditroll.operators.ranges import search_ranges
from creditroll.operators.terms import matching_terms
from creditroll.plans.ordering import top_per_group
from creditroll.plans.scratch import materialize, run_concurrently
from creditroll.plans.sizing import partition_by, shuffle_partitions
from creditroll.plans.skew import salted_join

FACETS_PER_FIELD = 10

_POSTING_SCORE = f"coalesce({bm25('idf')}, 1.0D)"
_CLAUSE_COLUMNS = ("query_id", "clause_id", "occur", "n_must")
# Approximate postings per film. A query starts from its most selective must clause if that reads fewer postings.
_POSTINGS_PER_FILM = 10
# Number of a field's most frequent people counted per facet to set the pruning threshold. Does not affect results.
_CANDIDATES_PER_FACET = 10


def _score_postings(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score postings that have been joined to clause terms. A film can appear once per matching term."""
    return postings.selectExpr(*keys, "page_id", f"weight * {_POSTING_SCORE} AS score")


def _get_best_score_per_film(
    scored_postings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep each film's best term score, comparing absolute values because the boost can be negative."""
    return scored_postings.groupBy(*keys, "page_id").agg(
        expr("max_by(score, abs(score)) AS score")
    )


def match_clauses(
    index: SearchIndex, clauses: DataFrame, keys: Sequence[str] = ("clause_id",)
) -> DataFrame:
    """Return the films that match each clause, evaluated independently.

    A term clause scores by BM25, a fuzzy clause by the similarity of the film's closest term, and all
    other kinds score 1. Each score is multiplied by the clause's boost.
    """
    return _get_best_score_per_film(
        _score_postings(
            lookup_postings(matching_terms(index, clauses, keys), index), keys
        ),
        keys,
    )


def match_all_films(films: DataFrame, clauses: DataFrame) -> DataFrame:
    """Evaluate match-all clauses without an index by replicating each clause to every hash bucket of film ids."""
    n_buckets = shuffle_partitions(films.sparkSession)
    bucketed_films = films.selectExpr(
        "page_id", f"pmod(xxhash64(page_id), {n_buckets}) AS share"
    )
    replicated_clauses = clauses.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets - 1})) AS share"
    )
    return bucketed_films.join(replicated_clauses, "share").selectExpr(
        "clause_id", "page_id", "coalesce(boost, 1.0D) AS score"
    )


def combine_clause_matches(clause_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a query's clause matches per film. The input needs ``occur`` and the query's ``n_must``.

    A film must match every must clause and no must_not clause, and its score is the sum of its clause scores.
    Queries without a must clause need no extra check, as every input film has matched at least one clause.
    """
    satisfied_expr = (
        "count_if(occur = 'must') = max(n_must) AND count_if(occur = 'must_not') = 0"
    )
    return (
        clause_matches.groupBy(*keys)
        .agg(expr("sum(score) AS score"), expr(f"{satisfied_expr} AS satisfied"))
        .filter("satisfied")
        .drop("satisfied")
    )


def _get_search_terms(index: SearchIndex, clauses: DataFrame) -> DataFrame:
    must_counts = clauses.groupBy("query_id").agg(
        expr("count_if(occur = 'must') AS n_must")
    )
    return matching_terms(
        index,
        salted_join(clauses, must_counts, ["query_id"], salt_by="clause_id"),
        _CLAUSE_COLUMNS,
    )


def _combine_scores(scored_postings: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Combine clause scores, computing intersection, union and difference in one shuffle on query and film."""
    keys = ["query_id", "page_id"]
    return combine_clause_matches(
        _get_best_score_per_film(
            partition_by(scored_postings, *keys, n_rows=n_rows), _CLAUSE_COLUMNS
        ),
        keys,
    )


def match_boolean(index: SearchIndex, clauses: DataFrame) -> DataFrame:
    """Return the films that match each query, where a query is the set of clauses sharing a ``query_id``."""
    terms = _get_search_terms(index, clauses)
    (n_postings,) = terms.selectExpr("coalesce(sum(df), 0)").first()
    return _combine_scores(
        _score_postings(lookup_postings(terms, index), _CLAUSE_COLUMNS), n_postings
    )


def top_k_per_query(
    matches: DataFrame, keys: Sequence[str] = ("query_id",), k: int = MAX_HITS
) -> DataFrame:
    """Return the top ``k`` matches for each query."""
    return top_per_group(matches, keys, HIT_ORDER, k).select(
        *keys, "rank", "page_id", "score"
    )


def fetch_hits(hits: DataFrame, index: SearchIndex) -> DataFrame:
    """Add the stored title, director, producer, screenplay and cast. Call this last because the fields are wide."""
    enriched_hits = hits.join(index.documents, "page_id").select(
        *hits.columns, "title", *PEOPLE_FIELDS
    )
    return format_list_columns(enriched_hits)


def fetch_request_hits(
    request_hits: DataFrame, index: SearchIndex, film_counts: DataFrame
) -> DataFrame:
    """Like :func:`fetch_hits`, for the hits of each logged ``request_id``. ``film_counts`` has each film's ``count``."""
    stored_fields = format_list_columns(
        index.documents.select("page_id", "title", *PEOPLE_FIELDS)
    )
    enriched_hits = salted_join(
        request_hits,
        stored_fields,
        ["page_id"],
        salt_by="request_id",
        key_counts=film_counts,
    )
    return enriched_hits.select(*request_hits.columns, "title", *PEOPLE_FIELDS)


def _get_top_postings(index: SearchIndex, terms: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` postings for each distinct row of ``terms`` (field, term, ranked, weight, idf, avgdl)."""
    scoring_keys = [*TERM_KEY, "ranked", "weight"]
    return top_k_per_query(
        _score_postings(lookup_postings(terms, index), scoring_keys), scoring_keys, k
    )


def _get_top_postings_per_term(
    index: SearchIndex, terms: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the scored top-``k`` candidate postings for single-clause queries with non-negative boosts.

    A film can only be in a clause's top ``k`` if it is in the top ``k`` of its best term. Each term is therefore
    limited to ``k`` postings first, which keeps the join cheap when many patterns match one high-frequency name.
    """
    terms = terms.selectExpr("*", "idf IS NOT NULL AS ranked")
    scoring_keys = [*TERM_KEY, "ranked", "weight"]
    top_postings = _get_top_postings(
        index, terms.select(*scoring_keys, "idf", "avgdl").distinct(), k
    )
    return salted_join(
        terms, top_postings, scoring_keys, salt_by=", ".join(keys), fan_out=k
    ).select(*keys, "page_id", "score")


def _with_search_strategy(terms: DataFrame) -> DataFrame:
    """Tag terms with their query's strategy: single clause (``alone``) or prefiltered by a ``lead`` clause."""
    lead_clause_expr = (
        f"if({_POSTINGS_PER_FILM} * rarest.size < size, rarest.clause_id, NULL)"
    )
    strategies = (
        terms.groupBy(*_CLAUSE_COLUMNS)
        .agg(expr("sum(df) AS size"), expr("min(weight) AS weight"))
        .groupBy("query_id")
        .agg(
            expr("count(*) = 1 AND min(weight) >= 0 AS alone"),
            expr(
                "min(struct(size, clause_id)) FILTER (WHERE occur = 'must') AS rarest"
            ),
            expr("sum(size) AS size"),
        )
        .selectExpr("query_id", "alone", f"{lead_clause_expr} AS lead")
    )
    return materialize(
        salted_join(terms, strategies, ["query_id"], salt_by="term"), "routed-terms"
    )


def _score_lead_clause_candidates(index: SearchIndex, terms: DataFrame) -> DataFrame:
    """Score postings only for the films that match their query's lead clause."""
    candidate_films = (
        lookup_postings(terms.filter("clause_id = lead"), index)
        .select("query_id", "page_id")
        .distinct()
    )
    return _score_postings(
        index.postings.join(candidate_films, "page_id").join(
            terms, ["query_id", *TERM_KEY]
        ),
        _CLAUSE_COLUMNS,
    )


def get_top_k_candidate_postings(
    index: SearchIndex, clauses: DataFrame, k: int = MAX_HITS
) -> DataFrame:
    """Return the scored postings needed to rank each query's top ``k`` films, typically far fewer than it matches."""
    terms = _get_search_terms(index, clauses)
    index, terms = run_concurrently(
        clauses.sparkSession,
        partial(within_reach, index, terms),
        partial(_with_search_strategy, terms),
    )
    return (
        _get_top_postings_per_term(index, terms.filter("alone"), _CLAUSE_COLUMNS, k)
        .union(_score_lead_clause_candidates(index, terms.filter("lead IS NOT NULL")))
        .union(
            _score_postings(
                lookup_postings(terms.filter("NOT alone AND lead IS NULL"), index),
                _CLAUSE_COLUMNS,
            )
        )
    )


def search_batch(
    index: SearchIndex, clauses: DataFrame, k: int = MAX_HITS
) -> DataFrame:
    """Return the top ``k`` films for each query in ``clauses``, with their stored fields."""
    hits = top_k_per_query(
        _combine_scores(get_top_k_candidate_postings(index, clauses, k)), k=k
    )
    return fetch_hits(materialize(hits, "hits"), index)


def known_terms(term_stats: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the statistics for each distinct ``field, term`` in ``terms`` that exists in the index."""
    return term_stats.join(
        terms.select(*TERM_KEY).distinct(), list(TERM_KEY), "left_semi"
    )


def search_terms(index: SearchIndex, terms: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Return the top ``k`` films for each of the :func:`known_terms`."""
    weighted_terms = with_field_stats(
        known_terms(index.term_stats, terms), index
    ).selectExpr(
        *TERM_KEY, "true AS ranked", "1.0D AS weight", f"{IDF} AS idf", "avgdl"
    )
    return _get_top_postings(index, weighted_terms, k).drop("ranked", "weight")


def short_answers(index: SearchIndex, terms: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Return the hit count, capped at ``k``, and the top-ranked film for each of the :func:`known_terms`."""
    query_terms = materialize(known_terms(index.term_stats, terms), "asked-terms")
    top_hits = search_terms(
        within_reach(index, query_terms)._replace(term_stats=query_terms),
        query_terms,
        1,
    ).join(query_terms, list(TERM_KEY))
    return top_hits.join(index.documents, "page_id").selectExpr(
        *TERM_KEY,
        f"int(least(df, {k})) AS n_hits",
        "page_id AS best_page_id",
        "title AS best_title",
    )


def search_single_clauses(
    index: SearchIndex, clauses: DataFrame, keys: Sequence[str], k: int = MAX_HITS
) -> DataFrame:
    """Return the top ``k`` films for each of any number of single-clause queries. Boosts must be non-negative."""
    clauses = materialize(clauses, "single-clauses")
    terms, range_hits = run_concurrently(
        clauses.sparkSession,
        partial(matching_terms, index, clauses.filter("kind != 'range'"), keys),
        partial(search_ranges, index, clauses.filter("kind = 'range'"), keys, k),
    )
    return top_k_per_query(
        _get_best_score_per_film(
            _get_top_postings_per_term(index, terms, keys, k), keys
        ),
        keys,
        k,
    ).union(range_hits)


def count_hits(clauses: DataFrame, matches: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Count the total matches and returned hits for each query, including queries with no matches."""
    return (
        matches.selectExpr("query_id", "1L AS n")
        .union(clauses.selectExpr("query_id", "0L AS n"))
        .groupBy("query_id")
        .agg(expr(f"least(sum(n), {k}) AS n_hits"), expr("sum(n) AS n_matches"))
    )


def _get_top_facet_terms(credits: DataFrame, per_field: int) -> DataFrame:
    film_counts = credits.groupBy("query_id", *TERM_KEY).agg(
        expr("count(*) AS n_films")
    )
    return top_per_group(
        film_counts, ["query_id", "field"], ["n_films DESC", "term"], per_field
    )


def _compute_facet_thresholds(
    index: SearchIndex, person_terms: DataFrame, matches: DataFrame, per_field: int
) -> DataFrame:
    """Compute a lower bound on the film count at rank ``per_field``, as one nullable column per field for each query.

    Only the most frequent ``person_terms`` are counted. Their number is bounded, so they are safe to broadcast.
    """
    frequent_terms = top_per_group(
        person_terms, ["field"], ["df DESC", "term"], _CANDIDATES_PER_FACET * per_field
    )
    postings = index.postings.join(
        broadcast(frequent_terms), list(TERM_KEY), "left_semi"
    )
    cutoff_facets = _get_top_facet_terms(
        matches.join(postings.hint("merge"), "page_id"), per_field
    ).filter(f"rank = {per_field}")
    return materialize(
        cutoff_facets.groupBy("query_id")
        .pivot("field", list(PEOPLE_FIELDS))
        .max("n_films"),
        "facet-minimums",
    )


def search_facets(
    index: SearchIndex, matches: DataFrame, per_field: int = FACETS_PER_FIELD
) -> DataFrame:
    """Return the most frequent people per field across all ``matches``, which must be unique per query and film.

    A broad query matches nearly everyone, but most people's document frequency is below the count of the query's
    lowest-ranked facet. They cannot reach the top ``per_field``, so they are pruned before the aggregation.
    """
    matches = materialize(matches.select("query_id", "page_id"), "matches")
    person_terms = index.term_stats.filter("field != 'title'")
    thresholds = _compute_facet_thresholds(index, person_terms, matches, per_field)
    min_doc_freq = coalesce(
        *(when(col("field") == field, col(field)) for field in PEOPLE_FIELDS), lit(0)
    )
    candidates = (
        salted_join(matches, thresholds, ["query_id"], salt_by="page_id", how="left")
        .join(lookup_postings(person_terms, index).hint("merge"), "page_id")
        .filter(col("df") >= min_doc_freq)
    )
    return _get_top_facet_terms(candidates, per_field).select(
        "query_id", "field", "rank", "term", "n_films"
    )
