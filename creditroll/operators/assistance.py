"""Fallbacks for exact search: title keyword search, spelling suggestions, autocomplete and zero-result reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size

from creditroll.functions.scoring import IDF, bm25
from creditroll.functions.text import title_term, words
from creditroll.model import MAX_HITS
from creditroll.operators.search import top_k_per_query
from creditroll.operators.terms import near_terms
from creditroll.plans.ordering import first_per_group, top_per_group
from creditroll.plans.scratch import materialize, materialize_if_large
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join, tiled_join

MAX_COMPLETIONS = 10
MAX_PREFIX_LENGTH = 5

_SEARCH_KEY = ["field", "value"]


def search_title_words(
    films: DataFrame, resolved_searches: DataFrame, k: int = MAX_HITS
) -> DataFrame:
    """For each distinct title search, return the top ``k`` films whose title contains all its words, in any order.

    The join key is a search's two rarest words, or its only word. Searches with the same words are deduplicated,
    so only searches of three or more words can add matches under the same join key.
    """
    titles = materialize(
        films.selectExpr("page_id", f"{words(title_term('title'))} AS title_words"),
        "title-words",
    )
    n_docs, avgdl = (
        titles.filter("size(title_words) > 0")
        .selectExpr("count(*)", "avg(size(title_words))")
        .first()
    )
    postings = titles.selectExpr("*", "explode(title_words) AS word")
    word_stats = postings.groupBy("word").agg(
        expr("count(*) AS df"), expr(f"{n_docs}L AS n_docs")
    )

    values = resolved_searches.filter("field = 'title'").select("value").distinct()
    searches = materialize_if_large(
        values.selectExpr("value", f"sort_array({words('value')}) AS wanted"),
        "title-searches",
    )
    query_words = (
        searches.select("wanted")
        .distinct()
        .selectExpr("wanted", "explode(wanted) AS word")
    )
    query_keys = (
        salted_join(query_words, word_stats, ["word"], salt_by="wanted")
        .groupBy("wanted")
        .agg(
            # The words become a shuffle key, so tie-breaking must be deterministic across task retries.
            expr(
                "slice(sort_array(collect_list(struct(df, word))).word, 1, 2) AS rarest"
            ),
            expr(f"sum({IDF}) AS idf"),
            expr("count(*) AS n_known"),
        )
        .filter("n_known = size(wanted)")
        .selectExpr(
            "wanted",
            "idf",
            "rarest[0] AS word",
            "element_at(rarest, -1) AS second_word",
        )
    )
    query_keys = materialize(query_keys, "search-keys")
    candidate_postings = salted_join(
        postings, query_keys.select("word").distinct(), ["word"], salt_by="page_id"
    )
    word_pairs = candidate_postings.selectExpr(
        "*", "explode(title_words) AS second_word"
    )
    matches = (
        tiled_join(
            word_pairs,
            query_keys,
            ["word", "second_word"],
            left_by="page_id",
            right_by="wanted",
        )
        .filter("size(array_except(wanted, title_words)) = 0")
        .withColumns({"dl": size("title_words"), "avgdl": lit(avgdl)})
        .selectExpr("wanted", "page_id", f"{bm25('idf')} AS score")
    )
    hits = top_k_per_query(matches, ["wanted"], k)
    return salted_join(searches, hits, ["wanted"], salt_by="value", fan_out=k).drop(
        "wanted"
    )


def _filter_valid_searches(resolved_searches: DataFrame) -> DataFrame:
    return resolved_searches.filter("field IS NOT NULL AND value != ''")


def suggest_spelling(term_stats: DataFrame, resolved_searches: DataFrame) -> DataFrame:
    """For each distinct search that matches no term in its field, suggest the nearest term within two edits, if any.

    Ties in edit distance go to the term with the highest document frequency.
    """
    indexed_terms = term_stats.selectExpr("field", "term AS value")
    searches = _filter_valid_searches(resolved_searches).select(*_SEARCH_KEY).distinct()
    unmatched = materialize(
        searches.join(indexed_terms, _SEARCH_KEY, "left_anti"), "unknown-values"
    )
    candidates = near_terms(
        repartition_if_small(unmatched), repartition_if_small(term_stats)
    )
    nearest = first_per_group(candidates, _SEARCH_KEY, ["edits", "df DESC", "term"])
    return unmatched.join(nearest, _SEARCH_KEY, "left").selectExpr(
        *_SEARCH_KEY, "term AS suggestion", "edits", "df"
    )


def autocomplete_terms(
    term_stats: DataFrame,
    k: int = MAX_COMPLETIONS,
    max_prefix_length: int = MAX_PREFIX_LENGTH,
) -> DataFrame:
    """Return the top ``k`` terms by document frequency per field and prefix of up to ``max_prefix_length`` characters."""
    prefixes = term_stats.selectExpr(
        "*", f"explode(sequence(1, least(length(term), {max_prefix_length}))) AS typed"
    ).selectExpr("field", "left(term, typed) AS prefix", "term", "df")
    return top_per_group(prefixes, ["field", "prefix"], ["df DESC", "term"], k).select(
        "field", "prefix", "rank", "term", "df"
    )


def unanswered_searches(
    term_stats: DataFrame, resolved_searches: DataFrame
) -> DataFrame:
    """Return zero-result searches with their request and session counts and the other fields that contain the term."""
    search_counts = (
        _filter_valid_searches(resolved_searches)
        .groupBy(*_SEARCH_KEY)
        .agg(
            expr("count(*) AS n_requests"),
            expr("count(DISTINCT session_id) AS n_sessions"),
        )
    )
    return (
        search_counts.join(
            term_stats.selectExpr("term AS value", "field AS home"), "value", "left"
        )
        .groupBy(*search_counts.columns)
        .agg(expr("sort_array(collect_list(home)) AS homes"))
        .filter("NOT array_contains(homes, field)")
        .selectExpr(*search_counts.columns, "array_join(homes, ',') AS other_fields")
    )
