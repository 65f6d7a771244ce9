"""Run a single query whose values are passed as arguments.

The values become literals in the query plan, so on a saved index the term, prefix and range predicates are
pushed down to the Parquet scan, which skips row groups that cannot match. For a batch of queries use
:mod:`creditroll.operators.search`, which returns the same matches.

Every ``match_*`` function returns ``page_id, score``. Values are lowercased for comparison, except for regexes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, lower, when

from creditroll.functions import patterns, spelling
from creditroll.functions.scoring import HIT_ORDER, bm25
from creditroll.functions.sqltext import evaluate_once
from creditroll.model import MAX_HITS
from creditroll.operators.films import combine_records, unpack_films
from creditroll.operators.index import (
    TERM_KEY,
    SearchIndex,
    build_postings,
    search_documents,
    aggregate_field_stats,
    with_field_stats,
)
from creditroll.operators.query_language import LEVELS_PER_PLAN, parse_search
from creditroll.operators.search import fetch_hits, combine_clause_matches
from creditroll.plans.ordering import sort_columns
from creditroll.plans.scratch import materialize


def _lowercase_literal(value: str) -> Column:
    return lower(lit(value))


def _get_field_postings(index: SearchIndex, field: str) -> DataFrame:
    return index.postings.filter(col("field") == field)


def _with_constant_score(films: DataFrame, boost: float) -> DataFrame:
    return films.select("page_id").distinct().withColumn("score", lit(float(boost)))


def _filter_by_pattern(postings: DataFrame, literal_runs: str, regex: str) -> DataFrame:
    return postings.filter(
        f"startswith(term, {literal_runs}[0]) AND rlike(term, {patterns.covering(regex)})"
    )


def match_term(
    index: SearchIndex, field: str, value: str, boost: float = 1.0
) -> DataFrame:
    """Match films with exactly this title or name, scored by BM25."""
    term_filter = (col("field") == field) & (col("term") == _lowercase_literal(value))
    # The term has at most one statistics row, so it is safe to broadcast.
    postings = index.postings.filter(term_filter).join(
        broadcast(index.term_stats.filter(term_filter)), list(TERM_KEY)
    )
    return with_field_stats(postings, index).select(
        "page_id", (expr(bm25()) * boost).alias("score")
    )


def match_prefix(
    index: SearchIndex, field: str, value: str, boost: float = 1.0
) -> DataFrame:
    """Match films with a term that starts with ``value``."""
    return _with_constant_score(
        _get_field_postings(index, field).filter(
            col("term").startswith(_lowercase_literal(value))
        ),
        boost,
    )


def match_wildcard(
    index: SearchIndex, field: str, value: str, boost: float = 1.0
) -> DataFrame:
    """Match films by wildcard pattern, where ``*`` matches any text and ``?`` any single character."""
    postings = _get_field_postings(index, field).withColumn(
        "value", _lowercase_literal(value)
    )
    return _with_constant_score(
        _filter_by_pattern(
            postings,
            patterns.wildcard_runs("value"),
            patterns.wildcard_as_regex("value"),
        ),
        boost,
    )


def match_regex(
    index: SearchIndex, field: str, value: str, boost: float = 1.0
) -> DataFrame:
    """Match films with a term that fully matches a Java regular expression. An invalid regex raises an error."""
    postings = _get_field_postings(index, field).withColumn("value", lit(value))
    return _with_constant_score(
        _filter_by_pattern(postings, patterns.regex_runs("value"), "value"), boost
    )


def match_range(
    index: SearchIndex,
    field: str,
    value: str | None,
    value_to: str | None,
    include_lo: bool = True,
    include_hi: bool = True,
    boost: float = 1.0,
) -> DataFrame:
    """Match films with a term between two bounds in code point order. Pass None to leave a side unbounded."""
    postings = _get_field_postings(index, field)
    term = col("term")
    if value is not None:
        postings = postings.filter(
            term >= _lowercase_literal(value)
            if include_lo
            else term > _lowercase_literal(value)
        )
    if value_to is not None:
        postings = postings.filter(
            term <= _lowercase_literal(value_to)
            if include_hi
            else term < _lowercase_literal(value_to)
        )
    return _with_constant_score(postings, boost)


def match_all(index: SearchIndex, boost: float = 1.0) -> DataFrame:
    """Match every film."""
    return index.documents.select("page_id", lit(float(boost)).alias("score"))


def match_fuzzy(
    index: SearchIndex,
    field: str,
    value: str,
    max_edits: int = spelling.MAX_EDITS,
    boost: float = 1.0,
) -> DataFrame:
    """Match films with a term within edit distance ``max_edits`` (at most two), scored by the most similar term."""
    return (
        _get_field_postings(index, field)
        .withColumn("value", _lowercase_literal(value))
        .filter("value != ''")
        .selectExpr(
            "*", f"{evaluate_once(spelling.edit_distance('value', 'term'))} AS edits"
        )
        .filter(col("edits") <= max(0, max_edits))
        .groupBy("page_id")
        .agg(
            (
                expr(f"max({spelling.similarity('edits', 'value', 'term')})") * boost
            ).alias("score")
        )
    )


def match_boolean(
    must: Sequence[DataFrame] = (),
    should: Sequence[DataFrame] = (),
    must_not: Sequence[DataFrame] = (),
    boost: float = 1.0,
) -> DataFrame:
    """Combine matches with AND, OR and NOT in one shuffle. The result can be nested in another boolean query."""
    clause_matches = [
        matches.selectExpr(
            "page_id", "score", f"'{occur}' AS occur", f"{len(must)} AS n_must"
        )
        for occur, operands in {
            "must": must,
            "should": should,
            "must_not": must_not,
        }.items()
        for matches in operands
    ]
    if not clause_matches:
        raise ValueError("There are no matches to combine.")
    return combine_clause_matches(
        reduce(DataFrame.union, clause_matches), ["page_id"]
    ).withColumn("score", col("score") * boost)


_MATCHERS = {
    "term": match_term,
    "wildcard": match_wildcard,
    "regex": match_regex,
    "range": match_range,
    "fuzzy": match_fuzzy,
    "all": lambda index, field, boost: match_all(index, boost),
}


def _combine_groups_at_depth(
    subqueries: list[tuple[list[dict], DataFrame]], depth: int
) -> Iterator[tuple[list[dict], DataFrame]]:
    """Combine the matches of subqueries at ``depth`` that share a parent group, passing the others through."""
    for (is_at_depth, parent_path), siblings in groupby(
        subqueries,
        lambda subquery: (len(subquery[0]) == depth, subquery[0][: depth - 1]),
    ):
        if not is_at_depth:
            yield from siblings
            continue
        operands: dict[str, list[DataFrame]] = {}
        for child_path, matches in siblings:
            operands.setdefault(child_path[-1]["occur"], []).append(matches)
        combined = match_boolean(**operands)
        yield parent_path, (
            combined
            if depth % LEVELS_PER_PLAN
            else materialize(combined, "group-matches")
        )


def match_text(index: SearchIndex, field: str, text: str) -> DataFrame:
    """Match films against a query string in the syntax of :mod:`creditroll.operators.query_language`."""
    clauses = parse_search(text, field)
    subqueries = [
        (clause.pop("path"), _MATCHERS[clause.pop("kind")](index, **clause))
        for clause in clauses
    ]
    for depth in range(max(len(path) for path, _ in subqueries), 0, -1):
        subqueries = list(_combine_groups_at_depth(subqueries, depth))
    return subqueries[0][1]


def top_k(matches: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Return the top ``k`` matches. Each partition keeps its local top ``k``, and only the final rows are ranked."""
    top_matches = matches.orderBy(*sort_columns(HIT_ORDER)).limit(k)
    return top_matches.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(HIT_ORDER)}) AS rank",
        "page_id",
        "score",
    )


def search_term(
    index: SearchIndex, field: str, value: str, k: int = MAX_HITS
) -> DataFrame:
    """Return the top ``k`` films with exactly ``value`` in ``field``, with their stored fields."""
    return fetch_hits(top_k(match_term(index, field, value), k), index)


def search_text(
    index: SearchIndex, field: str, text: str, k: int = MAX_HITS
) -> DataFrame:
    """Return the top ``k`` films for a query string, with their stored fields. ``field`` is the default field."""
    return fetch_hits(top_k(match_text(index, field, text), k), index)


def search_records(
    records: DataFrame, field: str, value: str, k: int = MAX_HITS
) -> DataFrame:
    """Run :func:`search_term` directly on packed records, without an index.

    A single scan decodes only ``field`` and aggregates non-matching films into counts by field length. Only the
    top ``k`` records are then fully decoded.
    """
    postings = build_postings(
        search_documents(unpack_films(combine_records(records))), [field]
    )
    matched_page_id = when(
        col("term") == _lowercase_literal(value), col("page_id")
    ).alias("page_id")
    length_counts = materialize(
        postings.groupBy("field", "dl", matched_page_id).count(), "lengths"
    )
    matched_postings = length_counts.filter("page_id IS NOT NULL").withColumn(
        "term", _lowercase_literal(value)
    )
    term_stats = matched_postings.groupBy(*TERM_KEY).agg(expr("count(*) AS df"))
    index = SearchIndex(
        None, matched_postings, term_stats, aggregate_field_stats(length_counts)
    )
    hits = broadcast(materialize(top_k(match_term(index, field, value), k), "hits"))
    hit_records = records.join(
        hits, expr("try_cast(id AS bigint) = page_id"), "left_semi"
    )
    return fetch_hits(
        hits,
        index._replace(
            documents=search_documents(unpack_films(combine_records(hit_records)))
        ),
    )
