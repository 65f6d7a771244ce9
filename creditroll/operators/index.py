"""The inverted index for keyword search, stored as four tables.

A term is a whole lower-cased title or name; values are not tokenized. Each person is indexed as a separate
term, so a co-producer can be found by name.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, contains, expr, lit, lower

from creditroll.functions.scoring import K1, B, bm25
from creditroll.functions.sqltext import quote, unpivot
from creditroll.functions.text import distinct_lower, title_term
from creditroll.model import INDEXED_FIELDS, INDEXED_ROLES, PEOPLE_FIELDS
from creditroll.plans.scratch import materialize, run_concurrently
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join

TERM_KEY = ("field", "term")

_TERM_EXPRS_BY_FIELD = {
    "title": "array(title_term)",
    **{role: distinct_lower(role) for role in INDEXED_ROLES},
    "movie_cast": distinct_lower("movie_cast.actor"),
}


class SearchIndex(NamedTuple):
    """The tables that make up the search index.

    * ``documents``: ``page_id, title, title_term, director, producer, screenplay, movie_cast``
    * ``postings``: ``field, term, page_id`` and ``dl``, the document length (the film's term count in the field)
    * ``term_stats``: ``field, term`` and ``df``, the document frequency (the number of films with the term)
    * ``field_stats``: ``field, n_docs, n_postings``; one row per field, so always safe to broadcast
    """

    documents: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame


def search_documents(films: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each film's stored index fields, plus any ``extra_cols``. Empty name arrays become null."""
    return films.selectExpr(
        "page_id",
        "title",
        f"{title_term('title')} AS title_term",
        *(
            f"if(size({field}) > 0, {field}, NULL) AS {field}"
            for field in PEOPLE_FIELDS
        ),
        *extra_cols,
    )


def filter_title_contains(documents: DataFrame, text: str) -> DataFrame:
    """Return the documents whose title term contains ``text``, ignoring case."""
    return documents.filter(contains("title_term", lower(lit(text))))


def build_postings(
    documents: DataFrame,
    fields: Sequence[str] = INDEXED_FIELDS,
    keys: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return one row per field, distinct term and document (identified by ``keys``). Requires no shuffle."""
    return (
        documents.selectExpr(
            *keys,
            unpivot(
                "field, terms",
                ((quote(field), _TERM_EXPRS_BY_FIELD[field]) for field in fields),
            ),
        )
        .selectExpr("*", "size(terms) AS dl")
        .selectExpr("field", "explode(terms) AS term", *keys, "dl")
    )


def count_terms(postings: DataFrame) -> DataFrame:
    """Compute ``term_stats`` from postings."""
    return postings.groupBy(*TERM_KEY).agg(expr("count(*) AS df"))


def count_fields(postings: DataFrame) -> DataFrame:
    """Compute ``field_stats`` from postings. A film has ``dl`` postings, so no distinct count of ids is needed."""
    return aggregate_field_stats(postings.withColumn("count", lit(1)))


def aggregate_field_stats(posting_counts: DataFrame) -> DataFrame:
    """Compute ``field_stats`` from rows that each hold a ``count`` of postings for one ``field`` and ``dl``."""
    counts_by_length = posting_counts.groupBy("field", "dl").agg(
        expr("sum(count) AS count")
    )
    return counts_by_length.groupBy("field").agg(
        expr("sum(count div dl) AS n_docs"), expr("sum(count) AS n_postings")
    )


def build_index(documents: DataFrame) -> SearchIndex:
    """Materialize an index for repeated searches in this application. ``documents`` is only reread to fetch hits."""
    postings = materialize(build_postings(documents), "postings")
    term_stats, field_stats = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            count_terms(repartition_if_small(postings, *TERM_KEY)), "term-stats"
        ),
        lambda: materialize(count_fields(postings), "field-stats"),
    )
    return SearchIndex(documents, postings, term_stats, field_stats)


def with_field_stats(df: DataFrame, index: SearchIndex) -> DataFrame:
    """Add ``n_docs`` and ``avgdl`` to a DataFrame that has a ``field`` column."""
    field_stats = index.field_stats.selectExpr(
        "field", "n_docs", "n_postings / n_docs AS avgdl"
    )
    return df.join(broadcast(field_stats), "field")


def index_stats(index: SearchIndex) -> DataFrame:
    """Return each term with its term and field statistics."""
    return with_field_stats(index.term_stats, index)


def lookup_postings(terms: DataFrame, index: SearchIndex) -> DataFrame:
    """Join each row of ``terms`` to its postings, keeping the row's other columns."""
    posting_counts = index.term_stats.withColumnRenamed("df", "count")
    return salted_join(
        index.postings, terms, TERM_KEY, salt_by="page_id", key_counts=posting_counts
    )


def within_reach(index: SearchIndex, terms: DataFrame) -> SearchIndex:
    """Prune the index's postings to the min/max range of ``terms`` in each field, so scans can skip the rest."""
    term_ranges = (
        terms.groupBy("field")
        .agg(F.min("term"), F.max("term"))
        .take(len(INDEXED_FIELDS))
    )
    predicates = (
        (col("field") == field) & col("term").between(low, high)
        for field, low, high in term_ranges
    )
    return index._replace(
        postings=index.postings.filter(reduce(or_, predicates, lit(False)))
    )


def postings_with_stats(index: SearchIndex) -> DataFrame:
    """Return every posting with its term and field statistics."""
    return with_field_stats(lookup_postings(index.term_stats, index), index)


def score_bm25(index: SearchIndex, k1: float = K1, b: float = B) -> DataFrame:
    """Compute the BM25 relevance score of every posting."""
    return postings_with_stats(index).selectExpr(
        *TERM_KEY, "page_id", f"{bm25(k1=k1, b=b)} AS score"
    )


def approx_distinct_terms(postings: DataFrame) -> DataFrame:
    """Return exact posting counts and approximate distinct term counts per field and for 'all', to size an index.

    Only HyperLogLog sketches are shuffled. With 2**14 registers their standard error is 0.8 percent.
    """
    sketches = postings.groupBy("field").agg(
        expr("count(*) AS n_postings"),
        expr("hll_sketch_agg(xxhash64(term), 14) AS terms"),
    )
    totals = sketches.selectExpr(
        "'all'", "coalesce(sum(n_postings), 0)", "hll_union_agg(terms)"
    )
    return sketches.union(totals).selectExpr(
        "field", "n_postings", "hll_sketch_estimate(terms) AS approx_terms"
    )
