"""Look up films by full title."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions.text import distinct_lower, title_key, title_term
from creditroll.plans.ordering import first_per_group
from creditroll.plans.skew import salted_join

_TITLE_KEY = f"{title_key('title')} AS title_key"


def title_directory(films: DataFrame) -> DataFrame:
    """Build a lookup table from lowercase title to page id, keeping the highest id for duplicate titles."""
    return films.groupBy(expr(_TITLE_KEY)).agg(expr("max(page_id) AS page_id"))


def join_requests(requests: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """Join title requests to ``entries``, which has one row per ``title_key``. Hot keys are salted to avoid skew."""
    keyed_requests = requests.selectExpr(
        "request_id", "title AS typed_title", _TITLE_KEY
    )
    return salted_join(
        keyed_requests, entries, ["title_key"], salt_by="request_id", how=how
    ).drop("title_key")


def lookup_titles(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Join requests to films by exact, case-insensitive title, dropping unmatched requests."""
    deduplicated_films = first_per_group(
        films.selectExpr("*", _TITLE_KEY), ["title_key"], ["page_id DESC"]
    )
    return join_requests(requests, deduplicated_films, "inner").drop("typed_title")


def missing_titles(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the requests whose title is not in the directory, keeping the title as typed."""
    return join_requests(requests, directory, "left_anti").withColumnRenamed(
        "typed_title", "title"
    )


def ambiguous_titles(films: DataFrame) -> DataFrame:
    """Return the title terms shared by multiple films, which a title search cannot distinguish."""
    return (
        films.selectExpr(
            "page_id",
            _TITLE_KEY,
            f"{title_term('title')} AS title_term",
            f"posexplode_outer({distinct_lower('director')}) AS (director_no, person)",
        )
        .groupBy("title_term")
        .agg(
            expr("count_if(coalesce(director_no, 0) = 0) AS n_films"),
            expr("count(DISTINCT title_key) AS n_full_titles"),
            expr("count(DISTINCT person) AS n_directors"),
            expr("min(page_id) AS first_page_id"),
        )
        .filter("n_films > 1")
    )
