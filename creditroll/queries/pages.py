"""Queries over the wiki snapshot in ``wiki_pages``."""

from pyspark.sql import DataFrame, SparkSession

from creditroll.jobs.snapshots import load_film_table, load_release_facts
from creditroll.operators import (
    cast,
    films,
    infoboxes,
    pages,
    redirects,
    repairs,
    titles,
)
from creditroll.plans.scratch import scratch_path
from creditroll.plans.sizing import repartition_if_small
from creditroll.queries import inputs
from creditroll.sources import directories
from creditroll.sources.tables import read_table


def flatten_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each complete page with the text of its last revision."""
    return inputs.load_complete_pages(spark, tables)


def filter_by_infobox(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pages that contain a film infobox."""
    return pages.filter_by_infobox(inputs.load_complete_pages(spark, tables))


def count_films(spark: SparkSession, tables: str) -> DataFrame:
    """Count all pages, complete pages and film pages."""
    return pages.count_films(read_table(spark, tables, "wiki_pages"))


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the links in each page's text with their display text."""
    return pages.resolve_links(inputs.load_complete_pages(spark, tables))


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise each page's text to lower-case ASCII words and field punctuation."""
    return pages.normalize_text(
        repartition_if_small(inputs.load_complete_pages(spark, tables))
    )


def normalize_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the search term and directory key from each page's title."""
    return pages.normalize_titles(
        pages.current_pages(read_table(spark, tables, "wiki_pages"))
    )


def extract_infobox(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the first film infobox from each film page."""
    return infoboxes.extract_infobox(inputs.load_film_pages(spark, tables))


def infobox_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the name and crew fields from each film infobox."""
    return infoboxes.infobox_fields(extract_infobox(spark, tables))


def split_list_values(spark: SparkSession, tables: str) -> DataFrame:
    """Split each name and crew field into items, regardless of its list markup."""
    return infoboxes.split_list_values(infobox_fields(spark, tables))


def extract_credits(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per film, crew role and credited name."""
    return infoboxes.extract_credits(inputs.load_film_pages(spark, tables))


def role_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """For each crew role, count the films that list it and the films where a name could be extracted."""
    return infoboxes.role_coverage(inputs.load_film_pages(spark, tables))


def infobox_key_census(spark: SparkSession, tables: str) -> DataFrame:
    """Count the usage of each infobox key, to reveal keys that are not mapped to a crew role."""
    return infoboxes.infobox_key_census(extract_infobox(spark, tables))


def extract_cast_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every "Actor Name as Character Name" phrase from each film page."""
    return cast.extract_cast_mentions(inputs.load_film_pages(spark, tables))


def extract_cast_section(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the actors and characters listed under each film's Cast heading."""
    return cast.extract_cast_section(inputs.load_film_pages(spark, tables))


def first_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first eleven cast mentions of each film."""
    return cast.first_cast(inputs.load_film_pages(spark, tables))


def cast_method_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-film agreement between the actors found by phrase matching and those in the Cast section."""
    return cast.cast_method_agreement(inputs.load_film_pages(spark, tables))


def parse_films(spark: SparkSession, tables: str) -> DataFrame:
    """Write the film table and return it with the crew and cast lists formatted for display."""
    films_df = load_film_table(
        read_table(spark, tables, "wiki_pages"), scratch_path(spark, "films")
    )
    return films.format_list_columns(films_df)


def extract_release_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return release dates, running times, budgets, countries and studios, which disambiguate remakes."""
    return load_release_facts(
        read_table(spark, tables, "wiki_pages"), scratch_path(spark, "release-facts")
    )


def production_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return a normalised one-line production summary for each film."""
    return films.production_summary(inputs.load_film_pages(spark, tables))


def pack_records(spark: SparkSession, tables: str) -> DataFrame:
    """Serialise each film to the single-string record format used for export."""
    return films.to_csv_records(
        films.pack_films(films.parse_films(inputs.load_film_pages(spark, tables)))
    )


def title_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Write and reload the lookup table that maps lower-cased film titles to pages."""
    path = scratch_path(spark, "directory")
    directories.write_title_directory(
        titles.title_directory(filter_by_infobox(spark, tables)), path
    )
    return directories.read_title_directory(spark, path)


def lookup_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the full crew of the film that matches each title request."""
    crews_df = films.parse_films(inputs.load_film_pages(spark, tables)).drop(
        "movie_cast"
    )
    return titles.lookup_titles(
        read_table(spark, tables, "title_requests"), films.format_list_columns(crews_df)
    )


def missing_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the title requests that match no known film."""
    directory_df = titles.title_directory(filter_by_infobox(spark, tables))
    return titles.missing_titles(
        read_table(spark, tables, "title_requests"), directory_df
    )


def rescue_missing_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most likely film for each unmatched title, allowing for typos, missing suffixes and aliases."""
    requests_df = read_table(spark, tables, "title_requests")
    return repairs.rescue_missing_titles(
        requests_df, inputs.load_complete_pages(spark, tables)
    )


def resolve_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each redirect to its final target article, if any."""
    return redirects.resolve_redirects(inputs.load_complete_pages(spark, tables))


def credits_by_person_page(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate films by linked person article and role, across all aliases that link to the article."""
    return redirects.credits_by_person_page(inputs.load_complete_pages(spark, tables))
