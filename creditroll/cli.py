"""Command-line interface. Each registered function is a subcommand whose parameters define its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from creditroll.jobs import end_to_end, indexing, parsing, searching, snapshots
from creditroll.model import INDEXED_FIELDS, MAX_HITS, MENU_FIELDS
from creditroll.operators.single_search import search_term, search_text
from creditroll.plans.scratch import scratch_path
from creditroll.queries.listing import QUERIES
from creditroll.session import create_session
from creditroll.sources.commits import Commits
from creditroll.sources.dumps import stream_dump
from creditroll.sources.files import overwrite_table
from creditroll.sources.index_store import load_index
from creditroll.sources.packed_csv import DEFAULT_PARTS
from creditroll.sources.tables import read_with_schema, stream_with_schema
from creditroll.streaming.control import Stream
from creditroll.streaming.dumps import start_dump_parsing
from creditroll.streaming.edits import start_alerts, start_film_upserts
from creditroll.streaming.searches import start_answers, start_volume_counts

log = logging.getLogger(__name__)

_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


@_command
def load_dump(spark: SparkSession, dump: str, table: str) -> None:
    """Load XML dumps into a Parquet table of pages, writing corrupt records to separate partitions."""
    parsing.load_dump(spark, dump, table)


@_command
def validate(spark: SparkSession, dump_table: str, output: str) -> None:
    """Validate a Parquet table of dump files and write the "health" and "quarantine" tables."""
    health_df = parsing.validate_dumps(
        read_with_schema(spark, dump_table, "dump_files"), f"{output}/quarantine"
    )
    overwrite_table(health_df, f"{output}/health")


@_command
def parse(spark: SparkSession, dump: str, csv: str, parts: int = DEFAULT_PARTS) -> None:
    """Parse XML dumps into the film CSV. With --parts 0, each task writes its own part file."""
    parsing.parse_dump_to_csv(spark, dump, csv, parts)


@_command
def summarize(
    spark: SparkSession, dump: str, csv: str, parts: int = DEFAULT_PARTS
) -> None:
    """Parse XML dumps into a CSV with one normalised production summary per film."""
    parsing.summarize_dump_to_csv(spark, dump, csv, parts)


@_command
def export_report(spark: SparkSession, dump: str, output: str) -> None:
    """Export a plain-text credit report and a JSON title directory from XML dumps."""
    print(f"{parsing.export_credit_report(spark, dump, output).count()} films")


@_command
def combine(spark: SparkSession, parts: list[str], csv: str) -> None:
    """Merge the film CSVs of several runs into a single CSV, deduplicated by page."""
    indexing.combine_packed_csv(spark, parts, csv)


@_command
def migrate(spark: SparkSession, parts: list[str], csv: str) -> None:
    """Migrate legacy backslash-escaped film CSVs to the current dialect and record format."""
    indexing.migrate_legacy_csv(spark, parts, csv)


@_command
def index_csv(spark: SparkSession, csv: list[str], index: str) -> None:
    """Build the keyword index from film CSVs."""
    indexing.index_packed_csv(spark, csv, index)
    indexing.validate_index(spark, index)


@_command
def index_snapshot(spark: SparkSession, snapshot: str, index: str) -> None:
    """Build the keyword index from a Parquet snapshot of the wiki."""
    indexing.index_snapshot(read_with_schema(spark, snapshot, "wiki_pages"), index)


@_command
def release_facts(spark: SparkSession, snapshot: str, table: str) -> None:
    """Write a table with the release date, running time, budget, countries and studios of each film in a snapshot."""
    snapshots.load_release_facts(read_with_schema(spark, snapshot, "wiki_pages"), table)


@_command
def superseded(spark: SparkSession, path: str) -> None:
    """List the superseded versions of an index or stored table, which can be deleted once they have no readers."""
    for folder in Commits(spark, path).superseded():
        print(folder)


@_command
def refresh(spark: SparkSession, edits: str, index: str) -> None:
    """Update a saved index with a Parquet table of page edits."""
    print(
        f"{indexing.refresh_index(read_with_schema(spark, edits, 'page_edits'), index)} pages changed"
    )


@_command
def merge_edits(spark: SparkSession, snapshot: str, edits: str, table: str) -> None:
    """Merge page edits into a stored page table, creating it from the snapshot if it does not exist."""
    if not snapshots.get_page_table(spark, table).exists():
        snapshots.create_page_table(
            read_with_schema(spark, snapshot, "wiki_pages"), table
        )
    snapshots.merge_page_edits(read_with_schema(spark, edits, "page_edits"), table)


@_command
def search(
    spark: SparkSession,
    index: str,
    field: str,
    text: str,
    hits: int = MAX_HITS,
    exact: bool = False,
) -> None:
    """Show the top-ranked films for a search. The field is a name or a menu option; --exact ignores operators."""
    field = MENU_FIELDS.get(field, field)
    if field not in INDEXED_FIELDS:
        raise ValueError(
            f"The field must be one of {', '.join([*INDEXED_FIELDS, *MENU_FIELDS])}."
        )
    search_fn = search_term if exact else search_text
    films = (
        search_fn(load_index(spark, index), field, text, hits)
        .orderBy("rank")
        .take(hits)
    )
    print(f"{len(films)} films")
    for film in films:
        print(
            "".join(
                f"\n{column}: {value}"
                for column, value in film.asDict().items()
                if value is not None
            )
        )


@_command
def search_batch(spark: SparkSession, index: str, clauses: str, output: str) -> None:
    """Run a Parquet table of structured searches against a saved index."""
    searching.run_saved_searches(
        read_with_schema(spark, clauses, "search_clauses"), index, output
    )


@_command
def answer_log(
    spark: SparkSession, index: str, requests: str, output: str, operators: bool = False
) -> None:
    """Run a Parquet search log and write the "hits" and "requests" tables; --operators enables the full syntax."""
    search_fn = (
        searching.answer_full_syntax if operators else searching.answer_menu_searches
    )
    overwrite_table(
        search_fn(
            read_with_schema(spark, requests, "search_requests"),
            index,
            f"{output}/requests",
        ),
        f"{output}/hits",
    )


@_command
def lookup(
    spark: SparkSession, reports: str, title: str, directories: str = ""
) -> None:
    """Look up the credits for a full title in saved reports. With --directories, only one report is read."""
    if directories:
        request_df = searching.title_request(spark, title)
        errors_path = scratch_path(spark, "problems")
        answers_df = searching.lookup_by_directory(
            request_df, reports, directories, errors_path
        )
    else:
        answers_df = searching.lookup_report_title(spark, title, reports)
    result = answers_df.first()
    not_found_message = (
        "No film is titled"
        if result.file_id is None
        else "The directory has a stale entry for"
    )
    print(result.answer or f"{not_found_message} {title!r}.")


@_command
def lookup_batch(spark: SparkSession, reports: str, requests: str, output: str) -> None:
    """Look up a Parquet table of title requests in saved reports."""
    answers_df = searching.lookup_report_titles(
        read_with_schema(spark, requests, "title_requests"), reports
    )
    overwrite_table(answers_df, output)


@_command
def lookup_by_directory(
    spark: SparkSession, reports: str, directories: str, requests: str, output: str
) -> None:
    """Look up a Parquet table of title requests by saved offsets and write "answers", "stale" and "unreadable"."""
    answers_df = searching.lookup_by_directory(
        read_with_schema(spark, requests, "title_requests"),
        reports,
        directories,
        output,
    )
    overwrite_table(answers_df, f"{output}/answers")


@_command
def run(spark: SparkSession, dump: str, clauses: str, work: str) -> None:
    """Run the parse, index and search stages end to end. A rerun skips completed stages."""
    end_to_end.run_search_pipeline(
        spark, dump, read_with_schema(spark, clauses, "search_clauses"), work
    )


@_command
def follow_dumps(
    spark: SparkSession, dumps: str, folder: str, interval: str = ""
) -> None:
    """Parse XML files as they arrive in a directory."""
    start_dump_parsing(
        stream_dump(spark, dumps), Stream(folder, interval)
    ).awaitTermination()


@_command
def follow_edits(
    spark: SparkSession, snapshot: str, edits: str, folder: str, interval: str = ""
) -> None:
    """Upsert a stream of page edits into a film table."""
    pages_df = read_with_schema(spark, snapshot, "wiki_pages")
    start_film_upserts(
        stream_with_schema(spark, edits, "page_edits"),
        pages_df,
        Stream(folder, interval),
    ).awaitTermination()


@_command
def follow_alerts(
    spark: SparkSession, clauses: str, edits: str, folder: str, interval: str = ""
) -> None:
    """Maintain alerts for saved searches from a stream of page edits."""
    clauses_df = read_with_schema(spark, clauses, "search_clauses")
    start_alerts(
        stream_with_schema(spark, edits, "page_edits"),
        clauses_df,
        Stream(folder, interval),
    ).awaitTermination()


@_command
def follow_searches(
    spark: SparkSession, index: str, requests: str, folder: str, interval: str = ""
) -> None:
    """Run a stream of search requests against a saved index."""
    request_stream = stream_with_schema(spark, requests, "search_requests")
    start_answers(
        request_stream, load_index(spark, index), Stream(folder, interval)
    ).awaitTermination()


@_command
def follow_volume(
    spark: SparkSession, index: str, requests: str, folder: str, interval: str = ""
) -> None:
    """Count streaming search requests per hour and field."""
    request_stream = stream_with_schema(spark, requests, "search_requests")
    start_volume_counts(
        request_stream, load_index(spark, index).term_stats, Stream(folder, interval)
    ).awaitTermination()


@_command
def query(spark: SparkSession, name: str, tables: str, output: str = "") -> None:
    """Run a predefined query over a directory of tables, and show the first rows or write the result as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"The query must be one of {', '.join(QUERIES)}.")
    result_df = QUERIES[name](spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, nargs="+" if parameter.annotation == list[str] else None
        )
    elif parameter.annotation is bool:
        parser.add_argument(f"--{parameter.name}", action="store_true")
    else:
        parser.add_argument(
            f"--{parameter.name}", type=parameter.annotation, default=parameter.default
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditroll", description="Parse, index and search film credits on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("creditroll").setLevel(logging.INFO)
    try:
        arguments.pop("function")(spark or create_session(), **arguments)
    except (ValueError, OSError, RuntimeError, PySparkException, Py4JError) as error:
        log.error("%s", error)
        return 1
    return 0
