"""Readers for XML wiki dumps.

Spark's XML source assigns a whole file to one task, and a dump is often a single huge file. Dumps are instead
read as text delimited by ``<page>``, which is splittable across tasks, and each record is parsed
independently. Dumps escape ``<`` inside page text, so the tag occurs nowhere else, and a corrupt record
cannot affect adjacent ones. A page tag with attributes also starts a record, but cannot serve as an input
split boundary.

Every reader returns one row per record, with ``page_id, title, n_revisions, text``, the raw ``record``
and a ``status``:

* ``truncated``: another ``<page>`` or the end of the file comes before ``</page>``
* ``malformed``: closed, but not well-formed XML
* ``incomplete``: parseable, but missing an integer id, a title or a text
* ``usable``: all other records
"""

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.sqltext import matches, evaluate_once, quote
from creditroll.functions.text import substring_before
from creditroll.plans.sizing import partition_by
from creditroll.sources.files import bounded_stream_reader

PAGE_START = "<page>"
PAGE_END = "</page>"
PAGE_SCHEMA = "id string, title string, revision array<struct<text: string>>"

STATUSES = ("truncated", "malformed", "incomplete", "usable")
IS_DAMAGED = "status IN ('truncated', 'malformed')"

# Precedes each dump in a concatenated file. It is illegal in XML, so the next dump cannot complete a truncated record.
DUMP_SEPARATOR = "\f"

# Matches the content before the first page: nothing, or the root tag after any declarations and comments.
_PROLOG_PATTERN = rf"\A(?:\z|{DUMP_SEPARATOR}|[^<{DUMP_SEPARATOR}]*+(?:<[?!][^>]*+>[^<]*+)*+<mediawiki)"
_PAGE_START_PATTERN = r"(?=<page(?:[ \t\r\n][^<>]*+(?<!/))?>)"
_EPILOG_PATTERN = r"</mediawiki>\s*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def ends_with_root_close_tag(text_expr: str) -> str:
    """Build a SQL predicate for whether ``text_expr`` ends with the closing root tag, ignoring trailing whitespace."""
    return f"coalesce({matches(text_expr, _EPILOG_PATTERN)}, false)"


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds the XML from one page start tag up to the next."""
    page_expr = f"""from_xml(
        {substring_before("record", PAGE_END)} || '{PAGE_END}',
        '{PAGE_SCHEMA}, _unparsed string',
        map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '_unparsed'))"""
    parsed = raw_records.selectExpr(
        "*",
        evaluate_once(f"if(contains(record, '{PAGE_END}'), {page_expr}, NULL)")
        + " AS page",
    )
    extracted = parsed.selectExpr(
        "*",
        f"""if(page IS NULL OR page._unparsed IS NOT NULL, NULL, named_struct(
            'page_id', if({matches("page.id", _INTEGER_PATTERN)}, try_cast(page.id AS bigint), NULL),
            'title', page.title,
            'n_revisions', coalesce(array_size(page.revision), 0),
            'text', try_element_at(page.revision, -1).text)) AS found""",
    )
    return extracted.selectExpr(
        "* EXCEPT (record, page, found)",
        """CASE
            WHEN page IS NULL THEN 'truncated'
            WHEN page._unparsed IS NOT NULL THEN 'malformed'
            WHEN found.page_id IS NULL OR found.title IS NULL OR found.text IS NULL THEN 'incomplete'
            ELSE 'usable'
        END AS status""",
        "found.*",
        "record",
    )


def _split_records_expr(xml_expr: str) -> str:
    return f"filter(split(' ' || {xml_expr}, {quote(_PAGE_START_PATTERN)}), (record, record_no) -> record_no > 0)"


def _parse_dump_text(chunks: DataFrame) -> DataFrame:
    xml_expr = f"if({matches('value', _PROLOG_PATTERN)}, '', '{PAGE_START}') || value"
    # Fast path: nearly every chunk is a single record and needs no regex split on further start tags.
    is_single_record = (
        f"NOT contains(value, '<page') AND NOT {matches('value', _PROLOG_PATTERN)}"
    )
    records_expr = f"explode_outer(if({is_single_record}, array('{PAGE_START}' || value), {_split_records_expr(xml_expr)})) AS record"
    return parse_records(
        chunks.selectExpr("_metadata.file_path AS file", records_expr).filter(
            "record IS NOT NULL"
        )
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records of the plain or compressed dump files at ``path``, each with its source ``file``.

    A ``<page>`` tag followed immediately (without whitespace) by another one or by EOF produces no row,
    because a task cannot distinguish it from the start of a file or the end of its last line.
    """
    return _parse_dump_text(spark.read.text(path, lineSep=PAGE_START))


def stream_dump(spark: SparkSession, path: str) -> DataFrame:
    """Stream the dump files that arrive in a directory, parsing them as :func:`read_dump` does."""
    return _parse_dump_text(bounded_stream_reader(spark).text(path, lineSep=PAGE_START))


def split_dump_values(dump_files: DataFrame) -> DataFrame:
    """Split a table with one dump per ``xml`` value into raw records for :func:`parse_records`.

    The records are repartitioned evenly, so that a huge dump is not parsed by a single task.
    """
    records = dump_files.selectExpr(
        "* EXCEPT (xml)",
        f"posexplode({_split_records_expr('xml')}) AS (record_no, record)",
    )
    return partition_by(records, "file_id", "record_no").drop("record_no")
