"""Read and write the film CSV: UTF-8 part files with the header ``id,title,text``.

Quotes are escaped by doubling, per RFC 4180, so that readers other than Spark parse fields correctly. Commas,
backslashes, line breaks and leading and trailing spaces are preserved. Legacy part files from earlier parse
runs, which escape quotes and backslashes with a backslash, can also be read.
"""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from creditroll.functions.sqltext import matches
from creditroll.operators.films import combine_parts
from creditroll.sources.files import HadoopPath, safe_overwrite_writer

COLUMNS = ("id", "title", "text")
DEFAULT_PARTS = 10

# The two CSV dialects, identified by their escape character.
QUOTE_ESCAPE = '"'
BACKSLASH_ESCAPE = "\\"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CELL_PATTERNS = {
    QUOTE_ESCAPE: r'(?>"(?:[^"]++|"")*+"|[^",]*+)',
    BACKSLASH_ESCAPE: r'(?>"(?:[^"\\]++|\\["\\])*+"|[^",]*+)',
}
# Marker file listing the part files in a directory that are known to use doubled quotes.
_DOUBLED_QUOTES_MARKER = "_DOUBLED_QUOTES"


def write_packed_csv(
    records: DataFrame,
    path: str,
    parts: int | None = DEFAULT_PARTS,
    escape: str = QUOTE_ESCAPE,
) -> None:
    """Overwrite ``path`` with exactly ``parts`` CSV files.

    With ``parts=None`` every task writes its own file and nothing is shuffled, which suits a dump too
    large for a fixed number of files.
    """
    spark = records.sparkSession
    df = records.select(*COLUMNS)
    safe_overwrite_writer(df.repartition(parts) if parts else df, path).csv(
        path, escape=escape, **_CSV_OPTIONS
    )
    part_files = HadoopPath(spark, path).names("part-*")
    if escape == QUOTE_ESCAPE:
        HadoopPath(spark, f"{path}/{_DOUBLED_QUOTES_MARKER}").write_text(
            "\n".join(part_files)
        )
    # Spark writes no file for an empty partition, so pad small outputs with header-only files.
    for prefix in (f"part-{partition_id:05d}-" for partition_id in range(parts or 0)):
        if not any(name.startswith(prefix) for name in part_files):
            HadoopPath(spark, f"{path}/{prefix}empty.csv").write_text(
                ",".join(COLUMNS) + "\n"
            )


def _group_files_by_layout(
    spark: SparkSession, path: str, escape: str | None
) -> dict[tuple[str, bool], list[str]]:
    """Group the files at ``path`` by dialect and presence of multiline fields, inferred from lines with quotes.

    Collects one row per file to the driver, comparable to the file listing Spark keeps for any scan.
    """
    valid_line_exprs = (
        matches("value", rf"\A{pattern}(?:,{pattern})*+\z")
        for pattern in _CELL_PATTERNS.values()
    )
    mismatch_aggs = (
        expr(f"""count_if(contains(value, '"') AND NOT {is_valid})""")
        for is_valid in valid_line_exprs
    )
    marker = HadoopPath(spark, f"{path}/{_DOUBLED_QUOTES_MARKER}")
    doubled_quote_files = set(marker.read_text().split("\n") if marker.exists() else ())
    layouts = defaultdict(list)
    for uri, *counts in (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(*mismatch_aggs)
        .collect()
    ):
        n_mismatches = dict(zip(_CELL_PATTERNS, counts, strict=True))
        dialect = escape or (
            QUOTE_ESCAPE
            if uri.rpartition("/")[2] in doubled_quote_files
            else min(n_mismatches, key=n_mismatches.get)
        )
        layouts[dialect, n_mismatches[dialect] > 0].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        )
    return layouts


def _read_files(
    spark: SparkSession, files: list[str], escape: str, multi_line: bool
) -> DataFrame:
    reader = spark.read.options(
        escape=escape, multiLine=multi_line, enforceSchema=False, **_CSV_OPTIONS
    )
    schema = reader.csv(files[0]).schema.add("unreadable", "string")
    filled_cols = (coalesce(column, lit("")).alias(column) for column in COLUMNS)
    return reader.csv(files, schema, columnNameOfCorruptRecord="unreadable").select(
        *filled_cols, "unreadable"
    )


def read_csv_rows(
    spark: SparkSession, *paths: str, escape: str | None = None
) -> DataFrame:
    """Read ``id, title, text`` from the CSV files or directories in ``paths``, with corrupt rows in ``unreadable``.

    Column order may differ between paths, but must be consistent within a directory or the read fails. Unless
    ``escape`` is given, each file is read in the dialect that matches more of its lines. Files are splittable
    across tasks unless they contain multiline fields. Empty fields are read as empty strings.
    """
    dfs = [
        _read_files(spark, [path] if len(layouts) == 1 else files, *layout)
        for path in paths
        for layouts in [_group_files_by_layout(spark, path, escape)]
        for layout, files in layouts.items()
    ]
    if not dfs:
        raise FileNotFoundError(f"There is no CSV header in {', '.join(paths)}.")
    return combine_parts(*dfs)


def read_packed_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read records with :func:`read_csv_rows` and drop the corrupt rows."""
    return read_csv_rows(spark, *paths).filter("unreadable IS NULL").drop("unreadable")
