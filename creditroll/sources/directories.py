"""Read and write title directories as JSON.

Directories are saved as JSON Lines with one ``title_key`` and ``page_id`` per line, so that they can be
written and read in parallel. Legacy reports use a single JSON object that maps titles to byte offsets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditroll.functions.sqltext import let, matches, replace_all
from creditroll.sources.files import safe_overwrite_writer

DIRECTORY_SCHEMA = "title_key string, page_id bigint"

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER = r"\A-?[0-9]+\z"


def write_title_directory(directory: DataFrame, path: str) -> None:
    """Write the title directory as JSON Lines, overwriting ``path``."""
    safe_overwrite_writer(directory.select("title_key", "page_id"), path).json(path)


def read_title_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read a title directory written by :func:`write_title_directory`."""
    return spark.read.schema(DIRECTORY_SCHEMA).json(path)


def _json_members_sql(json_expr: str) -> str:
    """Build SQL that returns a JSON object's members in order, including duplicate keys.

    The result is null unless the input is exactly one complete object. Spark parses the number 7 and the
    string "7" identically, so every string is first prefixed with "s" to distinguish them. Spark also stops
    after the first value, so the input is wrapped in an array to make trailing content a parse error.
    """
    tagged_json = replace_all(json_expr, _JSON_STRING, '"s$1"')
    parsed_expr = f"from_json('[' || {tagged_json} || ', null]', 'array<map<string, string>>', {_STRICT_JSON})"
    return let("parsed", parsed_expr, "if(array_size(parsed) = 2, parsed[0], NULL)")


def parse_offsets(report_files: DataFrame) -> DataFrame:
    """Parse the ``offsets`` JSON into one row per file and title, keeping the last entry for duplicate titles."""
    return (
        report_files.selectExpr(
            "file_id", f"posexplode({_json_members_sql('offsets')})"
        )
        .groupBy("file_id", expr("substr(key, 2) AS title_key"))
        .agg(
            expr(
                f"max_by(if({matches('value', _INTEGER)}, try_cast(value AS bigint), NULL), pos) AS byte_offset"
            )
        )
    )


def find_unreadable_offsets(report_files: DataFrame) -> DataFrame:
    """Return the files for which :func:`parse_offsets` finds no JSON object, each with a ``reason``."""
    return report_files.filter(f"{_json_members_sql('offsets')} IS NULL").selectExpr(
        "file_id", "if(nvl(offsets, '') = '', 'missing', 'not_a_json_object') AS reason"
    )
