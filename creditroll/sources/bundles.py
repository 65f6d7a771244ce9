"""Text storage keyed by ``file_id``: one file per text, or many texts per *bundle* to avoid the small files problem.

In a bundle, each text is stored verbatim between a line with its id and a boundary line. The boundary is
randomly generated for each directory, so it cannot collide with the content, and is stored in a sidecar file.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditroll.functions.sqltext import find_first
from creditroll.functions.text import after, substring_before
from creditroll.sources.files import HadoopPath

_BOUNDARY = "_BOUNDARY"
# Matches the id in a partition directory ("file_id=7"), or else the first number in a file name ("report-7.txt").
_FILE_NUMBER = (
    r"(?<=/file_id=)-?[0-9]+(?=/[^/]*\z)|(?:(?<![A-Za-z0-9])-)?[0-9]+(?=[^/]*\z)"
)

# Derives ``file_id`` from the path of an unbundled file; defaults to 0 if its name has no number.
FILE_ID = f"coalesce(try_cast({find_first('_metadata.file_path', _FILE_NUMBER)} AS bigint), 0) AS file_id"


def write_bundles(df: DataFrame, column: str, path: str) -> None:
    """Write ``file_id`` and the text in ``column`` to the new directory ``path``. Nulls become empty strings."""
    boundary = f"\n--{uuid.uuid4().hex}--\n"
    df.selectExpr(rf"file_id || '\n' || coalesce({column}, '')").write.text(
        path, lineSep=boundary
    )
    HadoopPath(df.sparkSession, f"{path}/{_BOUNDARY}").write_text(boundary)


def is_bundle_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` was written by :func:`write_bundles`."""
    return HadoopPath(spark, f"{path}/{_BOUNDARY}").exists()


def read_texts(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the bundles or individual files at ``path`` as ``file_id`` and the full text in ``column``."""
    if not is_bundle_dir(spark, path):
        return spark.read.text(path, wholetext=True).selectExpr(
            FILE_ID, f"value AS {column}"
        )
    records = spark.read.text(
        path, lineSep=HadoopPath(spark, f"{path}/{_BOUNDARY}").read_text()
    )
    file_id_expr = substring_before("value", "\n")
    text_expr = after("value", "\n")
    return records.selectExpr(
        f"bigint({file_id_expr}) AS file_id", f"{text_expr} AS {column}"
    )
