"""Read and write credit reports: UTF-8 text with one block per film and LF or CRLF line endings::

    MOVIE NAME: Red Moon (1979 film)
    director = Ada Archer
    producer = Boris Brandt

A block starts at a title line and ends before the next empty line or title line. Reports in files or table
columns are first split into *chunks* at their title lines, so a large file can be read in parallel. Each chunk has
its text (``piece``), its ``file_id`` and ``file``, its position in the file (``place``), an ``is_first`` flag,
and the ``line_end`` removed by the split.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower, substring_index, when

from creditroll.functions.sqltext import quote
from creditroll.model import ROLES
from creditroll.plans.ordering import SUM, with_running_aggregates
from creditroll.plans.scratch import materialize
from creditroll.sources.bundles import FILE_ID, is_bundle_dir, read_texts
from creditroll.sources.files import safe_overwrite_writer

# The literal parts of a title line and of a credit line.
TITLE_PREFIX = "MOVIE NAME: "
CREDIT_SEPARATOR = " = "

# The format requires single-line titles, so replace line breaks with spaces.
SINGLE_LINE_TITLE_EXPR = r"translate(title, '\r\n', '  ')"

_BLOCK_DELIMITER = "\n" + TITLE_PREFIX
_CHUNK_BYTES_EXPR = f"octet_length(piece) + {len(_BLOCK_DELIMITER)}"
_BYTE_ORDER_MARK = "\ufeff"


def credit_block_expr(title_expr: str) -> str:
    """Build a SQL expression that formats a film's report block from one array column per role."""
    credit_exprs = ", ".join(
        f"transform({role}, name -> '{role}{CREDIT_SEPARATOR}' || name)"
        for role in ROLES
    )
    return rf"concat_ws('\n', '{TITLE_PREFIX}' || {title_expr}, {credit_exprs})"


def write_credit_report(films: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a credit report for ``films``. Line breaks in a title are written as spaces."""
    safe_overwrite_writer(
        films.selectExpr(credit_block_expr(SINGLE_LINE_TITLE_EXPR)), path
    ).text(path, lineSep="\n\n")


def split_report_values(report_files: DataFrame) -> DataFrame:
    """Split a table with one full report per ``report`` value into chunks."""
    return (
        report_files.selectExpr(
            "file_id", f"split(report, {quote(_BLOCK_DELIMITER)}) AS pieces"
        )
        .selectExpr("file_id", "size(pieces) AS n_pieces", "pieces")
        .selectExpr(
            "file_id",
            "'' AS file",
            "n_pieces",
            "posexplode_outer(pieces) AS (place, piece)",
        )
        .selectExpr(
            "* EXCEPT (n_pieces)",
            "place = 0 AS is_first",
            r"if(place + 1 < n_pieces, '\n', '') AS line_end",
        )
    )


def _may_contain_title(title: str) -> Column:
    return lower(substring_index("piece", "\n", 1)).contains(lower(lit(title)))


def _read_file_chunks(spark: SparkSession, path: str, title: str | None) -> DataFrame:
    chunks = spark.read.text(path, lineSep=_BLOCK_DELIMITER).selectExpr(
        FILE_ID,
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_size",
        "named_struct('split', _metadata.file_block_start, 'row', monotonically_increasing_id()) AS place",
        "value AS piece",
    )
    chunks = chunks.withColumn("size", expr(_CHUNK_BYTES_EXPR))
    if title is not None:
        # Collapse each file's non-matching chunks into one row with null text before the shuffle.
        chunks = (
            chunks.withColumn("piece", when(_may_contain_title(title), col("piece")))
            .groupBy(
                "file_id",
                "file",
                "file_size",
                "piece",
                expr("nvl2(piece, place, NULL) AS own_place"),
            )
            .agg(expr("min(place) AS place"), expr("sum(size) AS size"))
        )
    chunks = materialize(chunks, "report-pieces")
    # Hadoop strips the byte order mark, so detect it from the difference between the file size and the bytes read.
    missing_bytes_expr = f"max(file_size) - sum(size) + {len(_BLOCK_DELIMITER)}"
    bom_size = len(_BYTE_ORDER_MARK.encode())
    first_chunks = chunks.groupBy("file").agg(
        expr("min(place) AS place"),
        expr(
            f"if({missing_bytes_expr} IN ({bom_size}, {bom_size + len(_BLOCK_DELIMITER)}), '{_BYTE_ORDER_MARK}', '') AS mark"
        ),
    )
    chunk_exprs = (
        "nvl(mark, '') || piece AS piece",
        "mark IS NOT NULL AS is_first",
        r"'\n' AS line_end",
    )
    return chunks.join(first_chunks, ["file", "place"], "left").selectExpr(
        "file_id", "file", "place", *chunk_exprs
    )


def read_report_chunks(
    spark: SparkSession, path: str, title: str | None = None
) -> DataFrame:
    """Read the report files or bundles at ``path`` as chunks, optionally prefiltered to possible ``title`` matches."""
    if not is_bundle_dir(spark, path):
        return _read_file_chunks(spark, path, title)
    chunks = split_report_values(read_texts(spark, path, "report"))
    return chunks if title is None else chunks.filter(_may_contain_title(title))


# A file's first chunk is a block only if it starts with the title prefix. The split strips it from all other chunks.
_IS_BLOCK_EXPR = (
    f"piece IS NOT NULL AND (NOT is_first OR startswith(piece, '{TITLE_PREFIX}'))"
)


def parse_blocks(chunks: DataFrame) -> DataFrame:
    """Parse the chunks that start a block into its ``title`` and ``block`` text, with line endings normalized to LF."""
    text_expr = f"if(is_first, '', '{TITLE_PREFIX}') || piece || line_end"
    block_expr = rf"substring_index(replace({text_expr}, '\r\n', '\n') || '\n\n', '\n\n', 1) AS block"
    return (
        chunks.filter(_IS_BLOCK_EXPR)
        .selectExpr("* EXCEPT (piece, is_first, line_end)", block_expr)
        .selectExpr(
            "*",
            rf"substr(substring_index(block, '\n', 1), {len(TITLE_PREFIX) + 1}) AS title",
        )
    )


def parse_blocks_with_offsets(chunks: DataFrame) -> DataFrame:
    """Parse the chunks of complete reports into ``file_id, block_no, byte_offset, title, block``."""
    chunks_with_offsets = with_running_aggregates(
        chunks,
        ["file_id", "file"],
        ["place"],
        n_before=(SUM, f"int({_IS_BLOCK_EXPR})"),
        start=(SUM, _CHUNK_BYTES_EXPR),
    )
    return parse_blocks(chunks_with_offsets).selectExpr(
        "file_id",
        "int(n_before) AS block_no",
        f"greatest(start - {len(TITLE_PREFIX)}, 0) AS byte_offset",
        "title",
        "block",
    )
