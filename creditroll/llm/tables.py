"""Corpus table schemas, and the read, text cleaning and sampling helpers shared by all operators."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which is expected to have at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` training rows by the hash of ``key_cols``, pre-filtering to keep the shuffle small."""
    sample_key = uniform(lit("sample"), *key_cols)
    return (
        df.filter(sample_key < 1.25 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
