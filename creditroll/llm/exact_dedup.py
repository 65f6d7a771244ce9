"""Exact duplicates by progressive refinement, with built-in functions only.

Documents are grouped by length. Those that share a length are grouped by a hash of their first characters. Only
those that still have company are lower-cased and hashed in full. The first two steps shuffle two numbers per
document, and the third runs in the scan, so no text is shuffled to find the copies.

Texts are equal when they are identical after lower-casing A to Z; null is the empty text. Of equal texts the row
with the largest ``doc_id`` stays, and a null id is smaller than any other.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from creditroll.llm.key_filter import BloomFilter
from creditroll.llm.tables import sanitize_text
from creditroll.plans.ordering import first_per_group
from creditroll.plans.scratch import materialize
from creditroll.plans.skew import salted_join

PREFIX_CHARS = 64


def _ascii_lower(text: Column) -> Column:
    """A to Z in lower case. ``lower`` is many times faster than ``translate``, and does just that to ASCII text."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def text_sha256(text: Column) -> Column:
    """The hexadecimal SHA-256 by which texts are finally told apart."""
    return sha2(_ascii_lower(text), 256)


def _blocking_keys(text: Column, prefix_chars: int) -> list[Column]:
    prefix = translate(
        substring(text, 1, prefix_chars), ascii_uppercase, ascii_lowercase
    )
    return [octet_length(text).alias("length"), xxhash64(prefix).alias("prefix")]


def _build_candidate_filter(docs: DataFrame, prefix_chars: int) -> BloomFilter:
    """The lengths and prefixes that more than one row has."""
    outlines = materialize(
        docs.select(_blocking_keys(sanitize_text(), prefix_chars)), "outlines"
    )
    shared_lengths = BloomFilter(
        outlines.groupBy("length").count().filter("count > 1"), "length"
    )
    groups = (
        shared_lengths.possible(outlines, "length").groupBy("length", "prefix").count()
    )
    return BloomFilter(groups.filter("count > 1"), "length", "prefix")


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` and the columns in ``carry``, for every row of ``docs``.

    Repeated rows each count in ``group_size`` and get the same answer. An empty table gives no rows.
    ``prefix_chars`` only decides how many texts are hashed in full.
    """
    text = sanitize_text("row.text")
    marked = _build_candidate_filter(docs, prefix_chars).marked(
        docs, *_blocking_keys(sanitize_text(), prefix_chars)
    )
    hashed = materialize(
        marked.select(
            "row.doc_id",
            when(col("possible"), unhex(text_sha256(text))).alias("digest"),
            *(
                col("row")[name].alias(f"carried_{place}")
                for place, name in enumerate(carry)
            ),
        ),
        "digests",
    )
    survivors = hashed.filter("digest IS NOT NULL")
    groups = survivors.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("count")
    )
    groups = materialize(groups, "copies")
    grouped = salted_join(
        survivors, groups, ["digest"], salt_by="doc_id", key_counts=groups
    )
    alone = hashed.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS count"
    )
    results = {
        "doc_id": "doc_id",
        "keep_id": "keep_id",
        "group_size": "count",
        "kept": "doc_id <=> keep_id",
    }
    results |= {
        name: f"carried_{place}"
        for place, name in enumerate(carry)
        if name.lower() not in results
    }
    return grouped.unionByName(alone).select(
        [expr(value).alias(name) for name, value in results.items()]
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """One row of ``docs`` for each text, also where rows are repeated. Only rows that may have a copy are shuffled."""
    survivors = _build_candidate_filter(docs, prefix_chars)
    outline = _blocking_keys(sanitize_text(), prefix_chars)
    hashed = survivors.possible(docs, *outline).select(
        struct("*").alias("row"), "doc_id", text_sha256(sanitize_text()).alias("digest")
    )
    last_copies = first_per_group(
        hashed, ["digest"], ["doc_id DESC", "row.text"]
    ).select("row.*")
    return survivors.impossible(docs, *outline).union(last_copies)
