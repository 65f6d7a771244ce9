"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is tokenized into words and tags. A word's score is the probability that a token of its kind and location is
main text, which is positive. A tag's score is the log of that probability, which is negative. A linear scan finds the
contiguous region with the highest sum, and its text is returned with boilerplate removed.

The probabilities are estimated from labelled pages. Pages that wrap their content in ``<article>`` or ``<main>`` can
be labelled automatically. Each labelled page is also counted as if it lacked that markup, which provides the weights
for pages without it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from creditroll.llm.arrays import make_arrow_udf
from creditroll.llm.page_tokens import (
    APART,
    FURNITURE,
    INLINE,
    INSIDE,
    LINKED_WORDS,
    LIST_BLOCKS,
    NO_HEADLINE,
    OUTSIDE,
    TAG_KINDS,
    TEXT_BLOCKS,
    WITH_HEADLINE,
    WORDS,
    tokenize_page,
)
from creditroll.llm.tables import bounded_sample, sanitize_text

# The score of a single word or tag, keyed by (location, kind).
Weights = Mapping[tuple[str, str], float]

MAX_PAGES = 1_000

# Prior probabilities that a token is main text, and the strength of the prior as a pseudo-count of tokens.
_PRIOR_BY_LOCATION = {INSIDE: 1 - 1e-6, OUTSIDE: 1e-6, APART: 0.02}
_PRIOR_BY_KIND = (
    dict.fromkeys(TAG_KINDS, 0.1)
    | dict.fromkeys(LIST_BLOCKS, 0.7)
    | dict.fromkeys((*TEXT_BLOCKS, INLINE, WORDS), 0.9)
    | {"a": 0.5, LINKED_WORDS: 0.2, FURNITURE: 0.1}
)
_PRIOR_TOKENS = 20
# Limits how many words a single tag can outweigh, however rarely the tag appears in main text.
_MIN_SCORE = -4.0


def find_max_sum_region(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice, preferring the first and shortest on ties. Empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring region, one block per line, with whitespace collapsed."""
    tokens = tokenize_page(html)
    region = tokens[
        find_max_sum_region(
            [token.size * weights[token.place, token.kind] for token in tokens]
        )
    ]
    runs = groupby((token.text for token in region), lambda text: text is not None)
    blocks = (" ".join("".join(texts).split()) for is_text, texts in runs if is_text)
    return "\n".join(filter(None, blocks))


def label_by_markup(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` and return ``html, content_start, content_end`` for pages with article markup."""

    def find_content_spans(htmls: pa.Array) -> pa.Array:
        content_offsets = (
            [token.offset for token in tokenize_page(html) if token.place == INSIDE]
            for html in htmls.to_pylist()
        )
        return pa.array(
            [offsets and [offsets[0], offsets[-1] + 1] for offsets in content_offsets],
            pa.list_(pa.int64()),
        )

    sample_df = bounded_sample(
        pages.select("page_id", sanitize_text("html").alias("html")),
        ["page_id"],
        max_pages,
    )
    spans_df = sample_df.select(
        "html",
        make_arrow_udf(lambda: find_content_spans, "array<bigint>")("html").alias(
            "span"
        ),
    )
    return spans_df.filter("size(span) = 2").selectExpr(
        "html", "span[0] AS content_start", "span[1] AS content_end"
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for page in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        html, start, end = (value.as_py() for value in page)
        for token in tokenize_page(html):
            for location in {token.place, token.by_headline, NO_HEADLINE}:
                counts[location, token.kind, start <= token.offset < end] += token.size
    if counts:
        yield pa.record_batch(
            [*zip(*counts, strict=True), list(counts.values())],
            ["place", "kind", "is_main", "n"],
        )


def weights_from_counts(counts: Mapping[tuple[str, str, bool], int]) -> Weights:
    """Compute smoothed weights from token counts keyed by (location, kind, is_main)."""
    weights = {}
    for location, kind in product(
        (*_PRIOR_BY_LOCATION, WITH_HEADLINE, NO_HEADLINE), _PRIOR_BY_KIND
    ):
        n_main, n_other = (
            counts.get((location, kind, is_main), 0) for is_main in (True, False)
        )
        prior = _PRIOR_BY_LOCATION.get(location, _PRIOR_BY_KIND[kind])
        prob = (n_main + _PRIOR_TOKENS * prior) / (n_main + n_other + _PRIOR_TOKENS)
        weights[location, kind] = (
            prob if kind in (WORDS, LINKED_WORDS) else max(math.log(prob), _MIN_SCORE)
        )
    return weights


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit weights on ``html, content_start, content_end`` rows, where the labels are character offsets.

    Rows containing a null are ignored. Empty input returns the prior weights.
    """
    pages = (
        labelled_df.select("html", "content_start", "content_end")
        .dropna()
        .withColumn("html", sanitize_text("html"))
    )
    counts_df = pages.mapInArrow(
        _count_tokens, "place string, kind string, is_main boolean, n bigint"
    )
    # Locations and kinds come from fixed sets, so this collects a few hundred rows at most.
    totals = counts_df.groupBy("place", "kind", "is_main").sum("n").collect()
    return weights_from_counts({tuple(key): total for *key, total in totals})


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length ``n_chars``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed, and
    character references are decoded. A null, empty or boilerplate-only page yields an empty string.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", make_arrow_udf(lambda: extract, "string")(sanitize_text("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
