"""Toxicity classifier built from two interpolated Kneser-Ney bigram models, one of toxic and one of non-toxic text.

A text's margin is its log-likelihood under the toxic model minus that under the non-toxic one, averaged per token.

Most n-grams are too rare for reliable per-class estimates, and separate counts would only add noise. So an n-gram
keeps per-class counts only if it is *discriminative* (the ``telling`` column): it occurs in significantly more of the
toxic documents, or ends in a token that does. For the rest, both models back off to pooled counts. At each order::

    P(token | context, class) = own + (1 - sum of own) * (shared + (1 - sum of shared) * P(next lower order))

``own`` and ``shared`` are the discounted per-class and pooled relative frequencies. Following Kneser and Ney (1995),
unigrams use continuation counts: the number of distinct tokens that they follow.

Abuse with few labelled examples, such as insults in a low-resource language, would not be significant across all toxic
documents. So the test is repeated on the toxic documents with no discriminative token yet, until it finds no new ones.
A token is also discriminative if it is *repeated* within significantly more of them, which incidental use in non-toxic
text seldom is.

Tokens are lower-cased runs of letters and digits. A long word is preceded by its stem, so that the models generalise
to unseen inflections. Tokens are identified by 64-bit hashes, and the models are tables of every token and bigram
that occurs in more than one document.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, log, when

from creditroll.llm.arrays import (
    count_pairs,
    hash_strings,
    factorize_lists,
    get_lengths,
    build_list_array,
    factorize,
    lengths_to_offsets,
    slices,
    tokenize_words,
)
from creditroll.llm.encoding import ENCODING_SLICE_SIZE, concat_lists
from creditroll.llm.gram_weights import MAX_BROADCAST_NGRAMS, NGrams, NGramWeights
from creditroll.llm.key_filter import BloomFilter
from creditroll.llm.labels import (
    get_binary_labels,
    build_score_histogram,
    add_score_and_prediction,
)
from creditroll.llm.originals import assign_node_ids, deduplicate_texts
from creditroll.llm.tables import sanitize_text
from creditroll.plans.scratch import (
    materialize,
    materialize_with_count,
    scratch_folder,
    short_lived_shuffles,
)
from creditroll.plans.sizing import will_be_broadcast
from creditroll.plans.skew import hybrid_broadcast_join

THRESHOLD = 0.3

_DISCOUNT = 0.75
_STEM_LENGTH = 5
# Minimum ratio of toxic to non-toxic relative document frequency for an n-gram to be discriminative.
_MIN_LIFT = 4
# Sentinel hashes: the start-of-text context, and the unused side of a single-token key.
_START, _ANY = 1, 0
# The increase in margin that raises the log-odds of the score by 1.
_MARGIN_PER_LOGIT = 0.01
_COUNT_COLUMNS = ("n_0", "n_1", "docs_0", "docs_1", "recurs_0", "recurs_1")
# Single-document n-grams are pruned. They would inflate training margins, and the cutoff, beyond what new texts reach.
_IN_MULTIPLE_DOCS = "docs_0 + docs_1 > 1"
# Shuffling all bigrams takes several times the disk space of the texts, so they are counted in multiple passes: one
# per this many tokens. The number of passes is capped because each one scans all texts.
_TOKENS_PER_PASS = 2**21
_MAX_PASSES = 3


def _encode_tokens(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return the token codes of each text and the vocabulary. Each distinct word is tokenized only once."""
    words = tokenize_words(texts)
    runs = factorize_lists(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    )
    stems = pc.utf8_replace_slice(
        runs.distinct, _STEM_LENGTH, 2**31, "-"
    ).dictionary_encode()
    is_long = pc.utf8_length(runs.distinct).to_numpy() > _STEM_LENGTH
    code_pairs = np.column_stack(
        [
            stems.indices.to_numpy() + len(is_long),
            np.arange(len(is_long), dtype=np.int32),
        ]
    )
    run_tokens = build_list_array(
        code_pairs[np.column_stack([is_long, np.ones_like(is_long)])], is_long + 1
    )
    word_tokens = concat_lists(run_tokens.take(runs.code), runs.per_row)
    return concat_lists(word_tokens.take(words.code), words.per_row), pa.concat_arrays(
        [runs.distinct, stems.dictionary]
    )


def _key(context: np.ndarray | int, token: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-sensitive key."""
    return (context << 1 | context >> 63 & 1) ^ token


def _ngram_key_sql(context: str | int, token: str | int) -> str:
    """Return the SQL equivalent of :func:`_key`."""
    return f"(shiftleft(bigint({context}), 1) | shiftrightunsigned(bigint({context}), 63)) ^ {token} AS key"


def _extract_unigrams(texts: pa.Array) -> NGrams:
    tokens, vocabulary = _encode_tokens(texts)
    return NGrams(
        get_lengths(tokens),
        [tokens.flatten().to_numpy()],
        hash_strings(vocabulary).view(np.int64),
    )


def _encode_bigrams(tokens: NGrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code of the bigram ending at each token, and the context and token codes of each distinct bigram.

    The start-of-text context is encoded as the vocabulary size.
    """
    lengths, (token_codes,), hashes = tokens
    context = np.roll(token_codes, 1)
    context[lengths_to_offsets(lengths[lengths > 0])[:-1]] = len(hashes)
    codes, distinct_bigrams = factorize(context.astype(np.int64) << 32 | token_codes)
    return codes, *np.divmod(distinct_bigrams.to_numpy(), 2**32)


def _extract_llr_terms(texts: pa.Array) -> NGrams:
    """Extract the token, context and bigram terms that sum to the log-likelihood ratio at each position."""
    tokens = _extract_unigrams(texts)
    (codes, context, token), hashes = _encode_bigrams(tokens), np.append(
        tokens.keys, _START
    )
    keys = np.concatenate(
        [_key(_ANY, hashes), _key(hashes, _ANY), _key(hashes[context], hashes[token])]
    )
    return NGrams(
        tokens.lengths,
        [*tokens.codes, (context + len(hashes))[codes], codes + 2 * len(hashes)],
        keys,
    )


def _count_by_class(
    rows: np.ndarray, codes: np.ndarray, key_columns: dict, labels: np.ndarray
) -> pa.RecordBatch:
    """Count occurrences (``n_``), documents (``docs_``) and documents with repeats (``recurs_``) by n-gram and label."""
    rows, codes, counts = count_pairs(rows, codes)
    bins = 2 * codes + labels[rows]
    n_bins = 2 * len(key_columns["token"])
    totals, doc_counts, repeat_counts = (
        np.bincount(bins, weights, n_bins).astype(np.int32).reshape(-1, 2)
        for weights in (counts, None, counts > 1)
    )
    batch = pa.record_batch(
        [*key_columns.values(), *totals.T, *doc_counts.T, *repeat_counts.T],
        [*key_columns, *_COUNT_COLUMNS],
    )
    return batch.filter(doc_counts.any(axis=1))


def _count_ngrams(
    examples: DataFrame, of_bigrams: bool = False, part: int = 0, n_parts: int = 1
) -> DataFrame:
    """Count every unigram (``token``) or bigram (``context, token``) in hash partition ``part``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices(batch["text"], ENCODING_SLICE_SIZE)
        ):
            tokens = _extract_unigrams(chunk["text"])
            codes = tokens.codes[0]
            key_columns = {"token": tokens.keys}
            if of_bigrams:
                codes, context, token = _encode_bigrams(tokens)
                key_columns = {
                    "context": np.append(tokens.keys, _START)[context],
                    "token": tokens.keys[token],
                }
            in_partition = (
                _key(key_columns.get("context", _ANY), key_columns["token"]) % n_parts
                == part
            )[codes]
            yield _count_by_class(
                tokens.rows()[in_partition],
                codes[in_partition],
                key_columns,
                chunk["label"].to_numpy(),
            )

    keys = ["context", "token"] if of_bigrams else ["token"]
    fields = [
        *(f"{key} bigint" for key in keys),
        *(f"{name} int" for name in _COUNT_COLUMNS),
    ]
    partial_counts = examples.mapInArrow(count_batches, ", ".join(fields))
    return partial_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _is_discriminative(n_docs: tuple[int, int], count_prefix: str = "docs") -> Column:
    """Apply a likelihood-ratio test to the document counts. It is stricter for larger corpora, which have more n-grams."""
    if not all(n_docs):
        return lit(False)
    non_toxic = col(f"{count_prefix}_0")
    toxic = col(f"{count_prefix}_1")
    pooled_rate = (non_toxic + toxic) / sum(n_docs)
    llr = lit(0.0)
    for doc_freq, class_size in zip((non_toxic, toxic), n_docs, strict=True):
        for observed, expected in (
            (doc_freq, class_size * pooled_rate),
            (class_size - doc_freq, class_size * (1 - pooled_rate)),
        ):
            llr += when(observed > 0, observed * log(observed / expected)).otherwise(
                0.0
            )
    has_min_lift = toxic / n_docs[1] >= _MIN_LIFT * non_toxic / n_docs[0]
    return has_min_lift & (llr > math.log(10 * sum(n_docs)))


def _expand_per_class(*templates: str) -> list[str]:
    """Format each SQL template for the non-toxic (0) and toxic (1) labels."""
    return [template.format(label) for template in templates for label in (0, 1)]


def _interpolate(ngrams: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate one order of both models: n-grams with probabilities ``p_``, and contexts with ``backoff_`` weights.

    ``ngrams`` has ``context, token, telling``, counts ``n_`` and probabilities ``lower_`` of the next lower order.
    Any part of a context's ``total_`` that these n-grams do not account for goes to the lower order.
    """
    pooled_count = f"if(telling, 0, greatest(n_0 + n_1 - {_DISCOUNT}D, 0))"
    class_count = f"if(telling, greatest(n_{{0}} - {_DISCOUNT}D, 0), 0)"
    sums = [
        *_expand_per_class(f"sum({class_count}) AS own_{{0}}"),
        f"sum({pooled_count}) AS pooled",
        "sum(if(telling, n_0 + n_1, 0)) AS told",
    ]
    contexts = (
        ngrams.groupBy("context")
        .agg(count("*").alias("count"), *map(expr, sums))
        .join(totals.hint("merge"), "context")
        .selectExpr("*", "greatest(total_0 + total_1 - told, 1) AS pooled_total")
        .selectExpr("*", "1 - pooled / pooled_total AS after_shared")
        .selectExpr(
            "*",
            *_expand_per_class("1 - own_{0} / greatest(total_{0}, 1) AS after_own_{0}"),
        )
    )
    contexts = materialize(contexts, "contexts")
    backoff_term = f"after_own_{{0}} * ({pooled_count} / pooled_total + after_shared * lower_{{0}})"
    joined = hybrid_broadcast_join(ngrams, contexts, "context", salt_by="token")
    backoffs = _expand_per_class("after_own_{0} * after_shared AS backoff_{0}")
    probabilities = _expand_per_class(
        f"{class_count} / greatest(total_{{0}}, 1) + {backoff_term} AS p_{{0}}"
    )
    return joined.selectExpr(
        *ngrams.columns, *probabilities, *backoffs
    ), contexts.selectExpr(*totals.columns, *backoffs)


class KneserNeyPair(NamedTuple):
    """Both language models in backoff form. Columns end in ``_0`` for non-toxic and in ``_1`` for toxic text.

    ``unknown`` holds the probabilities of an out-of-vocabulary token. An unknown context has a backoff weight of 1.
    """

    tokens: DataFrame
    unknown: tuple[float, float]
    contexts: DataFrame
    bigrams: DataFrame

    @property
    def usual_ratio(self) -> float:
        """The baseline log-likelihood ratio of all non-discriminative unigrams, including out-of-vocabulary ones."""
        return math.log(self.unknown[1] / self.unknown[0])

    def weights(self) -> DataFrame:
        """Return ``key, weight, uses``: what each term from :func:`_extract_llr_terms` adds to the baseline ratio."""
        log_ratio = "ln(p_1 / p_0)"
        backoff_log_ratio = "ln(backoff_1 / backoff_0)"
        tokens = self.tokens.filter("telling").selectExpr(
            _ngram_key_sql(_ANY, "token"),
            f"{log_ratio} - double('{self.usual_ratio}') AS weight",
            "uses",
        )
        contexts = self.contexts.selectExpr(
            _ngram_key_sql("context", _ANY), backoff_log_ratio, "total_0 + total_1"
        )
        bigrams = self.bigrams.selectExpr(
            _ngram_key_sql("context", "token"),
            f"{log_ratio} - {backoff_log_ratio} - ln(lower_1 / lower_0)",
            "n_0 + n_1",
        )
        return tokens.union(contexts).union(bigrams).filter("weight != 0")


def _select_discriminative_tokens(
    toxic_docs: DataFrame,
    tokens: DataFrame,
    n_docs: tuple[int, int],
    broadcast_grams: int,
) -> DataFrame:
    """Return every discriminative ``token``. Each pass reads only the ``toxic_docs`` with no token selected so far."""
    selected = tokens.select("token").limit(0)
    counts = tokens
    while all(n_docs):
        significant = counts.filter(
            _is_discriminative(n_docs) | _is_discriminative(n_docs, "recurs")
        )
        new_tokens, n_new_tokens = materialize_with_count(
            significant.select("token", "docs_1"), "telling"
        )
        if not n_new_tokens:
            break
        selected = selected.union(new_tokens.select("token"))
        indicator_weights = new_tokens.selectExpr(
            "token AS key", "1D AS weight", "docs_1 AS uses"
        )
        match_rates = NGramWeights(
            indicator_weights, _extract_unigrams, broadcast_grams
        ).means(toxic_docs)
        toxic_docs, n_toxic = materialize_with_count(
            match_rates.filter("coalesce(mean, 0) = 0").select("row.*"), "unexplained"
        )
        n_docs = (n_docs[0], n_toxic)
        toxic_counts = _count_ngrams(toxic_docs).select("token", "docs_1", "recurs_1")
        counts = (
            tokens.filter("docs_1 > 1")
            .drop("docs_1", "recurs_1")
            .join(toxic_counts.hint("merge"), "token")
        )
    return selected


def _build_bigram_table(
    examples: DataFrame, total_tokens: int, n_docs: tuple[int, int], folder: str
) -> DataFrame:
    """Return ``context, token, telling, n_0, n_1`` for every bigram. ``total_tokens`` is the approximate corpus size."""
    n_parts = min(total_tokens // _TOKENS_PER_PASS + 1, _MAX_PASSES)
    parts = []
    for part in range(n_parts):
        # A single-document bigram only contributes to the continuation count of its token.
        counts = _count_ngrams(
            examples, of_bigrams=True, part=part, n_parts=n_parts
        ).withColumns(
            {
                "context": when(expr(_IN_MULTIPLE_DOCS), col("context")),
                "telling": expr(_IN_MULTIPLE_DOCS) & _is_discriminative(n_docs),
            }
        )
        parts.append(
            materialize(
                counts.select("context", "token", "telling", "n_0", "n_1"),
                f"bigrams-{part}",
                folder,
            )
        )
    return reduce(DataFrame.union, parts)


def _fit_kneser_ney_pair(
    examples: DataFrame, n_docs: tuple[int, int], broadcast_grams: int, folder: str
) -> KneserNeyPair:
    tokens = materialize(_count_ngrams(examples).filter(_IN_MULTIPLE_DOCS), "tokens")
    vocab_size, total_tokens = tokens.selectExpr(
        "count(*)", "coalesce(sum(n_0 + n_1), 0)"
    ).first()
    discriminative_tokens = _select_discriminative_tokens(
        examples.filter("label = 1"), tokens, n_docs, broadcast_grams
    )
    bigrams = _build_bigram_table(examples, total_tokens, n_docs, folder)

    continuation_counts = bigrams.groupBy("token").agg(
        *map(expr, _expand_per_class("count_if(n_{0} > 0) AS n_{0}"))
    )
    unigrams = (
        tokens.selectExpr(f"{_ANY} AS context", "token", "n_0 + n_1 AS uses")
        .selectExpr("*", *_expand_per_class(f"1 / {vocab_size + 1} AS lower_{{0}}"))
        .join(continuation_counts.hint("merge"), "token")
        .join(discriminative_tokens.withColumn("telling", lit(True)), "token", "left")
        .fillna(False, ["telling"])
    )
    continuation_totals = bigrams.selectExpr(
        f"{_ANY} AS context", *_expand_per_class("count_if(n_{0} > 0) AS total_{0}")
    )
    unigram_probs, unigram_backoff = _interpolate(
        materialize(unigrams, "followed"), continuation_totals
    )
    oov_probs = tuple(
        mass / (vocab_size + 1)
        for mass in unigram_backoff.select("backoff_0", "backoff_1").first() or (1, 1)
    )

    lower_order_columns = [
        "token",
        "telling AS ends_tellingly",
        *_expand_per_class("p_{0} AS lower_{0}"),
        "n_0 + n_1 AS count",
    ]
    lower_order = materialize(
        unigram_probs.selectExpr(*lower_order_columns), "token-probabilities"
    )
    multi_doc_bigrams = bigrams.filter("context IS NOT NULL")
    joined_bigrams = hybrid_broadcast_join(
        multi_doc_bigrams, lower_order, "token", salt_by="context"
    ).selectExpr(
        "context",
        "token",
        "telling OR ends_tellingly AS telling",
        *_expand_per_class("n_{0}", "lower_{0}"),
    )
    start_totals = examples.sparkSession.range(1).select(lit(_START), *map(lit, n_docs))
    totals = tokens.selectExpr(
        "token AS context", *_expand_per_class("n_{0} AS total_{0}")
    ).union(start_totals)
    bigram_probs, contexts = _interpolate(
        materialize(joined_bigrams, "shared-bigrams"), totals
    )
    return KneserNeyPair(unigram_probs, oov_probs, contexts, bigram_probs)


def _join_labels(
    docs: DataFrame, labels: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return the documents that have a row in ``labels``, with their ``label`` and ids from :func:`assign_node_ids`.

    If ``labels`` is too large to broadcast, it is first joined with the ids alone. That identifies the non-toxic
    majority, so only the remaining texts are shuffled to join their labels.
    """
    doc_id = col("doc_id").cast("bigint")
    label_filter = BloomFilter(labels, doc_id)
    texts = label_filter.possible(docs.select("doc_id", "text"), doc_id).withColumn(
        "text", sanitize_text()
    )
    if will_be_broadcast(labels):
        return assign_node_ids(texts.join(labels, "doc_id"), folder)
    unresolved_ids = label_filter.possible(docs.select("doc_id"), doc_id).join(
        labels.filter("label = 0"), "doc_id", "left_anti"
    )
    flagged = BloomFilter(unresolved_ids, doc_id).marked(texts, doc_id)
    texts = assign_node_ids(
        flagged.selectExpr("row.*", "NOT possible AS settled"), folder
    )
    joined = materialize(
        texts.filter("NOT settled").hint("merge").join(labels, "doc_id"),
        "joined-texts",
        folder,
    )
    return (
        texts.filter("settled")
        .withColumn("label", lit(0))
        .unionByName(joined)
        .drop("settled")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return ``label, text`` for the labelled documents, with exact and near duplicates removed.

    Without deduplication, every word of a heavily duplicated toxic text would appear discriminative.
    """
    return deduplicate_texts(_join_labels(docs, labels, folder), folder)


class ToxicityModel(NamedTuple):
    """The two language models, their scoring weights, and the margin cutoff at which a text is classified as toxic."""

    pair: KneserNeyPair
    weights: NGramWeights
    cut: float = math.inf

    def margin(self) -> Column:
        """Return the margin of a text, computed from the ``mean`` of its weights."""
        return (col("mean") + self.pair.usual_ratio).alias("margin")

    def margins(self, docs: DataFrame) -> DataFrame:
        """Return ``row, margin``: each input row and its mean log-likelihood ratio per token, null if it has no tokens."""
        return self.weights.means(docs).select("row", self.margin())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> ToxicityModel:
    """Fit the models on the deduplicated labelled documents and choose the cutoff that best separates the classes.

    The model keeps every n-gram that occurs in multiple documents. At most ``broadcast_grams`` of them are collected
    and broadcast; scoring joins the rest, with the same result. If no label is toxic, no text is classified as toxic.
    """
    with short_lived_shuffles(docs.sparkSession), scratch_folder(
        docs.sparkSession, "fitting"
    ) as folder:
        examples = _build_training_examples(
            docs, materialize(get_binary_labels(labels, column), "labels"), folder
        )
        n_docs = tuple(
            examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )
        with scratch_folder(docs.sparkSession, "counting") as counts_folder:
            pair = _fit_kneser_ney_pair(
                examples, n_docs, broadcast_grams, counts_folder
            )
        model = ToxicityModel(
            pair,
            NGramWeights(
                materialize(pair.weights(), "weights"),
                _extract_llr_terms,
                broadcast_grams,
            ),
        )
        means, (label, _) = model.weights.with_means(examples)
        margins = means.select(label, model.margin().alias("raw")).dropna()
        # Ignore toxic labels on texts that the non-toxic model fits better: they would pull the cutoff into the non-toxic range.
        cutoff = build_score_histogram(
            margins.selectExpr("if(raw > 0, label, 0) AS label", "raw")
        ).best_cut()
    return model if cutoff is None else model._replace(cut=cutoff)


def _add_predictions(
    means: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    logit_offset = coalesce(
        (model.margin() - model.cut) / _MARGIN_PER_LOGIT, lit(-math.inf)
    )
    return add_score_and_prediction(means, logit_offset, threshold)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 at or above ``threshold``, the score at the model's cutoff.

    Each row is scored independently on its full text, without a shuffle unless the model is too large to broadcast.
    A null text, or one without letters or digits, scores 0.
    """
    means, columns = model.weights.with_means(docs)
    input_columns = dict(zip(map(str.lower, docs.columns), columns, strict=True))
    scored = _add_predictions(means, model, threshold)
    return scored.select(
        *(input_columns | {"score": "score", "predicted": "predicted"}).values()
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_toxicity` predicts as non-toxic, unchanged."""
    return model.weights.drop_predicted(
        docs, lambda means: _add_predictions(means, model, THRESHOLD)
    )
