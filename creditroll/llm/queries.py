"""Queries that run the corpus operators on a directory of tables with production settings. Each scans a full table."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from creditroll.llm import (
    bpe,
    exact_dedup,
    extraction,
    mixing,
    near_dedup,
    neighbours,
    quality,
    token_counts,
    token_store,
    toxicity,
)
from creditroll.llm.arrays import limit_arrow_batch_size
from creditroll.llm.encoding import make_library_encoder
from creditroll.llm.labels import held_out
from creditroll.llm.signatures import MinHash
from creditroll.llm.tables import read_table, get_tokenizer_path, sanitize_text
from creditroll.plans.scratch import materialize, scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIX_COLUMNS = ("source", "lang", "topic")
# Documents have no topic column, so each gets the first topic with a matching keyword, defaulting to "general".
TOPIC_KEYWORDS = {
    "technical": ("://", " = "),
    "legal": ("Licens", "licens", "Copyright"),
    "correspondence": ("@",),
}

logger = logging.getLogger(__name__)


def _read_text_table(
    spark: SparkSession, tables: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and limit the Arrow batch size, since its texts will be sent to Python workers."""
    limit_arrow_batch_size(spark)
    return read_table(spark, tables, table_name)


def load_byte_tokenizer() -> bpe.ByteBpe:
    """Load the byte-level BPE tokenizer used for encoding, token counting and data mixing."""
    return bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, tables, "labels").filter(~held_out())


def add_topic(docs: DataFrame) -> DataFrame:
    """Add a ``topic`` column by matching each text against :data:`TOPIC_KEYWORDS`."""
    matches = (
        when(reduce(or_, map(col("text").contains, keywords)), topic)
        for topic, keywords in TOPIC_KEYWORDS.items()
    )
    return docs.withColumn("topic", coalesce(*matches, lit("general")))


def token_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the mixing inputs ``doc_id, source, lang, topic, n_tokens`` in a single pass over the texts."""
    with_counts = bpe.count_tokens(add_topic(docs), load_byte_tokenizer())
    return materialize(
        with_counts.select("doc_id", *MIX_COLUMNS, "n_tokens"), "token-sizes"
    )


def fit_balanced_sampling_plan(sizes: DataFrame) -> mixing.SamplingPlan:
    """Fit a plan that samples half of the tokens in :func:`token_sizes`, rebalancing sources, languages and topics."""
    plan = mixing.fit_sampling_plan(
        sizes, mixing.compute_tempered_targets(sizes, MIX_COLUMNS)
    )
    if not plan.converged:
        logger.warning(
            "The corpus cannot meet all mixing targets together; expect %s",
            plan.expected_shares,
        )
    return plan


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find ten approximate nearest neighbours of each vector whose id is divisible by 100. ``score`` is the distance."""
    vectors = read_table(spark, tables, "embeddings")
    result = neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )
    logger.info(
        "A window of %d vectors gives a recall of %.3f on the sampled queries",
        result.window,
        result.recall,
    )
    return result.neighbours


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every web page, using weights fitted on the pages that have article markup."""
    pages = _read_text_table(spark, tables, "pages")
    weights = extraction.fit_weights(extraction.label_by_markup(pages))
    return extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", "n_chars"
    )


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's start offset, length and checksum."""
    path = scratch_path(spark, "token-store")
    encoder = make_library_encoder(get_tokenizer_path(WORD_TOKENIZER), by_words=True)
    token_store.write_tokens(
        _read_text_table(spark, tables), path, encoder, END_OF_DOCUMENT_ID
    )
    stored_docs = token_store.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the id of the retained copy, the duplicate group size and the normalised text hash."""
    docs = read_table(spark, tables, "documents").withColumn(
        "text_sha256", exact_dedup.text_sha256(sanitize_text())
    )
    return exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_text_table(spark, tables), load_byte_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the lowest id in its connected component, at 80% Jaccard similarity of 4-word shingles."""
    return near_dedup.find_near_duplicates(
        _read_text_table(spark, tables), MinHash(shingle_words=4)
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score document quality from 0 to 1, where 0.7 or higher is good. Labels of ``held_out`` rows are not used."""
    docs = _read_text_table(spark, tables)
    labels = read_training_labels(spark, tables)
    scored = quality.score_quality(
        docs, quality.fit_ranker(docs, quality.sample_preference_pairs(labels)), labels
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "strength"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score document toxicity from 0 to 1, where 0.3 or higher is toxic. Labels of ``held_out`` rows are not used."""
    docs = _read_text_table(spark, tables)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, tables))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the histogram of document lengths in tokens, with totals, quantiles and truncated totals."""
    return token_counts.compute_length_histogram(
        bpe.count_tokens(_read_text_table(spark, tables), load_byte_tokenizer())
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampling probability under :func:`fit_balanced_sampling_plan` and whether it is sampled."""
    sizes = token_sizes(_read_text_table(spark, tables))
    return mixing.flag_sampled_rows(sizes, fit_balanced_sampling_plan(sizes))
