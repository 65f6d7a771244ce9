"""Turn raw documents into training tokens: filter toxicity, deduplicate, rebalance the data mix and tokenize.

Each stage takes the session, the output of the previous stage and the table directory. Every stage except the last
returns rows of its input unchanged. Null text is treated as empty, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from creditroll.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from creditroll.llm.arrays import limit_arrow_batch_size
from creditroll.llm.tables import read_table, sanitize_text
from creditroll.plans.scratch import materialize
from creditroll.session import create_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop the documents predicted to be toxic."""
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case, and keep the document with the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the smallest id per connected component."""
    limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics."""
    limit_arrow_batch_size(spark)
    topic_df = queries.add_topic(
        docs.select(struct("*").alias("document"), "doc_id", "text", "source", "lang")
    )
    return mixing.sample(
        topic_df, queries.fit_balanced_sampling_plan(queries.token_sizes(docs))
    ).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into ``doc_id, lang, source, token_ids, n_tokens, round_trip``.

    ``round_trip`` is true if the token ids decode back to the text.
    """
    limit_arrow_batch_size(spark)
    return bpe.encode_and_decode(docs, queries.load_byte_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables).write.parquet(arguments.output)
