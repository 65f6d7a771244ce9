"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Exact duplicates are collapsed into one node with one signature.
2. Each signature gets a bucket key per chunk and per mask of allowed mismatches. Signatures within the distance
   threshold are guaranteed to share a key, and are connected within these buckets to form candidate clusters.
3. Texts are fetched only for clustered nodes, and each cluster is verified by recomputing its components with the
   exact similarity of the full shingle sets.

Buckets and clusters are never capped or expanded into pairs; see :mod:`creditroll.llm.linking`.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size forms
a single shingle. Null texts and texts without words never match anything, not even their exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from creditroll.llm.key_filter import BloomFilter
from creditroll.llm.linking import BLOCK_BYTES, find_spanning_edges
from creditroll.llm.signatures import MinHash
from creditroll.llm.tables import sanitize_text
from creditroll.plans.components import connected_components
from creditroll.plans.ordering import first_per_group
from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import shuffle_partitions
from creditroll.plans.skew import salted_join

DEFAULT_MINHASH = MinHash()

# Per-member overhead added to the text size. This bounds the members per pack, and therefore the comparisons.
_MEMBER_BYTES = 1024


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _get_distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one ``node`` per distinct text that has words, with its ``digest``, row ``count`` and ``first_id``."""
    signature_col = minhash.of_text(sanitize_text()).alias("signed")
    texts = (
        docs.select(
            "doc_id",
            _text_digest(),
            octet_length("text").alias("length"),
            signature_col,
        )
        .filter("signed.n_shingles > 0")
        .groupBy("digest", "length", "signed.n_shingles", "signed.signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("count"))
    )
    # Node ids are stable once materialized. They stay unique because this hash is a bijection on 64-bit integers.
    return materialize(
        texts.withColumn("node", xxhash64(monotonically_increasing_id())), "signatures"
    )


def cluster_by_hamming_distance(
    signatures: DataFrame, minhash: MinHash, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``node, component`` for the ``node, n_shingles, signature`` rows matched by :meth:`MinHash.signature_test`."""
    bucket_keys = (
        signatures.repartition(shuffle_partitions(signatures.sparkSession), "node")
        .select("node", posexplode("signature").alias("place", "chunk"))
        .select("*", explode(lit(minhash.masks())).alias("mask"))
        .selectExpr("xxhash64(place, mask, chunk & mask) AS group", "node")
    )
    # Near duplicates share most of their keys, so deduplicate buckets that have the same members.
    buckets = materialize(
        bucket_keys.groupBy("group")
        .agg(
            count("*").alias("count"),
            F.min("node").alias("first"),
            bit_xor(xxhash64("node")).alias("checksum"),
        )
        .filter("count > 1")
        .groupBy("count", "first", "checksum")
        .agg(F.min("group").alias("group"))
        .select("group", "count"),
        "buckets",
    )
    bucket_sizes = buckets.selectExpr(
        "group", "count AS n_members", f"count * {_MEMBER_BYTES} AS n_bytes"
    )
    shared_keys = BloomFilter(buckets, "group").possible(bucket_keys, "group")
    members = salted_join(
        shared_keys, bucket_sizes, ["group"], salt_by="node", key_counts=buckets
    )
    members = members.join(signatures.select("node", "n_shingles", "signature"), "node")
    return connected_components(
        find_spanning_edges(members, minhash.signature_test, block_bytes)
    )


def _find_verified_clusters(
    docs: DataFrame, texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return ``node, component`` for the texts that have a verified near duplicate."""
    clusters = cluster_by_hamming_distance(
        texts, minhash, block_bytes
    ).withColumnRenamed("component", "group")
    candidates = materialize(texts.drop("count").join(clusters, "node"), "candidates")
    n_bytes = F.sum(col("length") + _MEMBER_BYTES).alias("n_bytes")
    cluster_sizes = materialize(
        candidates.groupBy("group").agg(count("*").alias("count"), n_bytes),
        "cluster-sizes",
    )
    sized_candidates = salted_join(
        candidates, cluster_sizes, ["group"], salt_by="node", key_counts=cluster_sizes
    )

    candidate_docs = BloomFilter(candidates, "first_id").possible(
        docs.select("doc_id", "text"), "doc_id"
    )
    candidate_texts = candidate_docs.select(
        "doc_id", _text_digest(), sanitize_text().alias("text")
    )
    members = sized_candidates.join(
        first_per_group(candidate_texts, ["digest"], ["doc_id"]), "digest"
    ).selectExpr(
        "group",
        "count AS n_members",
        "n_bytes",
        "node",
        "n_shingles",
        "signature",
        "text",
    )
    return connected_components(
        find_spanning_edges(members, minhash.text_test, block_bytes)
    )


def _assign_clusters(docs: DataFrame, minhash: MinHash, block_bytes: int) -> DataFrame:
    """Return ``digest, count, n_shingles, component, component_id`` per text; singletons have a null ``component``."""
    texts = _get_distinct_texts(docs, minhash)
    components = _find_verified_clusters(docs, texts, minhash, block_bytes)
    members = materialize(
        components.join(texts.select("node", "first_id"), "node"), "linked-texts"
    )
    min_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("count")
    )
    min_ids = materialize(min_ids, "first-documents")
    cluster_ids = salted_join(
        members.drop("first_id"),
        min_ids.drop("count"),
        ["component"],
        salt_by="node",
        key_counts=min_ids,
    )
    assignments = texts.join(cluster_ids, "node", "left").selectExpr(
        "digest",
        "count",
        "n_shingles",
        "component",
        "coalesce(component_id, first_id) AS component_id",
    )
    return materialize(assignments, "text-classes")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Null ids
    sort last. Duplicate rows all get the same result, and empty input returns no rows.
    """
    assignments = _assign_clusters(docs, minhash, block_bytes)
    digests = materialize(docs.select("doc_id", _text_digest()), "digests")
    joined = salted_join(digests, assignments, ["digest"], salt_by="doc_id", how="left")
    return joined.selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    ).selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, one per cluster even if rows are repeated.

    Only rows that may have an exact or near duplicate are shuffled.
    """
    duplicates = _assign_clusters(docs, minhash, block_bytes).filter(
        "count > 1 OR component IS NOT NULL"
    )
    digest_filter = BloomFilter(duplicates, "digest")
    candidates = digest_filter.possible(docs, _text_digest()).select(
        struct("*").alias("row"), "doc_id", _text_digest()
    )
    joined = salted_join(
        candidates,
        duplicates,
        ["digest"],
        salt_by="doc_id",
        how="left",
        key_counts=duplicates,
    )
    # Bloom filter false positives have a null count and are only deduplicated against their own repeats.
    retained = joined.filter("count IS NULL OR doc_id <=> component_id").selectExpr(
        "*", "if(component IS NULL, digest, NULL) AS own_text"
    )
    deduplicated = first_per_group(
        retained, ["doc_id", "component", "own_text"], ["digest"]
    ).select("row.*")
    return digest_filter.impossible(docs, _text_digest()).union(deduplicated)
