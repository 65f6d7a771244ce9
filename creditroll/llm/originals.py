"""Deduplicate labelled texts.

A text is dropped only if it is a verified exact or near duplicate of an earlier retained text with the same label.
Clusters are the connected components of near duplicates, split by label. Most members are resolved by comparison
with the first text of their cluster, which can run in any task. The rest are compared in order with the cluster's
retained texts, in a single task per cluster.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from creditroll.llm.key_filter import BloomFilter
from creditroll.llm.near_dedup import DEFAULT_MINHASH, find_near_duplicates
from creditroll.plans.scratch import materialize
from creditroll.plans.skew import salted_join


def _get_shingles(text: str) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(DEFAULT_MINHASH.shingle_words)),
            strict=False
        )
    ) or {tuple(words)}


def _is_near_duplicate(left: set, right: set) -> bool:
    n_shared = len(left & right)
    return 100 * n_shared >= DEFAULT_MINHASH.min_percent * (
        len(left) + len(right) - n_shared
    )


def _blank_duplicates_of_first(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``text`` to null where it is an exact or near duplicate of the cluster's ``first_text``."""
    for batch in batches:
        pairs = zip(
            batch["text"].to_pylist(), batch["first_text"].to_pylist(), strict=True
        )
        texts = [
            (
                None
                if a == b or _is_near_duplicate(_get_shingles(a), _get_shingles(b))
                else a
            )
            for a, b in pairs
        ]
        yield batch.select(["first", "turn", "node"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _find_duplicate_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` whose text is null or matches an earlier retained text. Rows must be sorted by cluster."""
    current_cluster, retained_shingles = None, []
    for batch in batches:
        duplicate_nodes = []
        for cluster, node, text in zip(
            *(batch[name].to_pylist() for name in ("first", "node", "text")),
            strict=True
        ):
            if cluster != current_cluster:
                current_cluster, retained_shingles = cluster, []
            shingles = None if text is None else _get_shingles(text)
            if shingles is None or any(
                _is_near_duplicate(shingles, other) for other in retained_shingles
            ):
                duplicate_nodes.append(node)
            else:
                retained_shingles.append(shingles)
        yield pa.record_batch({"node": pa.array(duplicate_nodes, pa.int64())})


def assign_node_ids(
    labelled_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return the rows with non-blank ``text``, adding a ``node`` id and a ``turn`` sort key (lowest ``doc_id`` first).

    The texts are materialized once, in ``scratch_dir`` if given.
    """
    # The ids are arbitrary, but unique and stable once materialized.
    with_ids = labelled_df.filter(col("text").rlike(r"\S")).withColumn(
        "node", monotonically_increasing_id()
    )
    return materialize(
        with_ids.selectExpr("*", "struct(doc_id, xxhash64(text)) AS turn"),
        "labelled-texts",
        scratch_dir,
    )


def deduplicate_texts(texts: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Return the deduplicated ``label, text`` rows. Expects the output of :func:`assign_node_ids` with a ``label``."""
    components = find_near_duplicates(
        texts.selectExpr("node AS doc_id", "text")
    ).selectExpr("doc_id AS node", "component_id")
    members = materialize(
        texts.select("node", "label", "turn").join(components, "node"), "family-members"
    )
    keys = ["component_id", "label"]
    first_node = expr("min_by(node, struct(turn, node)) AS first")
    count = expr("count(*) AS count")
    clusters = materialize(
        members.groupBy(*keys).agg(first_node, count).filter("count > 1"), "families"
    )
    clustered = materialize(
        salted_join(members, clusters, keys, salt_by="node", key_counts=clusters),
        "related",
    )

    cluster_texts = (
        BloomFilter(clustered, "node")
        .possible(texts.select("node", "text"), "node")
        .hint("merge")
    )
    candidates = (
        clustered.filter("node != first")
        .select("first", "turn", "node")
        .join(cluster_texts, "node")
    )
    pairs = salted_join(
        candidates,
        cluster_texts.toDF("first", "first_text"),
        ["first"],
        salt_by="node",
        key_counts=clusters,
    )
    marked = pairs.mapInArrow(
        _blank_duplicates_of_first,
        candidates.select("first", "turn", "node", "text").schema,
    )
    duplicates = marked.repartition(
        "first", expr("if(text IS NULL, node, NULL)")
    ).sortWithinPartitions("first", "turn")
    duplicates = materialize(
        duplicates.mapInArrow(_find_duplicate_nodes, "node bigint"), "copies"
    )

    node_filter = BloomFilter(duplicates, "node")
    df = texts.select("node", "label", "text")
    false_positives = materialize(
        node_filter.possible(df, "node").join(duplicates, "node", "left_anti"),
        "cleared",
        scratch_dir,
    )
    return (
        node_filter.impossible(df, "node")
        .union(false_positives)
        .select("label", "text")
    )
