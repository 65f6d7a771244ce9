"""Approximate nearest neighbour search using shifted space-filling curves.

Vectors are sorted along several Hilbert curves by range partitioning their keys. Each query is compared with the
vectors in a window around its position on each curve, and the candidates from all curves are merged and ranked by
exact distance.

The required window size depends on the data: a few dozen positions for vectors near a low-dimensional manifold,
but a sizeable fraction of the table for near-random vectors. The search therefore calibrates it: it computes the
exact neighbours of a sample of queries by brute force and picks the smallest window that reaches the target recall.

Vectors and queries have the columns ``vec_id, embedding``. A row is ignored if its id is null or its embedding is
null, is all zeros, contains a null or non-finite value, or differs from the most common length. Rows with the same
id are deduplicated by keeping the embedding that sorts first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, desc, expr, size

from creditroll.llm.arrays import make_arrow_udf, slices
from creditroll.llm.curves import HilbertCurves, fit_curves, vectors_to_matrix
from creditroll.llm.tables import bounded_sample
from creditroll.plans.ordering import (
    SUM,
    first_per_group,
    top_per_group,
    with_sliced_running_aggregates,
)
from creditroll.plans.scratch import materialize

_VECTORS_PER_BLOCK = 2_048
_QUERIES_PER_BLOCK = 256
_CURVE_KEY_SLICE_SIZE = 2**17
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


class CurveIndex(NamedTuple):
    """The fitted curves and all valid vectors with their curve ``keys``."""

    curves: HilbertCurves
    vectors: DataFrame


class SearchResult(NamedTuple):
    """Neighbours as ``query_id, rank, vec_id, score``, the window size used, and the recall on the sampled queries."""

    neighbours: DataFrame
    window: int
    recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_VECTOR
    )


def _add_curve_keys(df: DataFrame, curves: HilbertCurves) -> DataFrame:
    valid_df = _filter_valid_vectors(df).filter(size("embedding") == len(curves.centre))
    keys = make_arrow_udf(lambda: curves.keys, "array<binary>", _CURVE_KEY_SLICE_SIZE)(
        "embedding"
    )
    return materialize(
        first_per_group(valid_df, ["vec_id"], ["embedding"]).withColumn("keys", keys),
        "curve-keys",
    )


def build_index(
    vectors: DataFrame, n_curves: int = 8, n_axes: int = 12, sample_size: int = 5_000
) -> CurveIndex:
    """Index all valid vectors on ``n_axes``-dimensional curves fitted to a sample of at most ``sample_size`` vectors."""
    valid_df = _filter_valid_vectors(vectors)
    most_common = (
        valid_df.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    sample = np.zeros((1, most_common.size if most_common else 1))
    sample_table = bounded_sample(
        valid_df.filter(size("embedding") == sample.shape[1]), ["vec_id"], sample_size
    ).toArrow()
    if len(sample_table):
        sample = vectors_to_matrix(sample_table["embedding"].combine_chunks())
    curves = fit_curves(sample, n_curves, n_axes)
    return CurveIndex(curves, _add_curve_keys(vectors, curves))


def _find_k_nearest(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int, mask: np.ndarray | bool
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest vectors among those allowed by ``mask``, excluding self-matches.

    One matrix product shortlists candidates, allowing for rounding error. Their distances are then computed exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = vectors_to_matrix(queries["embedding"])
    vector_matrix = vectors_to_matrix(vectors["embedding"])
    mask = mask & (query_ids[:, None] != vec_ids)
    sq_norms = (query_matrix**2).sum(axis=1)[:, None] + (vector_matrix**2).sum(axis=1)
    sq_distances = np.where(mask, sq_norms - 2 * query_matrix @ vector_matrix.T, np.inf)
    tolerance = 1e-10 * sq_norms
    kth = min(k, len(vector_matrix)) - 1
    candidate_mask = mask & ~(
        sq_distances - tolerance
        > np.partition(sq_distances + tolerance, kth, axis=1)[:, kth, None]
    )
    matches = []
    for query_id, query, is_candidate in zip(
        query_ids, query_matrix, candidate_mask, strict=True
    ):
        ids = vec_ids[is_candidate]
        scores = np.sqrt(
            ((vector_matrix[is_candidate] - query) ** 2).cumsum(axis=1)[:, -1]
        )
        top_k = np.lexsort((ids, scores))[:k]
        matches.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.record_batch(
        list(map(np.concatenate, zip(*matches, strict=True))),
        ["query_id", "vec_id", "score"],
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded sample of queries by blockwise brute force."""
    query_blocks = (
        queries.select("vec_id", "embedding")
        .toArrow()
        .combine_chunks()
        .to_batches(_QUERIES_PER_BLOCK)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vector_slice in (
            batch[rows]
            for batch in batches
            for rows in slices(batch["embedding"], _CURVE_KEY_SLICE_SIZE)
        ):
            yield from (
                _find_k_nearest(block, vector_slice, k, True)
                for block in query_blocks
                if len(block)
            )

    return _rank_matches(
        vectors.select("vec_id", "embedding").mapInArrow(scan, _MATCH_SCHEMA), k
    )


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``vec_id, curve, place`` for vectors and for queries, where ``place`` counts the preceding vectors.

    A query sorts before vectors with the same key. Queries also get a ``batch``, which splits hot positions into blocks.
    """
    key_exprs = ("vec_id", "posexplode(keys) AS (curve, key)")
    entries = vectors.selectExpr("1 AS is_vector", *key_exprs).union(
        queries.selectExpr("0", *key_exprs)
    )
    positions = with_sliced_running_aggregates(
        entries,
        ["curve"],
        ["key", "is_vector", "vec_id"],
        place=(SUM, "is_vector"),
        number=(SUM, "1 - is_vector"),
    )
    positions = materialize(
        positions.selectExpr(
            "* EXCEPT (key, number)", f"number div {_QUERIES_PER_BLOCK} AS batch"
        ),
        "places",
    )
    return positions.filter("is_vector = 1").drop(
        "is_vector", "batch"
    ), positions.filter("is_vector = 0").drop("is_vector")


def _compute_required_windows(
    ground_truth: DataFrame, vector_positions: DataFrame, query_positions: DataFrame
) -> np.ndarray:
    """For each true neighbour of the sampled queries, return the smallest window that contains it on any curve."""
    sampled = query_positions.selectExpr(
        "vec_id AS query_id", "curve", "place AS own"
    ).join(broadcast(ground_truth), "query_id")
    pairs = vector_positions.join(broadcast(sampled), ["vec_id", "curve"]).groupBy(
        "query_id", "vec_id"
    )
    required_windows = pairs.agg(
        expr("min(greatest(place - own + 1, own - place)) AS window")
    )
    return required_windows.toArrow()["window"].to_numpy()


def _scan_windows(
    vectors: DataFrame,
    vector_positions: DataFrame,
    queries: DataFrame,
    query_positions: DataFrame,
    window: int,
    k: int,
) -> DataFrame:
    """Cogroup each block of consecutive vectors with the queries whose windows overlap it, and find their matches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cogroup in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            query_rows, vector_rows = (
                pa.RecordBatch.from_struct_array(rows.values) for rows in cogroup
            )
            offsets = (
                vector_rows["place"].to_numpy()
                - query_rows["place"].to_numpy()[:, None]
            )
            yield _find_k_nearest(
                query_rows, vector_rows, k, (-window <= offsets) & (offsets < window)
            )

    first = f"greatest(place - {window}, 0) div {_VECTORS_PER_BLOCK}"
    last = f"(place + {window} - 1) div {_VECTORS_PER_BLOCK}"
    query_blocks = query_positions.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS block"
    )
    # Replicate each vector block per query batch, so the queries for a hot block do not all land in one task.
    group_keys = ["curve", "block", "batch"]
    vector_blocks = vector_positions.selectExpr(
        "*", f"place div {_VECTORS_PER_BLOCK} AS block"
    )
    replicated_blocks = vector_blocks.join(
        query_blocks.select(group_keys).distinct(), ["curve", "block"]
    )
    query_side, vector_side = (
        positions.join(df, "vec_id").selectExpr(
            *group_keys, f"struct(vec_id, place, embedding) AS {side}"
        )
        for side, positions, df in (
            ("asked", query_blocks, queries),
            ("held", replicated_blocks, vectors),
        )
    )
    grouped = (
        query_side.unionByName(vector_side, allowMissingColumns=True)
        .repartition(*group_keys)
        .groupBy(group_keys)
    )
    cogrouped = grouped.agg(
        *(collect_list(side).alias(side) for side in ("asked", "held"))
    )
    return (
        cogrouped.filter("size(held) > 0")
        .select("asked", "held")
        .mapInArrow(scan, _MATCH_SCHEMA)
    )


def search(
    index: CurveIndex,
    queries: DataFrame,
    k: int = 10,
    window: int | None = None,
    target_recall: float = 0.97,
    sample_size: int = 200,
) -> SearchResult:
    """Find each query's ``k`` approximate nearest neighbours, by double-precision Euclidean distance, then ``vec_id``.

    A query never matches the vector with its own id. It is compared with ``window`` vectors on either side on each
    curve; by default the window is calibrated to reach ``target_recall`` on at most ``sample_size`` queries. If there
    are at most ``k`` vectors, all of them are found. Empty input returns no rows.
    """
    queries = _add_curve_keys(queries, index.curves)
    vector_positions, query_positions = _compute_curve_positions(index.vectors, queries)
    ground_truth = _find_exact_neighbours(
        index.vectors, bounded_sample(queries, ["vec_id"], sample_size), k
    )
    required_windows = _compute_required_windows(
        materialize(ground_truth, "true-neighbours"), vector_positions, query_positions
    )
    required_windows = required_windows if len(required_windows) else np.zeros(1)
    window = window or max(
        k + 1, int(np.quantile(required_windows, target_recall, method="higher"))
    )
    matches = _scan_windows(
        index.vectors, vector_positions, queries, query_positions, window, k
    )
    return SearchResult(
        _rank_matches(matches.distinct(), k),
        window,
        float((required_windows <= window).mean()),
    )
