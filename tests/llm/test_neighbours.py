import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditroll.llm import queries
from creditroll.llm.curves import hilbert_keys
from creditroll.llm.neighbours import build_index, search
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_rows_equal, create_df, collect_rows, get_schema_ddl

SCHEMA = "vec_id bigint, embedding array<float>"


def true_neighbours(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[ids == query_id]) ** 2).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest_indices, 1)
        )


def recall(result_rows, vectors, query_ids):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in true_neighbours(vectors, query_ids)
    }
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in result_rows}
    ) / len(ground_truth)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("true_dimensions", "widest"), [(3, 60), (24, 1_500)])
def test_calibrated_window_recall_generalizes_to_unsampled_queries(
    cluster_like, true_dimensions, widest
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, true_dimensions)) @ rng.normal(
        size=(true_dimensions, 24)
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(cluster_like, SCHEMA, vectors.items())
    result = search(
        build_index(vectors_df, sample_size=500),
        vectors_df.filter("vec_id % 10 = 0"),
        sample_size=60,
    )
    assert result.window < widest
    assert result.recall >= 0.97
    assert recall(collect_rows(result.neighbours), vectors, range(0, 6_000, 10)) >= 0.93


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [1.0, 2.0, 3.0] if vec_id % 3 == 0 else rng.normal(size=3).tolist()
        for vec_id in range(3_000)
    }
    vectors_df = create_df(spark, SCHEMA, vectors.items())
    result = search(build_index(vectors_df), vectors_df.filter("vec_id % 3 = 0"))
    assert_rows_equal(result.neighbours, true_neighbours(vectors, range(0, 3_000, 3)))


def test_ignores_invalid_vectors(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1e30, 1e-30],
        4: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [0.0, 1.0]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = with_colliding_columns(create_df(spark, SCHEMA, rows))
    assert_rows_equal(
        search(build_index(vectors_df), vectors_df).neighbours,
        true_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, SCHEMA, rows)
    assert search(build_index(vectors_df), vectors_df).neighbours.count() == 0


def test_query_recall_is_at_least_90_percent(spark, tiny):
    embeddings = pq.read_table(f"{tiny.folder}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"], strict=True))
    result_df = queries.nearest_neighbours(spark, tiny.folder)
    assert (
        get_schema_ddl(result_df)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    assert (
        recall(
            collect_rows(result_df),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 100 == 0],
        )
        >= 0.9
    )
