import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditroll.llm import queries, sql
from creditroll.llm.linking import find_spanning_edges
from creditroll.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_by_hamming_distance,
)
from creditroll.llm.signatures import MinHash
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_words,
    generate_mixed_texts,
)
from tests.support import assert_rows_equal, create_df, collect_rows, get_schema_ddl

# Block size in bytes, small enough to force most buckets and clusters to be split.
SMALL_BLOCKS = 12_000


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def parts(nodes, edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
    return set(component_by_node.values())


def generate_near_duplicates():
    """Generate edited variants of one text, a long edit chain, exact duplicates, and texts that only share a passage."""
    rng = random.Random(3)

    def replace_random_words(words, n_edits):
        words = words.copy()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.randrange(10**6)}"
        return words

    variants = [generate_words(rng, 120)]
    chain = [generate_words(rng, 80)]
    shared_passage = generate_words(rng, 60)
    for _ in range(90):
        variants.append(
            replace_random_words(rng.choice(variants[:20]), rng.randint(1, 4))
        )
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 1))
    partial_overlaps = [shared_passage + generate_words(rng, 12) for _ in range(30)]
    distinct_words = [f"w{i}" for i in range(104)]
    at_threshold = [distinct_words, distinct_words[:84], distinct_words[21:]]
    texts = [
        " ".join(words) for words in variants + chain + partial_overlaps + at_threshold
    ]
    return [
        *texts,
        *[texts[5]] * 60,
        texts[7].upper(),
        "few words",
        "FEW\n words",
        "few words here",
    ]


@pytest.fixture(scope="module")
def corpus():
    texts = [
        *generate_near_duplicates(),
        *generate_mixed_texts(20),
        "",
        None,
        generate_mixed_texts(20)[-2] + " more",
    ]
    rows = list(
        zip(random.Random(0).sample(range(10_000), len(texts)), texts, strict=True)
    )
    rows += [
        (None, "few words"),
        (None, "without any id"),
        (-1, "a repeated row"),
        (-1, "a repeated row"),
    ]
    shingle_sets = [shingles(text) for _, text in rows]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    components = parts(range(len(rows)), edges)
    min_ids = {
        component: min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        for component in components
    }
    return rows, shingle_sets, min_ids


def test_components_match_brute_force(cluster_like, corpus):
    rows, shingle_sets, min_ids = corpus
    expected = (
        (rows[i][0], len(shingle_sets[i]), min_id)
        for component, min_id in min_ids.items()
        for i in component
    )
    result_df = find_near_duplicates(
        documents(cluster_like, rows), block_bytes=SMALL_BLOCKS
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, n_shingles, min_id, doc_id == min_id)
            for doc_id, n_shingles, min_id in expected
        ],
    )


def test_keeps_one_unmodified_row_per_component(spark, corpus):
    rows, _, min_ids = corpus
    docs_df = documents(spark, rows)
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    assert set(deduplicated_rows) <= set(collect_rows(docs_df))
    assert_rows_equal(
        [row[:1] for row in deduplicated_rows],
        [(min_id,) for min_id in min_ids.values()],
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(n_chunks=4, chunk_symbols=7, chunk_errors=2, bits=8)]
)
def test_hamming_join_finds_exactly_the_pairs_within_threshold(spark, minhash):
    rng = np.random.default_rng(0)
    rows = []
    expected_pairs = []
    shape = (minhash.n_chunks, minhash.chunk_symbols)
    for pair_id in range(200):
        symbols = rng.integers(2**minhash.bits, size=shape)
        # Worst case: every chunk exceeds the error limit by one, except for a single chunk in each matching pair.
        error_mask = (
            rng.permuted(np.tile(np.arange(shape[1]), (shape[0], 1)), axis=1)
            <= minhash.chunk_errors
        )
        if pair_id % 2:
            error_mask[tuple(rng.choice(np.argwhere(error_mask)))] = False
            expected_pairs.append(frozenset([2 * pair_id, 2 * pair_id + 1]))
        perturbed_symbols = symbols ^ error_mask * rng.integers(
            1, 2**minhash.bits, size=shape
        )
        for node, signature in enumerate([symbols, perturbed_symbols], 2 * pair_id):
            rows.append(
                (
                    node,
                    10,
                    (signature << minhash.bits * np.arange(shape[1]))
                    .sum(axis=1)
                    .tolist(),
                )
            )
    signatures_df = create_df(
        spark, "node bigint, n_shingles bigint, signature array<bigint>", rows
    )
    clusters = collect_rows(cluster_by_hamming_distance(signatures_df, minhash))
    assert parts(dict(clusters), clusters) == set(expected_pairs)


def test_skewed_group_yields_about_one_edge_per_member(spark):
    group_size = 3_000
    members_df = spark.range(group_size).selectExpr(
        "1 AS group",
        f"{group_size} AS n_members",
        f"{group_size} AS n_bytes",
        "xxhash64(id) AS node",
        "5L AS n_shingles",
    )
    members_df = members_df.selectExpr("*", "array_repeat(7L, 20) AS signature")
    edges = collect_rows(
        find_spanning_edges(members_df, MinHash().signature_test, block_bytes=100)
    )
    assert len(edges) < 1.2 * group_size
    assert list(map(len, parts({node for edge in edges for node in edge}, edges))) == [
        group_size
    ]


def test_signatures_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(904)]
    minhash = MinHash(n_chunks=200)
    signatures = minhash.sign(
        pa.array([" ".join(words[:604]), " ".join(words[300:]), ""])
    )
    first, second, empty = signatures.field("signature").to_pylist()
    n_matches = sum(
        (a ^ b) >> 12 * position & 4095 == 0
        for a, b in zip(first, second, strict=True)
        for position in range(5)
    )
    assert signatures.field("n_shingles").to_pylist() == [600, 600, 0]
    assert n_matches / 1_000 == pytest.approx(1 / 3, abs=0.05)
    assert empty == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)),
        [(doc_id, 0, doc_id, True) for doc_id, _ in rows],
    )


def test_query_matches_reference_sql(spark, tiny, run_sql):
    result_df = queries.near_duplicates(spark, tiny.folder)
    assert (
        get_schema_ddl(result_df)
        == "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    )
    assert_rows_equal(result_df, run_sql(sql.NEAR_DUPLICATES))
