"""Find connected members within each group, without enumerating its pairs or loading it into a single task.

A graph traversal of a block compares each member with the unvisited ones and emits one edge per member.
A large group is hash-partitioned into blocks, and its few lowest nodes, the anchors, are replicated to every block.
In a group of near duplicates almost every member connects to the same anchor and needs no further comparison. The
remaining unmatched members are then compared with all members in size-bounded packs, so no connection is missed.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from creditroll.functions.sqltext import unpivot
from creditroll.llm.arrays import get_lengths, build_list_array, lengths_to_offsets
from creditroll.llm.signatures import Test
from creditroll.plans.scratch import materialize

# Maximum size of a block or pack. Packs are compared pairwise, so they are filled up to this limit.
BLOCK_BYTES = 2**21

_MEMBERS_PER_BLOCK = 80
_ANCHOR_SHARE = 0.08
_GROUP_COLUMNS = ("group", "n_members", "n_blocks", "n_packs")


def _find_component_roots(is_match: Test, size: int, n_unmatched: int) -> np.ndarray:
    """Return each member's component root. The first ``n_unmatched`` members are only compared with the rest."""
    roots = np.full(size, -1, np.int32)
    indices = np.arange(size)
    unvisited = [indices[:n_unmatched], indices[n_unmatched:]]
    for root in range(n_unmatched or size):
        if roots[root] >= 0:
            continue
        roots[root], stack = root, [root]
        while stack:
            current = stack.pop()
            side = int(current < n_unmatched or not n_unmatched)
            candidates = unvisited[side] = unvisited[side][roots[unvisited[side]] < 0]
            if len(candidates):
                matches = candidates[is_match(current, candidates)]
                roots[matches] = root
                stack += matches.tolist()
    return np.where(roots < 0, indices, roots)


def _find_block_edges(
    make_matcher: Callable[[pa.StructArray], Test], members: Column, n_unmatched: Column
) -> Column:
    """Return an edge ``a, b`` for each member ``b`` of a block, where ``a`` is the first member of its component."""

    @arrow_udf("array<struct<a: bigint, b: bigint>>")
    def search_blocks(blocks: pa.Array, unmatched_counts: pa.Array) -> pa.Array:
        flattened = blocks.flatten()
        sizes = get_lengths(blocks)
        nodes = flattened.field("node").to_numpy()
        roots = np.empty(len(flattened), np.int64)
        for (start, stop), count in zip(
            pairwise(lengths_to_offsets(sizes).tolist()),
            unmatched_counts.to_pylist(),
            strict=True,
        ):
            roots[start:stop] = start + _find_component_roots(
                make_matcher(flattened[start:stop]), stop - start, count
            )
        return build_list_array(
            pa.StructArray.from_arrays([nodes[roots], nodes], ["a", "b"]), sizes
        )

    return search_blocks.asNondeterministic()(members, n_unmatched)


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    payload_cols = [
        name
        for name in members.columns
        if name not in ("group", "n_members", "n_bytes", "node")
    ]
    hash_block_expr = "array(pmod(xxhash64(node), n_blocks))"
    return (
        members.selectExpr("*", f"n_bytes / {block_bytes} AS n_packs")
        .selectExpr(
            "*",
            f"least(ceil(greatest(n_packs, n_members / {_MEMBERS_PER_BLOCK})), n_members) AS n_blocks",
        )
        .selectExpr(
            "*",
            f"n_blocks = 1 OR (node / pow(2, 64) + 0.5D) * n_blocks >= {_ANCHOR_SHARE}D AS is_local",
        )
        .selectExpr(
            "*",
            f"explode(if(is_local, {hash_block_expr}, sequence(0L, n_blocks - 1))) AS block",
        )
        .repartition("group", "block")
        .groupBy(*_GROUP_COLUMNS, "block")
        .agg(
            sort_array(collect_list(struct("is_local", "node", *payload_cols))).alias(
                "members"
            )
        )
    )


def _build_unmatched_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each pack of unmatched members (``strays``) with itself and every later pack of its group (``others``)."""
    anchor_roots_expr = "array_distinct(filter(links, (link, place) -> place = 0 OR NOT members[place].is_local).a)"
    n_connected_expr = "size(filter(links, (link, place) -> link.a = root AND (members[place].is_local OR block = 0)))"
    pack_plans = (
        blocks.selectExpr("*", f"explode({anchor_roots_expr}) AS root")
        .groupBy(*_GROUP_COLUMNS, "root")
        .agg(expr(f"sum({n_connected_expr}) / n_members AS share"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(expr("max(struct(share, root)) AS main"))
        .filter("main.share < 1")
        .selectExpr(
            "group",
            "main.root AS main_root",
            "ceil(n_packs * (1 - main.share)) AS n_stray",
            "greatest(ceil(n_packs * main.share), 1) AS n_settled",
            "explode(sequence(0L, n_blocks - 1)) AS block",
        )
    )
    # Anchors are replicated to every block, so keep only the copy in block 0.
    filter_template = "filter(members, (member, place) -> (member.is_local OR block = 0) AND links[place].a {} main_root)"
    pack_exprs = [
        ("block % n_stray", filter_template.format("!=")),
        ("n_stray + block % n_settled", filter_template.format("=")),
    ]
    packs = (
        blocks.join(materialize(pack_plans, "stray-plans"), ["group", "block"])
        .selectExpr("*", unpivot("pack, some", pack_exprs))
        .groupBy("group", "n_stray", "n_settled", "pack")
        .agg(flatten(collect_list("some")).alias("members"))
    )
    unmatched_packs = packs.filter("pack < n_stray").selectExpr(
        "group",
        "pack AS one",
        "explode(sequence(pack, n_stray + n_settled - 1)) AS other",
        "members AS strays",
    )
    candidate_packs = packs.selectExpr(
        "group",
        "explode(sequence(0L, least(pack, n_stray - 1))) AS one",
        "pack AS other",
        "members AS others",
    )
    return unmatched_packs.join(
        candidate_packs.hint("merge"), ["group", "one", "other"]
    ).filter("size(strays) > 0")


def find_spanning_edges(
    members: DataFrame,
    make_matcher: Callable[[pa.StructArray], Test],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all matching pairs within the groups.

    ``members`` has a ``group`` with its ``n_members`` and ``n_bytes``, a ``node``, and the columns the matcher reads.
    Node ids should be spread uniformly over the 64-bit range. Edges point to the lowest node, so overlapping groups
    then yield mostly the same edges. The cost is linear for a group that is a single set of near duplicates, and
    otherwise grows with the number of unmatched members times the group size.
    """
    linked = _assign_blocks(members, block_bytes).withColumn(
        "links", _find_block_edges(make_matcher, col("members"), lit(0))
    )
    blocks = materialize(
        linked.withColumn("members", expr("if(n_blocks > 1, members, NULL)")), "blocks"
    )
    tiles = _build_unmatched_tiles(blocks.filter("n_blocks > 1"))
    cross_block_edges = tiles.select(
        _find_block_edges(make_matcher, concat("strays", "others"), F.size("strays"))
    )
    edges = (
        blocks.select("links")
        .union(cross_block_edges)
        .selectExpr("inline(filter(links, link -> link.a != link.b))")
    )
    return materialize(edges.distinct(), "links")
