"""Find connected components among a name's credits within a task, to avoid exploding colleagues into rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given ``size`` nodes and edges ``(a, b)``."""
    roots = np.arange(size)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    credits, names, shard_counts = (
        batch[column].to_numpy() for column in ("credit", "name", "n_shares")
    )
    colleague_counts = batch["colleagues"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(batch)), colleague_counts)
    team_keys = (
        names[row_indices] * _HASH_MULTIPLIER + batch["colleagues"].flatten().to_numpy()
    )
    unique_keys, first_indices, inverse_indices = np.unique(
        team_keys, return_index=True, return_inverse=True
    )
    first_rows = row_indices[first_indices]
    roots = _find_component_roots(len(batch), row_indices, first_rows[inverse_indices])
    is_connected = np.bincount(roots)[roots] > 1
    is_sharded = shard_counts[first_rows] > 1
    root_keys = team_keys[
        (np.cumsum(colleague_counts) - colleague_counts)[roots[is_connected]]
    ]
    return pa.record_batch(
        {
            "b": np.concatenate(
                [credits[is_connected], credits[roots[first_rows[is_sharded]]]]
            ),
            "team": np.concatenate([root_keys, unique_keys[is_sharded]]),
        }
    )


def merged_teams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``b, team`` rows that assign one team key to all credits of a name connected by shared colleagues.

    Input rows have a ``credit`` and the hashes of its ``name`` and ``colleagues``, and must be sorted by name and
    shard (``share``). If a name has several shards (``n_shares`` > 1), each shard also emits a team key for each of
    its colleagues, so that components can be merged across shards.
    """
    pending_rows = None
    for batch in filter(len, batches):
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        names = rows["name"].to_numpy()
        shards = rows["share"].to_numpy()
        last_group_start = int(np.argmax((names == names[-1]) & (shards == shards[-1])))
        pending_rows = rows[last_group_start:]
        if last_group_start:
            yield _merged(rows[:last_group_start])
    if pending_rows is not None:
        yield _merged(pending_rows)
