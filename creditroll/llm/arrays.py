"""Executor-side Arrow utilities: size-bounded slices, ragged list arrays and dictionary-encoded tokens."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**20

_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 3_900_000

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and by default a batch can contain 64 MB of text.
    """
    spark.conf.set(
        _BATCH_SIZE_CONFIG_KEY,
        spark.conf.get(_BATCH_SIZE_CONFIG_KEY, str(_MAX_BATCH_BYTES)),
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the item count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield balanced slices of whole rows, each up to about ``target_size`` bytes or items, to bound task memory."""
    offsets = lengths_to_offsets(get_lengths(values))
    total = max(offsets[-1], 1)
    boundaries = (
        np.flatnonzero(
            np.diff((offsets[1:] - 1).clip(0) * -(-total // target_size) // total)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if start < stop
    )


def make_arrow_udf(
    kernel_factory: Callable[[], Kernel], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel_factory`` once per task and applies the kernel to every slice."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from (
                kernel(batch[row_slice]) for row_slice in slices(batch, slice_size)
            )
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of the strings in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of :func:`strings_to_bytes`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, and the count of each pair."""
    keys, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return keys >> 32, keys.astype(np.int32), counts


class EncodedItems(NamedTuple):
    """Dictionary-encoded non-empty strings of a list array, each with its ``row`` and ``code`` into ``distinct``."""

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array
    per_row: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct string."""
        return hash_strings(self.distinct)


def factorize_lists(lists: pa.ListArray) -> EncodedItems:
    """Flatten and dictionary-encode the strings in ``lists``, skipping empty ones."""
    strings = lists.flatten()
    non_empty_mask = get_lengths(strings) > 0
    row_indices = np.repeat(np.arange(len(lists)), get_lengths(lists))[non_empty_mask]
    codes, distinct = factorize(strings)
    return EncodedItems(
        row_indices,
        codes[non_empty_mask],
        distinct,
        np.bincount(row_indices, minlength=len(lists)),
    )


def tokenize_words(texts: pa.Array) -> EncodedItems:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the tokens."""
    return factorize_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
