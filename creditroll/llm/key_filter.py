"""A Bloom filter made of built-in functions, so that texts that cannot match a join never enter its shuffle."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, struct, xxhash64

from creditroll.plans.scratch import materialize

# The filter is a table with one row per 64-bit word that has a bit set. So no broadcast is longer than this.
_WORDS = 2**20
_SHIFTS = (40, 46, 52)
_KEY_BITMASK = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))" for shift in _SHIFTS
)


def _build_probes(
    rows: DataFrame, keys: tuple[Column | str, ...], *others: Column
) -> DataFrame:
    hashed = rows.select(xxhash64(*keys).alias("key"), *others)
    return hashed.selectExpr(
        "*", f"pmod(key, {_WORDS}) AS word", f"{_KEY_BITMASK} AS bits"
    )


class BloomFilter:
    """Tells the rows that may have one of some keys from those that surely do not.

    It lets about one wrong row in a hundred through at five million keys, and more beyond that. Callers follow
    it with an exact step, so a crowded filter costs time and never changes a result.
    """

    def __init__(self, rows: DataFrame, *keys: Column | str) -> None:
        words = (
            _build_probes(rows, keys)
            .groupBy("word")
            .agg(bit_or("bits").alias("set_bits"))
        )
        self._words = materialize(words, "key-filter")

    def marked(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """``row, possible``: each whole row as a struct, and whether the filter may hold its ``keys``."""
        found = _build_probes(rows, keys, struct("*").alias("row")).join(
            broadcast(self._words), "word", "left"
        )
        return found.selectExpr("row", "(set_bits & bits) <=> bits AS possible")

    def possible(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """All rows that have one of the keys, and a few others."""
        return self.marked(rows, *keys).filter("possible").select("row.*")

    def impossible(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """The rows that :meth:`possible` leaves out."""
        return self.marked(rows, *keys).filter("NOT possible").select("row.*")


def filter_words(hashes: DataFrame) -> np.ndarray:
    """The same kind of filter as an array of fixed size, for a column ``key`` that holds 64-bit hashes already."""
    filled = hashes.groupBy(expr(f"int(pmod(key, {_WORDS})) AS word")).agg(
        expr(f"bit_or({_KEY_BITMASK}) AS bits")
    )
    words = np.zeros(_WORDS, np.int64)
    for batch in filled.toArrow().to_batches():
        words[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    return words


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` may be in :func:`filter_words`. A task can ask this before it makes rows of them."""
    found = words[keys % _WORDS]
    return np.all([found >> (keys >> shift & 63) & 1 for shift in _SHIFTS], axis=0)
