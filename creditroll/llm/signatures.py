"""Word shingles, b-bit MinHash signatures (Li and König, 2010), and one-to-many similarity predicates."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from creditroll.llm.arrays import (
    EncodedItems,
    make_arrow_udf,
    count_pairs,
    get_lengths,
    build_list_array,
    factorize,
    lengths_to_offsets,
    tokenize_words,
)

# A predicate that takes a query index and candidate indices, and returns a boolean mask of the matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]


def _build_shingle_columns(
    words: EncodedItems, shingle_size: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the shingle count of each text, and one array of word codes per position within a shingle.

    Texts shorter than a shingle are padded with an out-of-vocabulary code.
    """
    n_texts = len(words.per_row)
    padded = np.full(len(words.code) + n_texts * shingle_size, len(words.distinct))
    padded[np.arange(len(words.code)) + words.row * shingle_size] = words.code
    counts = np.maximum(words.per_row - shingle_size + 1, words.per_row > 0)
    skipped = lengths_to_offsets(words.per_row + shingle_size - counts)[:-1]
    starts = np.arange(counts.sum()) + np.repeat(skipped, counts)
    return counts, (padded[starts + pos] for pos in range(shingle_size))


def build_shingle_sets(words: EncodedItems, shingle_size: int) -> pa.ListArray:
    """Return the distinct shingle ids of each text. Ids are collision-free, but only comparable within one call."""
    counts, columns = _build_shingle_columns(words, shingle_size)
    base = len(words.distinct) + 1
    keys, key_bound = next(columns), base
    for column in columns:
        if key_bound * base >= 2**63:
            keys, key_bound = factorize(keys)[0].astype(np.int64), len(keys)
        keys = keys * base + column
        key_bound = key_bound * base
    rows, shingles, _ = count_pairs(
        np.repeat(np.arange(len(counts)), counts), factorize(keys)[0]
    )
    return build_list_array(shingles, np.bincount(rows, minlength=len(counts)))


@dataclass(frozen=True)
class MinHash:
    """The near-duplicate similarity threshold and the MinHash parameters for candidate generation.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. A signature has ``n_chunks`` chunks of ``chunk_symbols`` symbols, where a symbol is
    ``bits`` bits of one MinHash value. By the pigeonhole principle, signatures within a Hamming distance of
    :attr:`max_distance` symbols have a chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet,
    2012).

    The default distance is 39 of 100 symbols. The false negative rate is then 4 in a million at exactly 80%
    similarity, and about one in a billion at 85%. A lower ``min_percent`` needs shorter chunks or a higher
    ``chunk_errors``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self) -> None:
        if not (0 < self.bits <= 32 and self.chunk_symbols * self.bits < 64):
            raise ValueError("A symbol must have 1 to 32 bits, and a chunk at most 63.")
        if not (
            0 <= self.chunk_errors < self.chunk_symbols
            and self.shingle_words > 0
            and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "A chunk must keep a symbol, a shingle needs a word, and a percentage is 1 to 100."
            )

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which a pair of signatures is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def masks(self) -> list[int]:
        """Return one bit mask per combination of allowed mismatch positions in a chunk, zeroing those symbols."""
        symbol_masks = [
            (2**self.bits - 1) << pos * self.bits for pos in range(self.chunk_symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(
                symbol_masks, self.chunk_symbols - self.chunk_errors
            )
        ]

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles`` and ``signature`` (one integer per chunk, or empty if it has no words)."""
        words = tokenize_words(texts)
        rng = np.random.RandomState(0)
        counts, columns = _build_shingle_columns(words, self.shingle_words)
        word_hashes = np.append(words.hashes(), np.uint64(1))
        hashes = np.uint64(0)
        for column in columns:
            hashes = (hashes ^ hashes >> 29 ^ word_hashes[column]) * np.uint64(
                0x9E3779B97F4A7C15
            )
        hashes = (hashes >> 32).astype(np.uint32)
        starts = lengths_to_offsets(counts[counts > 0])[:-1]

        chunks = np.zeros((len(starts), self.n_chunks), np.int64)
        multipliers = (
            rng.randint(
                2**32, size=(self.n_chunks, self.chunk_symbols), dtype=np.uint32
            )
            | 1
        )
        for (chunk, pos), multiplier in np.ndenumerate(multipliers):
            # Minimum hashes tend to have leading zeros, so rehash them before taking the top bits.
            symbols = (
                np.minimum.reduceat(hashes * multiplier, starts) * np.uint32(0x9E3779B1)
                >> 32 - self.bits
            )
            chunks[:, chunk] |= symbols.astype(np.int64) << pos * self.bits
        sizes = get_lengths(build_shingle_sets(words, self.shingle_words)).astype(
            np.int64
        )
        signatures = build_list_array(chunks.ravel(), (counts > 0) * self.n_chunks)
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["n_shingles", "signature"]
        )

    def of_text(self, text: Column) -> Column:
        """Apply :meth:`sign` to a text column as an Arrow UDF."""
        return make_arrow_udf(
            lambda: self.sign, "n_shingles bigint, signature array<bigint>"
        )(text)

    def signature_test(self, members: pa.StructArray) -> Test:
        """Build a predicate matching members by ``signature`` (within :attr:`max_distance`) and ``n_shingles`` ratio."""
        sizes = members.field("n_shingles").to_numpy()
        chunks = (
            members.field("signature")
            .flatten()
            .to_numpy()
            .reshape(len(members), self.n_chunks)
        )
        top_bits = sum(
            1 << (pos + 1) * self.bits - 1 for pos in range(self.chunk_symbols)
        )
        low_bits = 2 ** (self.chunk_symbols * self.bits) - 1 - top_bits

        def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
            diff_bits = chunks[candidates] ^ chunks[query]
            # The addition carries any differing low bit of a symbol into its top bit.
            distances = np.bitwise_count(
                ((diff_bits & low_bits) + low_bits | diff_bits) & top_bits
            ).sum(axis=1)
            smaller = np.minimum(sizes[candidates], sizes[query])
            larger = np.maximum(sizes[candidates], sizes[query])
            return (distances <= self.max_distance) & (
                100 * smaller >= self.min_percent * larger
            )

        return is_match

    def text_test(self, members: pa.StructArray) -> Test:
        """Build a predicate verifying :meth:`signature_test` matches by the exact Jaccard similarity of ``text``."""
        is_candidate = self.signature_test(members)
        shingle_sets = build_shingle_sets(
            tokenize_words(members.field("text")), self.shingle_words
        )
        sizes = get_lengths(shingle_sets).astype(np.int64)
        offsets = shingle_sets.offsets.to_numpy()
        shingles = shingle_sets.values.to_numpy()
        last_query_by_shingle = np.full(len(shingles), -1, np.int32)

        def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
            matches = is_candidate(query, candidates)
            if len(candidates := candidates[matches]):
                last_query_by_shingle[shingles[offsets[query] : offsets[query + 1]]] = (
                    query
                )
                is_shared = (
                    last_query_by_shingle.take(
                        shingle_sets.take(candidates).values.to_numpy()
                    )
                    == query
                )
                n_shared = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matches[matches.nonzero()] = 100 * n_shared >= self.min_percent * (
                    sizes[query] + sizes[candidates] - n_shared
                )
            return matches

        return is_match
