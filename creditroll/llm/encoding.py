"""Text encoding with a word-level cache, so that each worker encodes a distinct word only once."""

import os
from collections.abc import Callable, Iterable
from itertools import batched, repeat
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from creditroll.llm.arrays import (
    Kernel,
    strings_to_bytes,
    hash_strings,
    get_lengths,
    build_list_array,
    factorize,
    bytes_to_strings,
)

# Use large slices, because every distinct word costs one lookup per slice.
ENCODING_SLICE_SIZE = 2**22

# Punctuation that is split from the preceding word. Excludes the characters used in special tokens.
SPLIT_PUNCTUATION = '.,;:!?"#$%&()*+=@'

_WORDS_PER_LINE = 200
_OTHER, _LETTER, _PUNCTUATION, _SPACE = range(4)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list(ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(SPLIT_PUNCTUATION.encode())] = _PUNCTUATION
_BYTE_KINDS[list(whitespace.encode())] = _SPACE
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text losslessly before runs of whitespace and between letters and punctuation.

    If a tokenizer separates words, punctuation and whitespace, none of its tokens spans one of these boundaries.
    """
    data, offsets = strings_to_bytes(texts)
    kinds = _BYTE_KINDS[data]
    positions = np.flatnonzero(kinds[1:] >= _PUNCTUATION) + 1
    prev_kinds = kinds[positions - 1]
    after_unicode_space = (data[positions - 1] > 0x7F) & np.isin(
        data[positions - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        kinds[positions] == _SPACE,
        (prev_kinds != _SPACE) & ~after_unicode_space,
        prev_kinds == _LETTER,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(
        bytes_to_strings(data, boundaries, pa.string()),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def concat_lists(lists: pa.ListArray, lists_per_row: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists, taking ``lists_per_row[i]`` of them for output row ``i``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(build_list_array(lists, lists_per_row).offsets), lists.values
    )


class WordCache:
    """Encodes texts as lists of token ids, calling ``encode_words`` only on cache misses.

    The cache stops growing at ``capacity`` bytes, by which point it holds the frequent words. Entries are stored
    in arrays and indexed by a hash table, which takes a third of the memory of a dict.
    """

    def __init__(self, encode_words: Kernel, capacity: int = 40 * 2**20) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        # Free slots point to the empty word, a sentinel that never occurs in a text.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._slots = np.zeros(1 + capacity // 8, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        slots = hash_strings(words) % len(self._slots)
        ids = self._ids
        indices = self._slots[slots]
        if len(
            misses := np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        ):
            insertable = np.flatnonzero(indices == 0)
            new_words = words.take(misses)
            indices[misses] = len(ids) + np.arange(len(misses))
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._capacity:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
                self._slots[slots[insertable]] = indices[insertable]
        return ids.take(indices)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pretokenize(texts)
        codes, distinct_words = factorize(words.values)
        return concat_lists(
            self._ids_of(distinct_words).take(codes), get_lengths(words)
        )


def cache_per_worker(
    spark: SparkSession, kernel_factory: Callable[[], Kernel]
) -> Callable[[], Kernel]:
    """Share one kernel across a Python worker's tasks via a broadcast, which the worker retains while it is in use."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create_kernel() -> Kernel:
        if not cache.value:
            cache.value.append(kernel_factory())
        return cache.value[0]

    return get_or_create_kernel


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        for text in texts
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _make_word_encoder(tokenizer: Tokenizer) -> Kernel:
    """Build a word encoder that batches alphabetic words into lines (twice as fast) if tokens mark word endings."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab() if suffix else {}
    word_end_ids = np.array(
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    )

    def encode(words: pa.Array) -> pa.ListArray:
        strings = np.asarray(words)
        is_batchable = np.asarray(pc.match_substring_regex(words, r"^\s*\pL+$")) & bool(
            suffix
        )
        ids = _encode_texts(
            tokenizer, map(" ".join, batched(strings[is_batchable], _WORDS_PER_LINE))
        ).values
        lengths = np.diff(np.flatnonzero(np.isin(ids, word_end_ids)), prepend=-1)
        if len(lengths) != is_batchable.sum():
            return _encode_texts(tokenizer, strings)
        encoded = pa.concat_arrays(
            [
                build_list_array(ids, lengths),
                _encode_texts(tokenizer, strings[~is_batchable]),
            ]
        )
        return encoded.take(
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(lengths) + np.cumsum(~is_batchable),
            )
            - 1
        )

    return encode


def make_library_encoder(path: str, by_words: bool = False) -> Callable[[], Kernel]:
    """Return a factory for a ``tokenizers`` encoder that adds no special tokens and does not truncate or pad.

    ``by_words`` is several times faster. It produces the same ids provided that the tokenizer separates words,
    punctuation and whitespace, and adds no prefix to the text.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def make_kernel() -> Kernel:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_words:
            return WordCache(_make_word_encoder(tokenizer))
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())

    return make_kernel
