"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each word is stored as a row of tokens, with a parallel row holding the merge rank of each adjacent pair. A merge step
finds the minimum rank, merges that pair and recomputes the two neighbouring ranks. Words with the same number of
tokens are batched into one matrix so that the step is vectorized.

The token ids match those of the ``tokenizers`` library. Only its pre-tokenizer is reused, because word boundaries
depend on the library's own Unicode tables.
"""

import heapq
import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from creditroll.llm.arrays import (
    Kernel,
    make_arrow_udf,
    strings_to_bytes,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    bytes_to_strings,
)
from creditroll.llm.encoding import (
    SPLIT_PUNCTUATION,
    ENCODING_SLICE_SIZE,
    WordCache,
    concat_lists,
    cache_per_worker,
)
from creditroll.llm.tables import sanitize_text

# Scanning is quadratic in a word's byte length, so longer words use a heap to find the same minimum ranks.
SHORT_WORD_LENGTH = 96

_NO_RANK = np.iinfo(np.uint32).max
_NO_PART = -1
# Vocabulary files store these bytes as is, and map all other bytes to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_features = (
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        ),
        any(chr(code_point) not in model["vocab"] for code_point in _CHAR_TO_BYTE),
        any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or re.search(rf"[\s{SPLIT_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        ),
    )
    if any(unsupported_features):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class ByteBpe:
    """The vocabulary and merges of a ``tokenizers`` JSON file, stored as arrays that are serialized with each task."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._id_of_character = np.array(
            [vocab.get(chr(code), 0) for code in range(max(_CHAR_TO_BYTE) + 1)], "i4"
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        # Unknown ids map to the extra empty entry at the end.
        self._bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, padding words with ``_NO_PART``. Each word enters the shrinking batch at its own length."""
        max_width = int(lengths.max(initial=0))
        active_starts = starts[:0]
        tokens, ranks = np.empty((0, max_width + 1), np.int32), np.empty(
            (0, max_width), np.uint32
        )
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            positions = new_starts[:, None] + np.arange(width)
            new_tokens = np.pad(
                ids[positions], ((0, 0), (0, 1)), constant_values=_NO_PART
            )
            ids[positions] = _NO_PART
            active_starts, tokens = np.concatenate(
                [active_starts, new_starts]
            ), np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            done = min_rank == _NO_RANK
            ids[active_starts[done, None] + np.arange(width)] = tokens[done, :-1]
            active_starts, tokens, ranks, pos, min_rank = (
                arr[~done] for arr in (active_starts, tokens, ranks, pos, min_rank)
            )

            keep_mask = np.arange(width + 1) != pos[:, None]
            row = np.arange(len(pos))
            tokens, ranks = tokens[keep_mask].reshape(len(pos), width), ranks[
                keep_mask[:, :-1]
            ].reshape(len(pos), width - 1)
            tokens[row, pos] = self._merged[min_rank]
            # At either end of a word, these indices land on the padding, which has no rank.
            ranks[row, pos - 1] = self._ranks(tokens[row, pos - 1], tokens[row, pos])
            ranks[row, pos] = self._ranks(tokens[row, pos], tokens[row, pos + 1])

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long_word(self, ids: np.ndarray) -> None:
        """Merge in place using a heap, leaving ``_NO_PART`` where a token was merged into its predecessor."""
        tokens = [*ids.tolist(), _NO_PART]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if pos >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), _NO_PART
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        ids[:] = tokens[:-1]

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged byte and special token ids, the id count per word, and the word count per text."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        words, special_ids, text_offsets = [], {}, [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for segment in self._special.split(text):
                if segment in self._specials:
                    special_ids[len(words)] = self._specials[segment]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(segment)]
            text_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        ids = self._id_of_character[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        ids[lengths_to_offsets(lengths)[list(special_ids)]] = list(special_ids.values())
        return ids, lengths, np.diff(text_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings in the text map to their own ids."""
        ids, lengths, words_per_text = self._split(texts)
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= SHORT_WORD_LENGTH
        self._merge_short_words(ids, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merge_long_word(ids[offsets[word_idx] : offsets[word_idx + 1]])
        is_token = ids != _NO_PART
        return concat_lists(
            build_list_array(
                ids[is_token], np.diff(lengths_to_offsets(is_token)[offsets])
            ),
            words_per_text,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown and null ids are skipped, and incomplete characters become U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        data, offsets = strings_to_bytes(
            self._bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = bytes_to_strings(
            data, offsets[lengths_to_offsets(get_lengths(id_lists))], pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _encode_and_transform(
    docs: DataFrame,
    tokenizer: ByteBpe,
    transform: Kernel,
    output_col: str,
    return_type: str,
) -> DataFrame:
    """Encode each text and apply ``transform`` to the ids, so that only its result is returned to Spark."""

    def make_kernel() -> Kernel:
        cache = WordCache(tokenizer.encode)
        return lambda texts: transform(cache(texts))

    encode_udf = make_arrow_udf(
        cache_per_worker(docs.sparkSession, make_kernel),
        return_type,
        ENCODING_SLICE_SIZE,
    )
    return docs.withColumn(output_col, encode_udf(sanitize_text()))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add the ``token_ids`` of each full text, without a shuffle. Null or empty text yields an empty list."""
    return _encode_and_transform(
        docs, tokenizer, lambda ids: ids, "token_ids", "array<int>"
    )


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``n_tokens``, the number of ids that :func:`encode` produces for each text."""
    return _encode_and_transform(
        docs,
        tokenizer,
        lambda ids: pa.array(get_lengths(ids), pa.int64()),
        "n_tokens",
        "bigint",
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null or empty list yields an empty string."""
    return df.withColumn(
        "decoded", make_arrow_udf(lambda: tokenizer.decode, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF pass."""

    def add_decoded_text(ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "text"])

    round_trip_df = _encode_and_transform(
        docs, tokenizer, add_decoded_text, "decoded", "ids array<int>, text string"
    )
    return round_trip_df.withColumns(
        {"token_ids": col("decoded.ids"), "decoded": col("decoded.text")}
    )
