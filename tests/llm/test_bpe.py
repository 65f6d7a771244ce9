import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditroll.llm import bpe, queries
from creditroll.llm.encoding import (
    SPLIT_PUNCTUATION,
    WordCache,
    pretokenize,
    make_library_encoder,
)
from creditroll.llm.tables import get_tokenizer_path
from tests.llm.corpus import documents, generate_mixed_texts
from tests.support import assert_rows_equal, create_df, get_query_plan, get_schema_ddl

BYTE_REFERENCE_TOKENIZER = Tokenizer.from_file(
    get_tokenizer_path(queries.BYTE_TOKENIZER)
)
WORD_REFERENCE_TOKENIZER = Tokenizer.from_file(
    get_tokenizer_path(queries.WORD_TOKENIZER)
)
ENCODE_BY_WORDS = make_library_encoder(
    get_tokenizer_path(queries.WORD_TOKENIZER), by_words=True
)()

TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t.,'!1aAsé\u00a0\u2003\u3000\u0301\u0085",
        *SPLIT_PUNCTUATION,
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
)
TEXT_LISTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


def ids_of(text, library=BYTE_REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


@given(TEXT_LISTS)
@settings(deadline=None, max_examples=300)
def test_pretokenization_preserves_token_ids(tokenizer, texts):
    assert [
        "".join(words) for words in pretokenize(pa.array(texts)).to_pylist()
    ] == texts
    assert WordCache(tokenizer.encode)(pa.array(["", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )
    assert ENCODE_BY_WORDS(pa.array(texts)).to_pylist() == [
        ids_of(text, WORD_REFERENCE_TOKENIZER) for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_decode_matches_reference_tokenizer(tokenizer, id_lists):
    decoded = tokenizer.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        BYTE_REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]


def test_encode_matches_reference_around_short_word_limit(tokenizer):
    boundary_lengths = range(bpe.SHORT_WORD_LENGTH - 3, bpe.SHORT_WORD_LENGTH + 4)
    words = [
        (pattern * 100)[:length]
        for pattern in ("a", "ab", "theinter", "-=", "0")
        for length in boundary_lengths
    ]
    assert tokenizer.encode(pa.array(words)).to_pylist() == list(map(ids_of, words))


def test_cache_overflow_preserves_token_ids(tokenizer):
    encode = WordCache(tokenizer.encode, capacity=200)
    for text in filter(None, generate_mixed_texts(10)):
        assert encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_documents_round_trip(spark, tokenizer):
    rows = [
        *enumerate(generate_mixed_texts()),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    expected = [(doc_id, ids_of(text), text or "", "own") for doc_id, text in rows]
    docs = documents(spark, rows)
    for result in (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        bpe.encode_and_decode(docs, tokenizer),
    ):
        assert_rows_equal(
            result.select("doc_id", "token_ids", "decoded", "score"), expected
        )


def test_handles_null_ids_and_empty_input(spark, tokenizer):
    df = create_df(spark, "token_ids array<int>", [(None,), ([],), ([None, 64, -5],)])
    assert_rows_equal(
        bpe.decode(df, tokenizer).select("decoded"), [("",), ("",), ("a",)]
    )
    assert bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(get_tokenizer_path(queries.WORD_TOKENIZER))


def test_round_trip_query_hashes_ids_and_text_without_shuffle(spark, tiny):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{tiny.folder}/documents.parquet").to_pylist()
    result = queries.bpe_round_trip(spark, tiny.folder)
    assert (
        get_schema_ddl(result)
        == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert "Exchange" not in get_query_plan(result)
    encoded = ((doc["doc_id"], doc["text"], ids_of(doc["text"])) for doc in docs)
    assert_rows_equal(
        result,
        [
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for doc_id, text, ids in encoded
        ],
    )
