"""Test token encoding, decoding and counting against the `tokenizers` library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadcast.llm import queries
from roadcast.llm.bpe import ByteCodec, decode_documents, encode_documents
from roadcast.llm.token_counts import TokenCounter, count_tokens
from roadcast.llm.vocabulary import tokenizer_file
from tests.llm.texts import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_words,
    stored,
    with_conflicting_columns,
)

BYTES = tokenizer_file(queries.BYTE_TOKENIZER)
WORDS = tokenizer_file(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
CODEC = ByteCodec(BYTES)
COUNTERS = {path: TokenCounter(path) for path in REFERENCE_TOKENIZERS}
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(make_words(1, 60_000)),
    "".join(make_words(2, 5000)),
]
text_batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join), min_size=1
)
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@many_examples
@given(text_batches)
def test_encode_matches_reference_and_round_trips(texts):
    ids, offsets = CODEC.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(BYTES, text) for text in texts
    ]
    assert CODEC.decode(ids, offsets).to_pylist() == texts


@many_examples
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference(ids):
    decoded = CODEC.decode(np.array(ids, int), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False)
    ]


@many_examples
@given(text_batches, st.sampled_from([BYTES, WORDS]))
def test_token_counts_match_reference(texts, path):
    assert COUNTERS[path].count(pa.array(texts)).to_pylist() == [
        len(reference_token_ids(path, text)) for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, packed):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "ids", "N_TOKENS", "decoded"
    )
    for row, text in zip(
        collect_sorted(decode_documents(encode_documents(docs, CODEC, packed), CODEC)),
        TEXTS,
        strict=True,
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert (ids, row.n_tokens, row.decoded) == (
            reference_token_ids(BYTES, text),
            len(ids),
            text or "",
        )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -5, 10**6, 65])], "n int, ids array<int>"
    )
    assert [row.decoded for row in collect_sorted(decode_documents(ids_df, CODEC))] == [
        "",
        "ab",
    ]


def test_counts_bytes_and_tokens_in_edge_case_texts(spark):
    rows = collect_sorted(
        count_tokens(
            with_conflicting_columns(documents(spark, TEXTS), "n_bytes", "n_tokens"),
            COUNTERS[WORDS],
        )
    )
    expected = [
        (len((text or "").encode()), len(reference_token_ids(WORDS, text)))
        for text in TEXTS
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        decode_documents(encode_documents(docs, CODEC), CODEC).first().decoded == "a�b"
    )


def test_handles_empty_input(spark):
    assert (
        decode_documents(encode_documents(documents(spark, []), CODEC), CODEC).collect()
        == []
    )
    assert count_tokens(documents(spark, []), COUNTERS[WORDS]).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        ByteCodec(WORDS)


def test_round_trip_and_token_count_queries_match_reference(spark, small_data):
    results = (
        collect_sorted(query(spark, small_data))
        for query in (queries.bpe_round_trip, queries.token_counts)
    )
    for doc, round_trip_row, count_row in zip(
        stored(small_data), *results, strict=True
    ):
        ids = np.array(reference_token_ids(BYTES, doc["text"]), "<u4")
        text_bytes = doc["text"].encode()
        assert round_trip_row == (
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )
        n_tokens = len(reference_token_ids(WORDS, doc["text"]))
        assert count_row == (doc["doc_id"], len(text_bytes), n_tokens, n_tokens > 2048)
