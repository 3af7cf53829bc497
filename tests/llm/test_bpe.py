from contextlib import closing
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelane.frames import create_small_df
from farelane.llm import bpe, corpus, queries
from farelane.llm.tokens import SPLIT_PATTERN, encode_by_chunks
from tests.builders import read_dataset
from tests.llm.builders import EDGE_CASE_TEXTS, make_text_df, add_conflicting_columns

RANKS = bpe.read_ranks(corpus.get_tokenizer_path(queries.MULTILINGUAL_RANKS))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


reference_encode = make_reference_encoder(RANKS)


@pytest.fixture(scope="module")
def codec():
    with closing(bpe.Codec(RANKS)) as bpe_codec:
        yield bpe_codec


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(" \t\n\x1c\x85\xa0 'slteé路1².!🚕"), min_size=1, max_size=20))
@example(
    ["a" * 127, "a" * 128, "a" * 129, "ab" * 30_000, " " * 5000 + "x", "路" * 1000]
)
def test_token_ids_match_tiktoken_and_round_trip(codec, texts):
    token_ids = pa.concat_arrays(
        [
            chunk_token_ids
            for _, chunk_token_ids in encode_by_chunks(pa.array(texts), codec.encode)
        ]
    )
    assert token_ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_cascading_merges_and_whole_word_tokens_match_tiktoken():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aba", b"ab", b"bb", b"xyz"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["ababab", "bbbbb", "xyz", "xyzx", "ab" * 100]
    with closing(bpe.Codec(ranks)) as small_codec:
        assert small_codec.encode(pa.array(texts)).to_pylist() == list(
            map(make_reference_encoder(ranks), texts)
        )


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs = add_conflicting_columns(
        make_text_df(spark, texts, doc_ids), "token_ids", "decoded"
    ).coalesce(1)
    decoded = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    assert list(map(tuple, decoded)) == [
        (i, (t or "").encode()) for i, t in zip(doc_ids, texts)
    ]
    assert bpe.encode(make_text_df(spark, []), RANKS, verify=True).collect() == []


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_to_null(spark):
    rows = [(0, None), (1, reference_encode("a") + b"\xff" * 4)]
    encoded_df = create_small_df(spark, rows, "doc_id int, token_ids binary").coalesce(
        1
    )
    assert dict(bpe.decode(encoded_df, RANKS).collect()) == {0: b"", 1: None}


def test_round_trip_query_returns_token_count_and_hashes_per_document(
    spark, small_data
):
    expected = {}
    for doc in read_dataset(small_data, "documents"):
        token_ids = reference_encode(doc["text"])
        digests = (
            sha256(content).hexdigest() for content in (token_ids, doc["text"].encode())
        )
        expected[doc["doc_id"]] = (len(token_ids) // 4, *digests)
    assert {
        r[0]: r[1:] for r in queries.bpe_round_trip(spark, small_data).collect()
    } == expected
