import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.frames import create_small_df
from farelane.llm import corpus, packing, queries
from farelane.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from tests.builders import read_dataset
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_text_df,
    add_conflicting_columns,
)


def compute_min_bins(sizes, capacity):
    """Return the minimum number of bins, found by exhaustive search."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted([*loads[:i], load + size, *loads[i + 1 :]]))
            for loads in states
            for i, load in enumerate([*loads, 0])
            if load + size <= capacity
        }
    return min(map(len, states))


def compute_expected_chunks(tokenizer_path, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_group_sequences(rows, capacity):
    """Group packed chunks by sequence ID and assert there are no overlaps, gaps or overflows."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets
        assert total <= capacity
    return sequences


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(4, 16) | st.integers(1, 30), max_size=11),
    st.sampled_from([30, 31]),
)
def test_completed_search_is_optimal(sizes, capacity):
    bins = pack(sizes, capacity, steps=10**6)
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert (
        lower_bound(sizes, capacity) <= len(bins) == compute_min_bins(sizes, capacity)
    )


@pytest.mark.parametrize("seed", range(10))
def test_search_finds_exact_fit_triples_that_best_fit_misses(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(8)]
    sizes = [size for a, b in pairs for size in (a, b, 1000 - a - b)]
    assert (
        len(pack(sizes, 1000, steps=10**6)) == 8 < len(best_fit_decreasing(sizes, 1000))
    )


@pytest.mark.parametrize("steps", [0, 1, 40, 3000])
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(steps):
    rng = random.Random(1)
    sizes = [rng.randint(200, 700) for _ in range(300)]
    bins = pack(sizes, 2048, steps)
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048))


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_are_split_packed_and_assembled(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000),
        " a" * 15,
        " a" * 16,
        "again",
        "again",
    ]
    ids = [*range(len(texts) - 2), 99, 99]
    tokenizer_path = corpus.get_tokenizer_path(name)
    docs_df = add_conflicting_columns(
        make_text_df(spark, texts, ids), "length", "piece"
    ).coalesce(1)
    chunks_df = add_conflicting_columns(
        packing.tokenize_and_split(docs_df, tokenizer_path, capacity=16),
        "offset",
        "row",
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=16, pool_size=200)
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(
        compute_expected_chunks(tokenizer_path, zip(ids, texts), 16)
    )
    assert {row["row"] for row in rows} == {"stray"}
    expected = {
        n: b"".join(r.token_ids for r in chunks)
        for n, chunks in validate_and_group_sequences(rows, 16).items()
    }
    assert {
        row[0]: row[1] for row in packing.assemble_sequences(packed_df).collect()
    } == expected


def test_packing_handles_null_id_null_length_and_empty_input(spark):
    schema = "doc_id bigint, piece int, length bigint"
    rows = packing.pack_pieces(
        create_small_df(spark, [(None, None, 5), (1, 0, None)], schema)
    ).collect()
    assert [row[3:] for row in rows] == [(0, 0), (0, 0)]
    assert packing.pack_pieces(create_small_df(spark, [], schema)).collect() == []


def test_duplicate_chunks_are_distributed_across_pools(spark):
    chunks_df = spark.range(2000, numPartitions=3).selectExpr(
        "7 doc_id", "0 piece", "4L length"
    )
    rows = packing.pack_pieces(chunks_df, capacity=16, pool_size=200).collect()
    pool_sizes = Counter(row.sequence_id % 10 for row in rows)
    assert len(rows) == 2000 and max(pool_sizes.values()) < 300
    assert len(validate_and_group_sequences(rows, 16)) < 500 + len(pool_sizes)


def test_query_packs_corpus_within_one_sequence_of_lower_bound(spark, sample_data):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_dataset(sample_data, "documents")
    ]
    expected_chunks = compute_expected_chunks(
        corpus.get_tokenizer_path(packing.DEFAULT_TOKENIZER), docs, 2048
    )
    rows = queries.packed_pieces(spark, sample_data).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert (
        len(validate_and_group_sequences(rows, 2048))
        <= lower_bound([row.length for row in rows], 2048) + 1
    )
