from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from farelane.llm import queries
from farelane.llm.count_min import CountMin
from farelane.llm.substrings import remove_repeated_windows
from farelane.shipping import ship_library
from tests.builders import read_dataset
from tests.comparing import get_executed_plan
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_duplicate_docs_df,
    generate_text,
    run_reference_sql,
    make_text_df,
    add_conflicting_columns,
    words,
)


def remove_repeated_spans(texts, window_size):
    """Yield each text's words that fall outside all repeated windows, using exact counts."""
    tokenized_texts = list(map(words, texts))
    windows_by_doc = [
        [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized_texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for tokens, windows in zip(tokenized_texts, windows_by_doc, strict=True):
        repeated_positions = {
            i + j
            for i, window in enumerate(windows)
            if counts[window] > 1
            for j in range(window_size)
        }
        yield [word for i, word in enumerate(tokens) if i not in repeated_positions]


@pytest.mark.parametrize("cells_per_byte", [1e-9, 0.2, 1.5, 300])
def test_result_is_exact_for_any_sketch_width(contrary_spark, cells_per_byte):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n, vocabulary=4) for n in range(60)),
        "a " * 500,
    ]
    texts += [
        generate_text("long", 30_000),
        f"{generate_text('long', 40)} and more",
        "A a a a a a",
    ]
    docs_df = make_text_df(contrary_spark, texts)
    deduped_df = remove_repeated_windows(
        docs_df, 6, cells_per_byte=cells_per_byte, block_bytes=20_000
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [words(row.text) for row in rows] == list(remove_repeated_spans(texts, 6))
    assert [row.n_words for row in rows] == [len(words(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words(row.text)) for row in rows)
    assert [row.text for row in rows[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("team_bits", [1, 10])
def test_merged_sketches_match_dense_sketch_at_any_merge_depth(spark, team_bits):
    rng = np.random.default_rng(3)
    sketch = CountMin(2, 1000, sources=7, team_bits=team_bits)
    items = rng.integers(0, 2**63, (2, 3000), np.uint64)
    items_by_source = [
        items[:, rng.integers(0, 3000, 30 * n)] for n in range(sketch.sources)
    ]
    partial_sketches = pa.concat_tables(
        [
            sketch.sketch(n, source_items)
            for n, source_items in enumerate(items_by_source)
        ]
    )
    ship_library(spark)
    merged = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    repeated_masks = [
        sketch.estimated_repeated(source_items, merged.filter(pc.field("source") == n))
        for n, source_items in enumerate(items_by_source)
    ]
    hash1, hash2 = np.hstack(items_by_source)
    cells_by_row = [(hashes % 1000).astype(int) for hashes in (hash1, hash1 + hash2)]
    estimates = np.min([np.bincount(cells)[cells] for cells in cells_by_row], axis=0)
    assert np.array_equal(np.concatenate(repeated_masks), estimates > 1)


def test_preserves_whitespace_extra_columns_and_duplicate_rows(spark):
    texts = [" keep\n\na b\tc  this ", "a b c", "x y z", "x y z", "p q", "r"]
    docs_df = add_conflicting_columns(
        make_text_df(spark, texts, [None, 1, 2, 2, 3, 4]), "block", "n_words", "a.b"
    )
    deduped_df = remove_repeated_windows(docs_df, window=3)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "n_words",
        "n_removed",
    ]
    assert [
        (row.text, row.block, row.n_removed)
        for row in deduped_df.orderBy("doc_id").collect()
    ] == [
        (" keep\n\nthis ", "stray", 3),
        *[("", "stray", 3)] * 3,
        ("p q", "stray", 0),
        ("r", "stray", 0),
    ]


@pytest.mark.parametrize("session", ["spark", "contrary_spark"])
def test_duplicate_rows_match_other_texts_without_partition_skew(request, session):
    spark = request.getfixturevalue(session)
    docs_df = make_text_df(spark, ["keep a b c this", "p q r"])
    for doc_id, text in [(7, "\n a b c d "), (None, "p q"), (None, None)]:
        docs_df = docs_df.union(make_duplicate_docs_df(spark, doc_id, text, 400))
    deduped_df = remove_repeated_windows(
        add_conflicting_columns(docs_df, "lot", "witness"), 3, block_bytes=20_000
    )
    rows = deduped_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in rows
    ) == {
        (0, "keep this", 5, 3): 1,
        (1, "p q r", 3, 0): 1,
        (7, "\n ", 4, 4): 400,
        (None, "p q", 2, 0): 400,
        (None, None, 0, 0): 400,
    }
    assert {(row.lot, row.witness) for row in rows} == {("stray", "stray")}
    if session == "spark":
        assert max(Counter(row.task for row in rows if row.doc_id == 7).values()) == 100


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_windows_is_unchanged(spark, texts):
    rows = (
        remove_repeated_windows(make_text_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in rows] == [(text, 0, 0) for text in texts]


def test_query_matches_brute_force_with_single_file_scan(spark, sample_data):
    docs = read_dataset(sample_data, "documents")
    expected_words = remove_repeated_spans([doc["text"] for doc in docs], 35)
    expected_digests = {
        d["doc_id"]: sha256(" ".join(tokens).encode()).hexdigest()
        for d, tokens in zip(docs, expected_words)
    }
    result_df = queries.repeated_passages(spark, sample_data)
    assert {
        row.doc_id: row.kept_sha256 for row in result_df.collect()
    } == expected_digests
    assert sorted(map(tuple, result_df.collect())) == run_reference_sql(
        queries.repeated_passages, sample_data
    )
    assert get_executed_plan(result_df).count("FileScan") == 1
