import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.llm import corpus, kneser_ney, near_duplicates, packing, toxicity
from farelane.llm.arrays import coalesce_batches
from farelane.llm.cues import cues_in
from farelane.llm.workers import BATCH_BYTES, use_small_batches, tidy
from tests.llm.builders import generate_text, make_text_df


def get_anonymous_rss_mb():
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0]) >> 10
    )


def test_memory_is_released_after_udf_completes():
    rss_samples_mb = []

    def allocate_buffers(batches):
        for batch in batches:
            buffers = [np.ones(8192) for _ in range(2000)]
            rss_samples_mb.append(get_anonymous_rss_mb())
            # The retained arrays fragment the heap, so it cannot shrink automatically.
            yield batch, buffers[::100]

    results = list(tidy(allocate_buffers)(["only"]))
    assert [batch for batch, _ in results] == ["only"]
    assert get_anonymous_rss_mb() < rss_samples_mb[0] - 80


def test_wide_rows_are_sent_to_python_in_small_batches(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    wide_df = spark.range(40, numPartitions=1).selectExpr(
        "rpad(id, 1048576, 'x') AS cell"
    )
    with use_small_batches(spark):
        batch_sizes = [
            row.rows
            for row in wide_df.mapInArrow(count_batch_rows, "rows bigint").collect()
        ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= (BATCH_BYTES >> 20) + 1


def test_shard_merge_uses_bounded_memory_per_trigram():
    blocks = [
        pa.record_batch({"text": [generate_text(n, 10_000, 1000)], "fold": [0]})
        for n in range(20)
    ]
    partial_counts = pa.Table.from_batches(
        [kneser_ney._count_block(block, 1) for block in blocks]
    )
    tracemalloc.start()
    try:
        (merged,) = kneser_ney._merge_counts(partial_counts).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert merged["traffic"] == 20 * 10_001
    assert peak_bytes < 100 * merged["traffic"]


def filtered(docs):
    return toxicity.drop_toxic(docs, docs.limit(0).selectExpr("doc_id", "0 AS toxic"))


def packed(docs):
    tokenizer_path = corpus.get_tokenizer_path(packing.DEFAULT_TOKENIZER)
    return packing.pack_pieces(packing.tokenize_and_split(docs, tokenizer_path))


@pytest.mark.parametrize(
    "operator", [filtered, near_duplicates.drop_near_duplicates, packed]
)
def test_operators_read_documents_in_small_batches(spark, operator):
    small_batch_count, large_batch_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    max_rows = (BATCH_BYTES >> 20) + 1

    def track_batch_sizes(batches):
        for batch in batches:
            (small_batch_count if len(batch) <= max_rows else large_batch_count).add(1)
            yield batch.select(["doc_id", "text"])

    wide_df = spark.range(20, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", "rpad(id, 1048576, 'x') AS cell"
    )
    original_conf = spark.conf.getAll
    operator(wide_df.mapInArrow(track_batch_sizes, "doc_id bigint, text string"))
    assert small_batch_count.value > 0 and large_batch_count.value == 0
    assert spark.conf.getAll == original_conf


def test_drop_toxic_scans_texts_once_per_phase(spark, monkeypatch):
    scanned_rows = spark.sparkContext.accumulator(0)

    def cues_in_spy(texts, features):
        scanned_rows.add(len(texts))
        return cues_in(texts, features)

    monkeypatch.setattr(toxicity, "cues_in", cues_in_spy)
    # Synthetic toxic text.
    docs = make_text_df(
        spark, [f"{generate_text(n, 9)} {'stupid idiot' * (n < 10)}" for n in range(40)]
    )
    filtered_df = toxicity.drop_toxic(
        docs, docs.selectExpr("doc_id", "int(doc_id < 10) AS toxic")
    )
    voting_rows = 40
    mining_rows = 10
    scoring_rows = 40
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10, 40))
    assert scanned_rows.value == voting_rows + mining_rows + scoring_rows
    assert (
        filtered_df.count() == 30
        and scanned_rows.value == voting_rows + mining_rows + scoring_rows
    )


@pytest.mark.parametrize("session", ["spark", "contrary_spark"])
def test_excluded_texts_are_dropped_regardless_of_doc_id(request, session):
    spark = request.getfixturevalue(session)
    docs = make_text_df(
        spark, ["a", "b", "b", "a", "b", None, ""], [1, 1, 1, None, None, 2, 3]
    )
    filtered_df = corpus.exclude_by_texts(docs, make_text_df(spark, ["a", "a", None]))
    assert sorted(map(tuple, filtered_df.collect()), key=str) == [
        (1, "b"),
        (1, "b"),
        (None, "b"),
    ]


def test_packed_counts_are_not_recompressed(spark):
    model = kneser_ney.TrigramModel.train(make_text_df(spark, [generate_text(1, 100)]))
    footers = [pq.read_metadata(path) for path in model.counts.inputFiles()]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    columns = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    assert {(c.compression, c.has_dictionary_page) for c in columns} == {
        ("UNCOMPRESSED", False)
    }


def test_small_batches_are_coalesced_in_order_up_to_size_limit():
    sizes = [9, 2, 2, 1, 0, 3, 2]
    batches = [pa.record_batch({"n": np.full(size, n)}) for n, size in enumerate(sizes)]
    actual = [batch["n"].to_pylist() for batch in coalesce_batches(batches, 4 * 8)]
    assert actual == [[0] * 9, [1, 1, 2, 2], [3, 5, 5, 5], [6, 6]]
    assert list(coalesce_batches([], 1)) == []
