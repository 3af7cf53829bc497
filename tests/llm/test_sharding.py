import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farelane.llm import queries
from farelane.llm.sharding import assign_shards, record_size, write_shards
from farelane.session import default_settings
from tests.builders import read_dataset
from tests.comparing import get_parquet_mtimes, get_executed_plan
from tests.llm.builders import EDGE_CASE_TEXTS, make_text_df, add_conflicting_columns

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_shard_positions(texts, num_shards):
    sizes = [len((text or "").encode()) + 8 for text in texts]
    offset = 0
    total_bytes = sum(sizes)
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        yield shard, row_counts[shard]
        row_counts[shard] += 1
        offset += size


def test_shards_follow_prefix_sums_across_partitions(spark, folder):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x" * rng.randrange(300) for _ in range(500)),
        "y" * 50_000,
        "z",
    ]
    docs_df = make_text_df(spark, texts, [None, *range(1, len(texts))]).repartition(5)
    with default_settings(spark, NO_COALESCE_CONFIG):
        sharded_df = assign_shards(
            add_conflicting_columns(docs_df, "shard", "slot", "part", "row"),
            7,
            record_size(),
        )
        write_shards(sharded_df, folder("shards"))
    rows = sharded_df.orderBy("doc_id").collect()
    assert sharded_df.columns == ["doc_id", "text", "part", "row", "shard", "slot"]
    assert [(row.shard, row.slot) for row in rows] == list(
        compute_expected_shard_positions(texts, 7)
    )
    tables = [
        pq.ParquetFile(path).read()
        for path in sorted(get_parquet_mtimes(folder("shards")))
    ]
    assert [text for table in tables for text in table["text"].to_pylist()] == texts


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs_df = spark.range(1200, numPartitions=3).select(
        F.lit(1).alias("doc_id"), F.lit("a").alias("text")
    )
    with default_settings(spark, NO_COALESCE_CONFIG):
        rows = assign_shards(docs_df, 4, record_size()).collect()
    assert sorted(row[2:] for row in rows) == [
        (s, slot) for s in range(4) for slot in range(300)
    ]


def test_sharding_handles_empty_input_and_null_sizes(spark):
    assert assign_shards(make_text_df(spark, []), 3, record_size()).collect() == []
    null_size_rows = assign_shards(
        make_text_df(spark, ["a", "b"]), 3, F.lit(None)
    ).collect()
    assert sorted(row[2:] for row in null_size_rows) == [(0, 0), (0, 1)]


def test_query_shards_corpus_without_python_udfs(spark, sample_data):
    docs = sorted(read_dataset(sample_data, "documents"), key=lambda doc: doc["doc_id"])
    result_df = queries.balanced_shards(spark, sample_data).orderBy("doc_id")
    positions = [(row.shard, row.slot) for row in result_df.collect()]
    assert positions == list(
        compute_expected_shard_positions([doc["text"] for doc in docs], 24)
    )
    assert "Python" not in get_executed_plan(result_df)
