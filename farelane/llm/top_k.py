"""Exact inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m slices. For a query, each slice has a list of partial scores, and a
vector's score is the sum of its entries in all lists.

1. The top entries of every list are collected and fully scored. The k-th best of those scores is a
   threshold that every true result meets.
2. A sum of m entries meets the threshold only if one of them is at least threshold / m. That
   cutoff is sent to all lists, which return the entries at or above it.
3. The candidates' remaining entries are looked up. Candidates that meet the threshold are ranked.

Lists are never materialized. Each task computes its part of all lists for one block of queries and
one block of vectors, so the lookups are local and only a few rows per query are shuffled.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farelane.operators.joins import Lookup
from farelane.shipping import ship_library
from farelane.workspace import materialize_with_metrics

# With squared norms below this limit, inner products cannot overflow 64 bits.
_MAX_SQUARED_NORM = float(1 << 61)
_MAX_EXACT_DOUBLE_INT = 1 << 53
# A threshold is a score ("bar") and its vector's id ("holder"), which wins ties against larger ids.
_NO_THRESHOLD = {"bar": -(1 << 62), "holder": 0}
_QUERY_BATCH_SIZE = 64
_ENTRY_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Returns a boolean mask over a matrix of partial scores, given its queries and vector ids.
_Selector = Callable[[np.ndarray, pa.Table, np.ndarray], np.ndarray]


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null for one that is not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    slices: int = 2,
    head_length: int = 32,
    query_block: int = 2048,
    vector_block: int = 16384,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top k.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers; other columns are
    ignored. A query is not matched with its own id, and ties go to the smaller id. A query with
    fewer than k candidates returns all of them, and one with no candidates returns no rows.

    Shorter vectors are zero-padded. A row is dropped if its id, its vector or a component is null,
    or if its norm is too large for 64-bit scores. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.

    Args:
        head_length: entries collected from each list to set the threshold; more make it tighter.
        query_block, vector_block: approximate number of queries and vectors a task holds at a time.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1")
    ship_library(vectors.sparkSession)
    queries_df, query_blocks = _materialize_and_count_blocks(
        _clean_vectors(queries).toDF("query_id", "query"), query_block
    )
    vectors_df, vector_blocks = _materialize_and_count_blocks(
        _limit_duplicate_vectors(_clean_vectors(vectors), k + 1), vector_block
    )
    scan = partial(_scan_lists, vectors_df, slices, query_blocks, vector_blocks)

    no_threshold_df = queries_df.withColumns(
        {name: F.lit(value) for name, value in _NO_THRESHOLD.items()}
    )
    initial_candidates = scan(
        no_threshold_df, partial(_select_top_scores, max(head_length, k + 1))
    )
    kth_best = (
        _take_top_ranked(initial_candidates, k)
        .filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
    )
    thresholds = Lookup(kth_best.toDF("query_id", "bar", "holder"), ["query_id"])

    candidates = scan(
        thresholds.join(queries_df, "left").fillna(_NO_THRESHOLD),
        partial(_select_by_threshold, slices),
    )
    return _take_top_ranked(candidates, k).select("query_id", "rank", "vec_id", "score")


def _materialize_and_count_blocks(
    df: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the number of blocks it needs."""
    df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return df, max(math.ceil(metrics["rows"] / block_size), 1)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, as they always outrank the rest.

    Spark also applies this window limit before the shuffle, so no task receives all duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= max_copies)
        .drop("place")
    )


def _take_top_ranked(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _scan_lists(
    vectors: DataFrame,
    slices: int,
    query_blocks: int,
    vector_blocks: int,
    queries: DataFrame,
    select: _Selector,
) -> DataFrame:
    """Cogroup every query block with every vector block and score the selected candidates."""

    def group_by_tile(
        df: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64(key), F.lit(block_counts[block_col])).cast("int"),
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return bucketed_df.withColumn(other_block_col, other_block_ids).groupBy(
            *block_counts
        )

    def scan(asked: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _scan_tile(asked, vector_table.sort_by("vec_id"), slices, select)

    block_counts = {"query_block": query_blocks, "vector_block": vector_blocks}
    query_tiles = group_by_tile(queries, "query_id", "query_block", "vector_block")
    vector_tiles = group_by_tile(vectors, "vec_id", "vector_block", "query_block")
    return query_tiles.cogroup(vector_tiles).applyInArrow(scan, _ENTRY_SCHEMA)


def _scan_tile(
    asked: pa.Table, vector_table: pa.Table, slices: int, select: _Selector
) -> pa.Table:
    """Fully score the vectors selected from any list and return those that meet the threshold."""
    query_ids, thresholds, tiebreak_ids = (
        asked[name].to_numpy() for name in ("query_id", *_NO_THRESHOLD)
    )
    vec_ids = vector_table["vec_id"].to_numpy()
    left, right = _to_matrix(asked["query"]), _to_matrix(vector_table["vector"])
    num_dims = min(left.shape[1], right.shape[1])
    if (
        int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * num_dims
        < _MAX_EXACT_DOUBLE_INT
    ):
        left, right = left.astype(np.float64), right.astype(np.float64)
    dim_slices = [
        slice(num_dims * i // slices, num_dims * (i + 1) // slices)
        for i in range(slices)
    ]

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(asked) if len(vector_table) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        partial_scores = [
            (left[batch, dims] @ right[:, dims].T).astype(np.int64)
            for dims in dim_slices
        ]
        rows, columns = np.any(
            [select(part, asked[batch], vec_ids) for part in partial_scores], 0
        ).nonzero()
        scores = sum(part[rows, columns] for part in partial_scores)
        ids = vec_ids[columns]
        rows += start
        is_candidate = (scores >= thresholds[rows] + (ids > tiebreak_ids[rows])) & (
            ids != query_ids[rows]
        )
        results.append(np.stack([query_ids[rows], ids, scores])[:, is_candidate])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _select_top_scores(
    length: int, scores: np.ndarray, _: pa.Table, vec_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of each row's top ``length`` scores; ties go to the leftmost (smallest) ids."""
    cutoff_index = max(len(vec_ids) - length, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = length - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _select_by_threshold(
    slices: int, scores: np.ndarray, asked: pa.Table, vec_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the partial scores that meet the per-slice threshold.

    Ids above the tiebreak id must exceed the threshold, so losing ties are not collected.
    """
    thresholds, tiebreak_ids = (
        asked[name].to_numpy()[:, None] for name in ("bar", "holder")
    )
    return scores > np.where(
        vec_ids > tiebreak_ids, thresholds // slices, (thresholds - 1) // slices
    )
