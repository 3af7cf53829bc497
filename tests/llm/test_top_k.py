import math
import random

import pytest
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm import queries
from farelane.llm.top_k import quantize, top_k
from tests.builders import read_dataset
from tests.llm.builders import run_reference_sql, add_conflicting_columns


def compute_top_k_brute_force(query_ids, vectors, k):
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def run_top_k(spark, rows, k, **options):
    vectors_df = create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    vectors_df = add_conflicting_columns(vectors_df, "score", "rank", "slice")
    return sorted(map(tuple, top_k(vectors_df, vectors_df, k, **options).collect()))


@pytest.mark.parametrize(("session", "slices"), [("spark", 2), ("contrary_spark", 3)])
def test_ties_duplicates_and_ragged_vectors_match_brute_force_across_blocks(
    request, session, slices
):
    rng = random.Random(slices)
    embeddings = [
        [rng.randint(-3, 3) for _ in range(rng.choice([2, 7, 7]))] for _ in range(150)
    ]
    embeddings += [[2, 2, 2, 2, 2, 2, 2]] * 70 + [
        [0] * 7,
        [],
        [2**30 - 1, 5],
        [2**30 - 3, -1],
    ]
    rng.shuffle(embeddings)
    vectors = dict(enumerate(embeddings, start=-20))
    options = {
        "slices": slices,
        "head_length": 1,
        "query_block": 100,
        "vector_block": 60,
    }
    actual = run_top_k(
        request.getfixturevalue(session), list(vectors.items()), 4, **options
    )
    assert actual == list(compute_top_k_brute_force(vectors, vectors, 4))


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, -2]),
        (1, [1, -2]),
        (2, [-3, 1]),
        (3, None),
        (4, [1, None]),
        (None, [1, 1]),
    ]
    assert run_top_k(spark, [*rows, (5, [2**40])], 5) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert run_top_k(spark, [], 5) == []


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    values = [0.5, -0.001, None, math.nan, -math.inf, 1e30]
    df = create_small_df(spark, [(values,)], "embedding array<double>")
    assert df.select(quantize(F.col("embedding"))).first()[0] == [128, -1, *[None] * 4]


def test_query_matches_brute_force(spark, sample_data):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_dataset(sample_data, "embeddings")
    }
    expected = compute_top_k_brute_force(
        [n for n in vectors if n % 50 == 0], vectors, 5
    )
    actual = sorted(map(tuple, queries.nearest_vectors(spark, sample_data).collect()))
    assert (
        actual
        == list(expected)
        == run_reference_sql(queries.nearest_vectors, sample_data)
    )
