import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm import minhash, queries
from farelane.llm.minhash import MinHashSimilarity
from farelane.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import read_dataset
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_duplicate_docs_df,
    mutate_text,
    generate_text,
    run_reference_sql,
    make_text_df,
    add_conflicting_columns,
    words,
)


def find_groups_brute_force(texts):
    """Group texts by the exact Jaccard similarity of every pair that shares a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = words((text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, 1) if tokens else 0)
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if group_ids[a] != group_ids[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n) for n in shingle_sets
    ]


@pytest.mark.parametrize(
    ("session", "task_shingles"), [("spark", 10**6), ("contrary_spark", 20_000)]
)
def test_chains_clusters_and_borderline_pairs_match_brute_force(
    request, session, task_shingles
):
    chain_words = generate_text("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(mutate_text(generate_text("cloud", 150), seed, 3) for seed in range(70)),
        *(mutate_text(generate_text("tight", 300), seed, 1) for seed in range(60)),
        *(
            generate_text(seed, count)
            for seed in range(20)
            for count in (34, 44 + seed % 2)
        ),
        *["Few Words", "few  words", "ÄB", "äb", "same " * 9, "same " * 5] * 3,
        generate_text("long", 30_000),
        mutate_text(generate_text("long", 30_000), 1, 500),
    ]
    random.Random(4).shuffle(texts)
    docs_df = make_text_df(request.getfixturevalue(session), texts).coalesce(2)
    actual = find_near_duplicate_groups(docs_df, task_shingles=task_shingles).collect()
    assert sorted(map(tuple, actual)) == find_groups_brute_force(dict(enumerate(texts)))


def test_thousands_of_near_duplicates_form_one_group(spark):
    texts = [f"{generate_text(1, 60)} tail{n}" for n in range(3000)]
    groups_df = find_near_duplicate_groups(
        make_text_df(spark, [*texts, generate_text(2, 60)]).coalesce(2)
    )
    assert dict(groups_df.groupBy("component_id").count().collect()) == {
        0: 3000,
        3000: 1,
    }


def test_heavily_duplicated_similar_rows_form_one_group(spark):
    duplicate_dfs = [
        make_duplicate_docs_df(spark, n, f"{generate_text(1, 20)} tail{n}", 30_000)
        for n in (5, 6)
    ]
    docs_df = (
        make_text_df(spark, [generate_text(2, 20)])
        .union(duplicate_dfs[0])
        .union(duplicate_dfs[1])
    )
    counts_df = (
        find_near_duplicate_groups(docs_df).groupBy("doc_id", "component_id").count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (0, 0, 1),
        (5, 5, 30_000),
        (6, 5, 30_000),
    ]


def test_signatures_within_max_distance_are_paired_in_exactly_one_lsh_bucket(spark):
    rng = np.random.default_rng(5)
    similarity = MinHashSimilarity()
    base = rng.integers(0, 2**60, similarity.chunks)
    variants = []
    for closest_chunk in range(similarity.chunks):
        diff_positions = [
            rng.permutation(5)[: 1 if n == closest_chunk else 2]
            for n in range(similarity.chunks)
        ]
        variants.append(
            base
            ^ [
                (rng.integers(1, 4096, len(positions)) << 12 * positions).sum()
                for positions in diff_positions
            ]
        )
    variants.append(base)

    def build_lsh_keys(col_name):
        return F.flatten(
            F.transform(col_name, lambda chunk, n: minhash.lsh_keys(n, chunk))
        )

    rows = [(base.tolist(), variant.tolist()) for variant in variants]
    pairs_df = create_small_df(spark, rows, "a array<bigint>, b array<bigint>")
    result_df = pairs_df.select(
        minhash.hamming_distance(pairs_df.a, pairs_df.b),
        F.array_intersect(build_lsh_keys("a"), build_lsh_keys("b")),
    )
    for variant, (distance, shared_keys) in zip(
        variants, result_df.collect(), strict=True
    ):
        assert distance == (0 if variant is base else similarity.max_distance)
        differences = np.tile(base ^ variant, (len(shared_keys), 1))
        assert (
            len(
                minhash.is_first_collision(np.array(shared_keys), differences, distance)
            )
            == 1
        )


def test_signature_distances_follow_binomial_distribution_at_threshold():
    similarity = MinHashSimilarity()
    texts = pa.array(
        [generate_text(seed, count) for seed in range(1000) for count in (34, 44)]
    )
    signatures = np.array(
        list(map(similarity.signature, similarity.shingle_sets(texts)))
    )
    digits = (signatures[::2] ^ signatures[1::2])[..., None] >> np.arange(
        0, 60, 12
    ) & 4095
    distances = (digits > 0).sum(axis=(1, 2))
    assert distances.mean() == pytest.approx(30, abs=0.6)
    assert distances.std() == pytest.approx(4.74, abs=0.4)


def test_drop_near_duplicates_preserves_columns_identical_rows_and_nulls(spark):
    texts = ["a b", "a b", "A b", "a b", None, None]
    ids = [1, 1, 2, None, 3, 4]
    docs_df = add_conflicting_columns(
        make_text_df(spark, texts, ids), "kept", "row", "signature"
    )
    deduped_df = drop_near_duplicates(docs_df.select(docs_df.columns[::-1]))
    assert deduped_df.columns == docs_df.columns[::-1]
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        4,
    ]


def test_query_matches_brute_force(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_dataset(sample_data, "documents")
    }
    actual = queries.near_duplicate_groups(spark, sample_data).collect()
    assert sorted(map(tuple, actual)) == find_groups_brute_force(texts)
    assert sorted(map(tuple, actual)) == run_reference_sql(
        queries.near_duplicate_groups, sample_data
    )
