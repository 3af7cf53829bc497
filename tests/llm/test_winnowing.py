import pytest
import xxhash
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm.winnowing import CHARACTER_DELIMITER, Winnower, jaccard_similarity
from tests.comparing import get_executed_plan
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_text_df,
    add_conflicting_columns,
    words,
)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def compute_reference_fingerprints(tokens, ngram_size, window_size):
    """Compute rolling n-gram hashes and select the rightmost minimum in each window."""
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    rolling_hash, ngram_hashes = 0, []
    for n, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[n - ngram_size], ngram_size)
                if n >= ngram_size
                else 0
            )
        )
        if n >= min(ngram_size, len(token_hashes)) - 1:
            ngram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    window_starts = range(
        max(len(ngram_hashes) - window_size + 1, 1) if ngram_hashes else 0
    )
    positions = range(len(ngram_hashes))
    selected_positions = {
        min(positions[s : s + window_size], key=lambda i: (ngram_hashes[i], -i))
        for s in window_starts
    }
    return [
        (position, ngram_hashes[position]) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    ("winnower", "split"),
    [
        (Winnower(), words),
        (Winnower(1, 1), words),
        (Winnower(5, 4, CHARACTER_DELIMITER), list),
    ],
)
def test_fingerprints_match_reference_implementation(spark, winnower, split):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 30,
        "a " * 30,
        generate_text(1, 300, vocabulary=2),
        generate_text(2, 20_000),
    ]
    texts += [generate_text(3, count) for count in range(2, 14)]
    docs_df = add_conflicting_columns(make_text_df(spark, texts), "fingerprint", "hash")
    rows = winnower.with_fingerprints(docs_df).collect()
    assert [list(map(tuple, row.fingerprint)) for row in rows] == [
        compute_reference_fingerprints(
            split(text or ""), winnower.gram, winnower.window
        )
        for text in texts
    ]
    assert winnower.with_fingerprints(make_text_df(spark, [])).collect() == []


def test_shared_span_at_guarantee_threshold_is_detected_at_correct_offset(spark):
    winnower, texts = Winnower(), []
    for seed in range(100):
        shared_span = generate_text(seed, winnower.guarantee)
        texts += [
            f"{generate_text(f'{seed}/{prefix_len}', prefix_len)} {shared_span} {generate_text(prefix_len, 9)}"
            for prefix_len in (20, 27)
        ]
    fingerprints_df = winnower.with_fingerprints(make_text_df(spark, texts))
    rows = fingerprints_df.collect()
    for first, second in zip(rows[::2], rows[1::2], strict=True):
        assert {(p + 7, h) for p, h in first.fingerprint} & set(
            map(tuple, second.fingerprint)
        )
    assert not {"Exchange", "Python"} & set(get_executed_plan(fingerprints_df).split())


def test_jaccard_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 900)
    pairs = [
        (text, text),
        (None, ""),
        (text, f"{generate_text(1, 600)} {generate_text(2, 300)}"),
        (text, ""),
    ]
    fingerprint_cols = (Winnower().fingerprint(F.col(name)) for name in "ab")
    rows = (
        create_small_df(spark, pairs, "a string, b string")
        .select(jaccard_similarity(*fingerprint_cols))
        .collect()
    )
    assert [row[0] for row in rows] == [1, 1, pytest.approx(0.5, abs=0.05), 0]
