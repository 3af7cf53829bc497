import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm.arrays import (
    Words,
    lengths_to_offsets,
    compress,
    decompress,
    unique_with_inverse,
    stable_argsort,
    hash_spans,
    slice_by_text_size,
    hash_windows,
)
from tests.llm.builders import words

TEXTS_STRATEGY = st.lists(st.none() | st.text(" \t\n\x1c\xa0abé路"), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    tokenized = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert [word.decode() for word in tokenized.values.to_pylist()] == sum(
        map(words, texts), []
    )
    assert tokenized.counts().tolist() == [len(words(text)) for text in texts]


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_window_hashes_match_iff_words_match(letters, window_size):
    hashes = hash_windows(
        Words.of(pa.array([" ".join(letters)])).hashes(1)[0], window_size
    ).tolist()
    windows = [
        letters[i : i + window_size] for i in range(len(letters) - window_size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(-(2**63), 2**63 - 1))))
def test_compression_round_trip_preserves_columns(rows):
    columns = np.array(sorted(rows), np.int64).reshape(-1, 2).T
    dtypes = ("<u4", "<i8")
    assert np.array_equal(decompress(dtypes, compress(dtypes, *columns)), columns)


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_and_unique_match_numpy_even_when_only_low_bits_differ(numbers):
    values = np.array(numbers, np.int64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )


def test_span_hash_uses_every_byte_and_ignores_adjacent_bytes():
    spans = [bytes(length) for length in range(1, 40)]
    spans += [
        span[:n] + b"x" + span[n:] for span in spans for n in range(len(span) + 1)
    ]
    spans += spans[::-1]
    offsets = lengths_to_offsets([len(span) for span in spans])
    hashes = hash_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert (
        len(set(zip(hashes, spans, strict=True))) == len(set(hashes)) == len(set(spans))
    )


def test_slices_limit_bytes_and_rows_without_splitting_texts():
    texts = pa.array(["x" * 5000, *[None] * 20])
    spans = list(slice_by_text_size(texts, limit=1000))
    assert spans[0] == slice(0, 1)
    assert sum(span.stop - span.start for span in spans) == len(texts)
    assert max(span.stop - span.start for span in spans) <= 8
