"""Vectorized helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, so that a slice of empty strings is also bounded.
ROW_BYTES = 128

WHITE_SPACE = b" \t\n\v\f\r"
_WORD_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))

# The two multipliers of the SplitMix64 generator.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose weight, excluding the last element, is at most ``limit``."""
    bins = (np.cumsum(weights) - weights) // limit
    return (
        slice(*bounds) for bounds in pairwise([*run_starts(bins).tolist(), len(bins)])
    )


def slice_by_text_size(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any individual text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"], limit):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size is at most ``limit`` bytes."""
    buffer: list[pa.RecordBatch] = []

    def flush() -> list[pa.RecordBatch]:
        combined = (
            pa.Table.from_batches(buffer).combine_chunks().to_batches()
            if buffer
            else []
        )
        buffer.clear()
        return combined

    buffered_bytes = 0
    for batch in batches:
        if buffered_bytes + batch.nbytes > limit:
            yield from flush()
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield from flush()


def get_text_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the slices of ``data`` between consecutive ``offsets`` as an Arrow binary array."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one array.

    Attributes:
        values: each word's bytes.
        starts, ends: each word's byte offsets in the concatenated texts.
        bounds: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, byte_classes: bytes = _WORD_CLASSES
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes of one class; class 0 marks delimiters."""
        data, text_offsets = get_text_buffers(texts)
        in_word, starts, ends = find_word_spans(data, text_offsets, byte_classes)
        values = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        return cls(values, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, lanes: int) -> np.ndarray:
        """Return one or two rows of independent 64-bit hashes, with a column for each word."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, unique_words)), "<u8"
        )
        return digests.reshape(-1, 2).T[:lanes].take(encoded.indices.to_numpy(), axis=1)


def find_word_spans(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, ...]:
    """Return a mask of the bytes inside words, and each word's start and end offsets."""
    class_ids = np.frombuffer(
        b"\0" + data.tobytes().translate(byte_classes) + b"\0", np.uint8
    )
    in_word = class_ids != 0
    is_boundary = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    return (
        in_word[1:-1],
        np.flatnonzero(is_boundary & in_word[1:]),
        np.flatnonzero(is_boundary & in_word[:-1]),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span's full content, read in 8-byte blocks."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        hashes = blocks[positions]
        hashes &= _BYTE_MASKS.take(remaining_bytes, mode="clip")
        hashes = _mix64(hashes)
        hashes += remaining_bytes.view(np.uint64) * _SPLITMIX_MULTIPLIERS[0]
        return _mix64(hashes)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = lengths_to_offsets(tail_counts)
    positions = (starts[long_spans] + 8 * (1 - offsets[:-1])).repeat(
        tail_counts
    ) + 8 * np.arange(offsets[-1])
    tail_hashes = hash_blocks(
        positions, ends[long_spans].repeat(tail_counts) - positions
    )
    hashes[long_spans] = _mix64(
        hashes[long_spans] + np.add.reduceat(tail_hashes, offsets[:-1])
    )
    return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` columns by repeatedly doubling the width."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        combined = hashes[..., :-step] * _SPLITMIX_MULTIPLIERS[0]
        combined ^= combined >> np.uint64(31)
        combined *= _SPLITMIX_MULTIPLIERS[1]
        combined += hashes[..., step:]
        hashes, width = combined, width + step
    return hashes


def run_starts(values: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all the given columns."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    for column in other_columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit integers.

    Each value's high bits are packed with its index and sorted in place, which is several times
    faster than an indirect sort. Falls back to ``np.argsort`` if the high bits are not enough.
    """
    unused_bits = (
        63 - int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
    )
    index_mask = (1 << len(values).bit_length()) - 1
    order = values << unused_bits
    order &= ~index_mask
    order |= np.arange(len(values))
    order.sort()
    order &= index_mask
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        return order[np.argsort(sorted_values, kind="stable")]
    return order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit integers and each input value's index among them."""
    order = stable_argsort(values)
    starts = run_starts(values[order])
    inverse = np.empty(len(values), np.uint32)
    inverse[order] = np.arange(len(starts), dtype=np.uint32).repeat(
        run_lengths(starts, len(values))
    )
    return values[order[starts]], inverse


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts``; the last run stops at ``end``."""
    lengths = np.append(starts[1:], end)[: len(starts)]
    lengths -= starts
    return lengths


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative label with its indices, in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise([*run_starts(labels[order]).tolist(), len(order)]):
        yield int(labels[order[start]]), order[start:stop]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value of each query key in ascending ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def compress(
    dtypes: Sequence[str], sorted_column: np.ndarray, *other_columns: np.ndarray
) -> bytes:
    """Compress equal-length integer columns into a shuffle blob several times smaller than rows.

    The first column, in ascending order, is delta-encoded. Each column is split into byte planes
    so that bytes of equal significance are stored together.
    """
    planes = [
        column.astype(dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T.tobytes()
        for column, dtype in zip(
            [np.diff(sorted_column, prepend=0), *other_columns], dtypes, strict=True
        )
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    # Flush each column's planes as a separate block so that they get their own entropy coding.
    blocks = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join(blocks) + stream.flush()


def decompress(dtypes: Sequence[str], blob: bytes) -> list[np.ndarray]:
    """Decode a blob from :func:`compress` into 64-bit integer columns."""
    widths = [np.dtype(dtype).itemsize for dtype in dtypes]
    content = np.frombuffer(zstandard.decompress(blob), np.uint8)
    planes = np.split(content.reshape(sum(widths), -1), np.cumsum(widths)[:-1])
    deltas, *other_columns = (
        plane.T.flatten().view(dtype).astype(np.int64)
        for plane, dtype in zip(planes, dtypes, strict=True)
    )
    return [np.cumsum(deltas), *other_columns]
