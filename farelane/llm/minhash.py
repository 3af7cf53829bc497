"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010).

A signature is a list of chunks. Each chunk is a 64-bit integer with five 12-bit digits, and each
digit is derived from the minimum of one hash function over the set. The probability that two sets
match on a digit is approximately their Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.llm.arrays import Words, slice_by_text_size, hash_windows
from farelane.llm.workers import release_memory_and_return

DIGITS_PER_CHUNK = 5
DIGIT_BITS = 12

_KEY_BITS = (DIGITS_PER_CHUNK - 1) * DIGIT_BITS
_SHIFTS = range(0, DIGITS_PER_CHUNK * DIGIT_BITS, DIGIT_BITS)
_TOP_BITS = sum(1 << (shift + DIGIT_BITS - 1) for shift in _SHIFTS)
_LOWER_BITS = (1 << DIGITS_PER_CHUNK * DIGIT_BITS) - 1 - _TOP_BITS
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSimilarity:
    """The near-duplicate criterion and the MinHash signatures used to find candidate pairs.

    Attributes:
        shingle_words: the number of words per shingle. A shorter text is a single shingle.
        percent: the minimum Jaccard similarity of the two shingle sets, as a percentage.
        chunks: the signature length. With 24, a pair with exactly 75% similarity exceeds
            :attr:`max_distance` with probability 1 in 4,000, and one with 80%, 1 in 2 million.
            Similarities below about 70% need a different index.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 24

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees some chunk differs in at most one digit."""
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        for span in slice_by_text_size(texts):
            yield from self._sets_of(Words.of(pc.ascii_lower(texts[span])))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set as an array of chunks."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(self._seeds), ~np.uint32(0))
        multipliers = self._seeds.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        digits = ((min_hashes * self._seeds) >> np.uint64(64 - DIGIT_BITS)).view(
            np.int64
        )
        return (digits.reshape(self.chunks, -1) << np.array(_SHIFTS)).sum(axis=1)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full shingle sets are non-empty and meet the Jaccard threshold."""
        if not len(left) or not len(right):
            return False
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _sets_of(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the shingle sets of one slice of texts, freeing its arrays before the next slice."""
        hashes = release_memory_and_return(words.hashes(lanes=1))[0]
        shingles = hash_windows(hashes, self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.shingle_words:
                yield hash_windows(hashes[start:stop], stop - start)
            else:
                text_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                yield text_shingles[
                    np.append(True, text_shingles[1:] != text_shingles[:-1])
                ]

    @cached_property
    def _seeds(self) -> np.ndarray:
        """An odd multiplier for each hash function."""
        hash_indices = range(self.chunks * DIGITS_PER_CHUNK)
        return np.array(
            [xxhash.xxh3_64_intdigest(b"", n) | 1 for n in hash_indices], np.uint64
        )


def lsh_keys(chunk_index: Column, chunk: Column) -> Column:
    """Return a chunk's LSH keys, each omitting one digit and prefixed with its hash table id.

    Two chunks share a key if and only if they differ in at most one digit.
    """
    keys = []
    for digit_index, shift in enumerate(_SHIFTS):
        table_id = (chunk_index * DIGITS_PER_CHUNK + digit_index).cast("bigint")
        high_bits = F.shiftleft(F.shiftright(chunk, shift + DIGIT_BITS), shift)
        keys.append(
            F.shiftleft(table_id, _KEY_BITS)
            + high_bits
            + chunk.bitwiseAND((1 << shift) - 1)
        )
    return F.array(*keys)


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the digits in which two signatures differ."""

    def count_mismatches(a: Column, b: Column) -> Column:
        xor = a.bitwiseXOR(b)
        mismatch_bits = (xor.bitwiseAND(_LOWER_BITS) + _LOWER_BITS).bitwiseOR(xor)
        return F.bit_count(mismatch_bits.bitwiseAND(_TOP_BITS))

    return F.aggregate(
        F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
    )


def is_first_collision(
    keys: np.ndarray, signature_xors: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return indices of pairs within ``max_distance`` that collide in no table before their key's.

    Similar signatures share many keys, so this deduplicates pairs by assigning each to one bucket.
    Each pair is given as the XOR of its signatures.
    """
    mismatch_bits = ((signature_xors & _LOWER_BITS) + _LOWER_BITS) | signature_xors
    mismatches = np.bitwise_count(mismatch_bits & _TOP_BITS)
    candidates = np.flatnonzero(mismatches.sum(axis=1) <= max_distance)
    chunk_indices, digit_indices = np.divmod(
        keys[candidates] >> _KEY_BITS, DIGITS_PER_CHUNK
    )
    is_first_matching_chunk = (mismatches[candidates] <= 1).argmax(
        axis=1
    ) == chunk_indices
    return candidates[
        is_first_matching_chunk
        & ((digit_indices == 0) | (mismatches[candidates, chunk_indices] == 1))
    ]
