"""An open vocabulary for n-gram models: each token's id is a hash of its bytes."""

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.llm.arrays import (
    WHITE_SPACE,
    hash_spans,
    get_text_buffers,
    find_word_spans,
)
from farelane.llm.corpus import text_or_empty

# Begin- and end-of-text markers. Real tokens never contain a space, so these stay distinct.
BEGIN, END = (xxhash.xxh3_64_intdigest(marker) >> 1 for marker in (b" begin", b" end"))

# A token is a run of ASCII punctuation or a run of any other non-whitespace bytes.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of case-sensitive 64-bit token ids and the token count of each text."""
    data, offsets = get_text_buffers(texts)
    _, starts, ends = find_word_spans(data, offsets, _BYTE_CLASSES)
    return hash_spans(data, starts, ends).view(np.int64), np.diff(
        np.searchsorted(starts, offsets)
    )


def text_fold_id() -> Column:
    """Return fold 0 or 1 from a hash of ``text``, so that exact duplicates share a fold."""
    return F.pmod(F.xxhash64(text_or_empty()), F.lit(2))
