"""Batch tokenization for vocabularies that use the standard byte-level pre-tokenizer pattern.

Token ids are packed into one byte string of little-endian unsigned 32-bit integers, the format
that training jobs memory-map.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from farelane.llm.arrays import (
    WHITE_SPACE,
    to_binary_array,
    get_text_buffers,
    slice_by_text_size,
)
from farelane.llm.workers import release_memory_and_return

# Contractions, words, numbers, symbols and whitespace; each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
# Chunks are deduplicated within this many bytes of text before encoding.
CHUNK_DEDUP_BYTES = 32 << 20

_SPACE, _SIGN, _LETTER, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte in WHITE_SPACE
        else (
            _LETTER
            if chr(byte) in string.ascii_letters
            else _SIGN if 0x20 < byte < 0x7F else _OTHER
        )
    )
    for byte in range(256)
)


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices with their token ids, calling ``encode`` on the distinct chunks only.

    A chunk ends where whitespace follows non-whitespace, or a symbol follows a letter. No match of
    :data:`SPLIT_PATTERN` crosses such a boundary, so a text's token ids are the concatenation of
    its chunks' token ids.
    """
    row_slices = list(slice_by_text_size(texts))
    chunks, chunk_offsets = zip(
        *(_split_into_chunks(texts[rows]) for rows in row_slices), strict=True
    )
    dict_encoded = pa.chunked_array(
        release_memory_and_return(chunks)
    ).dictionary_encode()
    del chunks
    dict_encoded = release_memory_and_return(dict_encoded).combine_chunks()
    ids = encode(dict_encoded.dictionary.cast(pa.large_string()))
    start = 0
    for rows, offsets in zip(row_slices, chunk_offsets, strict=True):
        yield rows, concat_by_offsets(
            ids.take(dict_encoded.indices.slice(start, offsets[-1])), offsets
        )
        start += offsets[-1]


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive ``offsets``."""
    data, part_offsets = get_text_buffers(parts)
    return to_binary_array(data, part_offsets[offsets])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and each text's offsets into that array."""
    data, text_offsets = get_text_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] < byte_classes[:-1]) & (
        byte_classes[:-1] != _OTHER
    )
    # Two-byte characters from U+00C0 onward are never whitespace.
    is_boundary[2:-1] |= (
        (byte_classes[2:] == _SPACE) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, offsets).cast(pa.binary()), np.searchsorted(
        offsets, text_offsets
    )
