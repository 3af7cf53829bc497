"""Pack tokenized documents into training sequences, splitting only those too long to fit."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from farelane.llm import bin_completion
from farelane.llm.arrays import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    coalesce_batches,
    get_text_buffers,
    slice_by_text_size,
)
from farelane.llm.corpus import text_or_empty
from farelane.llm.repeats import find_hot_keys
from farelane.llm.tokens import ID_TYPE, CHUNK_DEDUP_BYTES, encode_by_chunks
from farelane.llm.workers import use_small_batches, tidy
from farelane.shipping import ship_library
from farelane.workspace import materialize_with_metrics

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 1 << 14


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append the separator id, and split it to fit ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``. Only the first piece can be short, so the document's end keeps its context.

    A null text is treated as empty and produces one piece containing only the separator. Special
    token strings are encoded as ordinary text. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.

    Args:
        tokenizer_path: path on the driver to a tokenizer file in the ``tokenizers`` format.
    """
    ship_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    @tidy
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(definition.value)
        for batch in split_batches(
            coalesce_batches(batches, CHUNK_DEDUP_BYTES), CHUNK_DEDUP_BYTES
        ):
            for span, token_ids in _tokenize_in_batches(batch["text"], tokenizer):
                yield _split_into_pieces(
                    batch["doc_id"][span], token_ids, capacity, separator_id
                )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    piece_schema = "piece int, start bigint, length bigint, token_ids binary"
    return texts.mapInArrow(
        tokenize_partition, f"doc_id {texts.dtypes[0][1]}, {piece_schema}"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 4096,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned by ``doc_id``, ``piece`` and ``length`` into pools of about
    ``pool_size``. Each pool is thus a representative sample of the lengths, and is packed by bin
    completion in one task. Partitioning costs less than one extra sequence per pool.

    Every ``length`` must be at most ``capacity``; null is treated as 0. Pieces of equal length
    are assigned in id order, so the result does not depend on the input partitioning. The exception
    is rows with the same id, piece and length, such as duplicates, which are salted by input
    position and packed separately. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.

    Args:
        steps_per_piece: search budget per piece. The result is never worse than best-fit.
    """
    ship_library(pieces.sparkSession)
    with use_small_batches(pieces.sparkSession):
        pooled, n_pools = _assign_pools(pieces.drop("sequence_id", "offset"), pool_size)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = pool.select(["doc_id", "piece"]).append_column(
            "row", [np.arange(len(pool))]
        )
        row_indices = sort_keys.sort_by(
            [("doc_id", "descending"), ("piece", "descending")]
        )["row"].to_pylist()
        lengths = pool["length"].fill_null(0).to_pylist()
        bin_ids, offsets = _assign_bins(
            row_indices, lengths, capacity, steps_per_piece * len(pool)
        )
        pool_id = pool["sequence_id"][0].as_py()
        packed = pool.drop_columns("sequence_id")
        packed = packed.append_column("sequence_id", [pool_id + bin_ids * n_pools])
        return packed.append_column("offset", [offsets])

    schema = StructType(pooled.schema.fields[:]).add("offset", "long")
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``token_ids``, ``doc_ids``, ``offsets``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "members.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _assign_pools(pieces: DataFrame, pool_size: int) -> tuple[DataFrame, int]:
    """Return the pieces with their pool id in ``sequence_id``, and the number of pools.

    Temporary columns reuse the output column names to avoid collisions with input columns.
    """
    piece_hash = F.xxhash64("doc_id", "piece", "length").alias("sequence_id")
    row_id = F.monotonically_increasing_id().alias("offset")
    hashed, metrics = materialize_with_metrics(
        pieces.select("*", piece_hash, row_id), rows=F.count("*")
    )
    n_pools = max(math.ceil(metrics["rows"] / pool_size), 1)

    hot_keys = find_hot_keys(hashed, "sequence_id")
    if hot_keys.row_count:
        salted = hot_keys.join(hashed, "semi").withColumn(
            "sequence_id", F.xxhash64("offset")
        )
        hashed = hot_keys.join(hashed, "anti").union(salted).to(hashed.schema)
    pool_id = F.pmod("sequence_id", F.lit(n_pools))
    return hashed.withColumn("sequence_id", pool_id).drop("offset"), n_pools


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer once per worker, with parallelism disabled because a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokenize_in_batches(
    texts: pa.Array, tokenizer: Tokenizer
) -> Iterator[tuple[slice, pa.Array]]:
    pre_tokenizer = tokenizer.pre_tokenizer
    encode = partial(_encode, tokenizer)
    follows_split_pattern = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if follows_split_pattern:
        return encode_by_chunks(texts, encode)
    return ((span, encode(texts[span])) for span in slice_by_text_size(texts))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode texts independently, batched as words of one pretokenized input to reduce calls."""
    parts = []
    for span in slice_by_text_size(texts, _ENCODE_BATCH_BYTES):
        strings = texts[span].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
        parts.append(
            to_binary_array(
                np.array(encoding.ids, ID_TYPE), lengths_to_offsets(token_counts)
            )
        )
    return pa.chunked_array(parts, pa.large_binary()).combine_chunks()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, separator_id: int
) -> pa.RecordBatch:
    data, offsets = get_text_buffers(token_ids)
    offsets = offsets // ID_TYPE.itemsize
    tokens = np.insert(data.view(ID_TYPE), offsets[1:], separator_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "token_ids": to_binary_array(tokens, lengths_to_offsets(ends - starts)).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _assign_bins(
    row_indices: list[int], lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bin and offset. Zero-length rows get bin 0 and offset 0."""
    if not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"a piece's length must be from 0 to {capacity}")
    rows_by_length = defaultdict(list)
    for row in row_indices:
        rows_by_length[lengths[row]].append(row)
    bin_ids, offsets = np.zeros((2, len(row_indices)), np.int64)
    for bin_id, sizes in enumerate(
        bin_completion.pack([n for n in lengths if n], capacity, max_steps)
    ):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            bin_ids[row], offsets[row] = bin_id, offset
            offset += size
    return bin_ids, offsets
