"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Every token is identified by its hash. Counts are sharded by a pair of adjacent tokens, so frequent
words do not cause skew. Per-token statistics are kept in a separate table and joined in.

A text's probability is that of the same number of unseen words, times a factor for each of its
unigrams, bigrams and trigrams found in the model. Scoring is therefore a join. Each block of
documents sends its per-document n-gram counts to the matching shards, and each shard returns its
partial log probability for every document. The texts themselves are not shuffled. Hot shards are
replicated, and each replica is called a lane. Hashes do not compress, so large inputs are scored in
several rounds, each of which shuffles only the data for a subset of the shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.frames import create_small_df, union_by_name
from farelane.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    compress,
    decompress,
    group_indices_by_label,
    lookup_sorted,
    unique_with_inverse,
    run_lengths,
    run_starts,
    stable_argsort,
    unique_with_counts,
    hash_windows,
)
from farelane.llm.corpus import text_digest, text_or_empty
from farelane.llm.vocabulary import BEGIN, END, encode, text_fold_id
from farelane.llm.workers import release_memory_and_return, tidy
from farelane.operators.joins import Lookup
from farelane.session import shuffle_partitions
from farelane.shipping import ship_library
from farelane.workspace import materialize, materialized

# The lowest bit of a token's id is its fold, so the folds have no n-gram in common.
_NUM_FOLDS = 2
_BYTES_PER_TOKEN = 6
# Exceed this only when the model size requires it: more shards make each block's messages small.
_PARALLELISM_SHARDS = 24
# Capped because every round tokenizes the documents again.
_MAX_ROUNDS = 4
# Discounts for counts of 1, 2 and 3+ when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Packed values are large, unique and already compressed. Parquet would put 100 in a page, and its
# codecs hold off-heap buffers the size of their largest page until the executor exits.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# A dictionary of token ids, then each trigram's second, third and first token index and its count.
_TOKEN_TYPES = ("<i8",)
_COUNT_TYPES = ("<u4", "<u4", "<u4", "<u8")
_COUNT_SCHEMA = "fold bigint, shard bigint, traffic bigint, tokens binary, cells binary"
# A token's continuation count; for bigrams it starts, the total and the number with count 1, 2, 3+.
_STATISTICS = ("preceders", "total", "ones", "twos", "more")
_STATISTIC_TYPES = ("<i8",) * len(_STATISTICS)
_TABLE_TYPES = (*_TOKEN_TYPES, *_STATISTIC_TYPES)
# Token statistics are summed in the token's home partition. A null shard marks its full table.
_STATISTIC_SCHEMA = "fold bigint, shard bigint, home bigint, statistics binary"
_MODEL_SCHEMA = "fold bigint, tokens binary, cells binary, statistics binary"
_COUNT_OF_COUNTS_SCHEMA = "n bigint, fold bigint, times bigint, grams bigint"
# Trigram entries: context key, trigram key, count and suffix probability (as float bits).
# Unigram and bigram entries: key, an unused field, count 0 and factor.
_ENTRY_TYPES = ("<i8", "<i8", "<u8", "<u4")
_ENTRY_SCHEMA = "shard int, cells binary"
# An n-gram's key, the document's row index in its block, and the n-gram's count in that document.
_REQUEST_TYPES = ("<i8", "<u2", "<u4")
# A row index and its partial log probability. Fixed-point units make sums order-independent.
_RESPONSE_TYPES = ("<u2", "<i8")
_UNITS_PER_NAT = 1 << 16
_RESPONSES_PER_BATCH = 256

# A message holds either a payload (cells) or, once per block, the document metadata (roster).
_DOC_METADATA_SCHEMA = (
    "doc_id bigint, lang string, digest binary, fold bigint, n_tokens bigint"
)
_MESSAGE_SCHEMA = (
    f"block bigint, cells binary, roster array<struct<{_DOC_METADATA_SCHEMA}>>"
)
_PASSTHROUGH_FIELDS = {
    "doc_id": pa.int64(),
    "lang": pa.string(),
    "digest": pa.binary(),
    "fold": pa.int64(),
}
_DOC_METADATA_TYPE = pa.list_(
    pa.struct({**_PASSTHROUGH_FIELDS, "n_tokens": pa.int64()})
)
_MESSAGE_FIELDS = pa.schema(
    {"block": pa.int64(), "cells": pa.binary(), "roster": _DOC_METADATA_TYPE}
)


@dataclass(frozen=True)
class TrigramModel:
    """Trigram counts and token statistics in shared storage, with their smoothing parameters.

    A shard's counts are stored with its token statistics to avoid a join in every scoring round.
    """

    counts: DataFrame
    tokens: DataFrame
    smoothing: "_Smoothing"
    lanes: np.ndarray
    cross_fitted: bool

    @classmethod
    def train(
        cls,
        trusted_docs: DataFrame,
        cross_fit: bool = False,
        tokens_per_shard: int = 2_000_000,
    ) -> "TrigramModel":
        """Train on each row's full ``text``. Nulls count as empty; no text gives a uniform model.

        Args:
            cross_fit: split the texts into two folds by hash and score each text with the other
                fold's counts. This prevents leakage from a document or its exact duplicates.
            tokens_per_shard: approximate number of training tokens per shard, and so per task.
        """
        spark = trusted_docs.sparkSession
        ship_library(spark)
        texts = trusted_docs.select(
            text_or_empty().alias("text"), _fold_id(cross_fit).alias("fold")
        )
        total_bytes = _total_text_bytes(texts)
        min_shards = (
            math.ceil(total_bytes / _BYTES_PER_TOKEN / tokens_per_shard / _MAX_ROUNDS)
            * _MAX_ROUNDS
        )
        num_shards = max(
            min_shards, min(shuffle_partitions(spark), _PARALLELISM_SHARDS)
        )

        @tidy
        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_count_block(block, num_shards) for block in split_batches(batches))

        partial_counts = texts.mapInArrow(count_trigrams, _COUNT_SCHEMA).groupBy(
            "fold", "shard"
        )
        merged = partial_counts.applyInArrow(
            lambda parts: release_memory_and_return(_merge_counts(parts)), _COUNT_SCHEMA
        )
        with materialized(merged, _PACKED_WRITE_OPTIONS) as counts_by_suffix:
            traffic = np.zeros(num_shards)
            for shard, shard_traffic in counts_by_suffix.select(
                "shard", "traffic"
            ).collect():
                traffic[shard] += shard_traffic
            counts, tokens = _materialize_model_tables(
                counts_by_suffix, num_shards, cross_fit
            )
        mean_traffic = max(traffic.sum(), 1) / num_shards
        lane_counts = np.maximum(np.rint(traffic / mean_traffic), 1).astype(np.int64)
        return cls(
            counts, tokens, _Smoothing.of(counts, tokens), lane_counts, cross_fit
        )

    def perplexities(self, docs: DataFrame, turn_bytes: int = 96 << 20) -> DataFrame:
        """Return each row's ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity``.

        The end-of-text marker is also predicted, so null and empty texts have a perplexity too.
        An out-of-vocabulary word gets only the uniform backoff probability.

        Args:
            turn_bytes: bytes of text per scoring round. The round count does not affect results.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.col("lang").cast("string"),
            text_or_empty().alias("text"),
            text_digest().alias("digest"),
            ((1 - _fold_id(True)) if self.cross_fitted else _fold_id(False)).alias(
                "fold"
            ),
        )
        num_rounds = min(math.ceil(_total_text_bytes(texts) / turn_bytes), _MAX_ROUNDS)
        if num_rounds == 1:
            scored = self._ask(texts, F.lit(True), self.lanes)
        else:
            fold_filters = _fold_filters(self.cross_fitted)
            round_scores = []
            for round_index in range(num_rounds):
                lane_counts = np.where(
                    np.arange(len(self.lanes)) % num_rounds == round_index,
                    self.lanes,
                    0,
                )
                round_scores.append(
                    union_by_name(
                        *(
                            materialize(self._ask(texts, f, lane_counts))
                            for f in fold_filters
                        )
                    )
                )
            partial_scores = union_by_name(
                *(df.select("digest", "units").distinct() for df in round_scores)
            )
            total_scores = Lookup(
                partial_scores.groupBy("digest").agg(F.sum("units").alias("units")),
                ["digest"],
            )
            scored = total_scores.join(round_scores[0].drop("units"))
        unseen_prob = F.get(
            F.lit(self.smoothing.unseen.tolist()), F.col("fold").cast("int")
        )
        mean_log_factor = F.col("units") / _UNITS_PER_NAT / (F.col("n_tokens") + 1)
        perplexity = (F.exp(-mean_log_factor) / unseen_prob).alias("perplexity")
        return scored.select("doc_id", "lang", "n_tokens", perplexity)

    def _ask(
        self, texts: DataFrame, fold_filter: Column, lane_counts: np.ndarray
    ) -> DataFrame:
        """Return the fold's document metadata, with ``units`` summed over shards that have lanes."""
        spark = texts.sparkSession
        smoothing = self.smoothing

        @tidy
        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, block in enumerate(split_batches(batches), first_block_id):
                yield _build_requests(block, block_id, lane_counts)

        @tidy
        def emit_ngram_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _reshard_ngrams(row, smoothing, lane_counts)
                for row in _iter_rows(batches)
            )

        def emit_token_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_token_entries(batch, smoothing, lane_counts) for batch in batches
            )

        @tidy
        def emit_responses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _process_requests(batches, smoothing)

        tokens = self.tokens.withColumn("fold", F.col("token").bitwiseAND(1)).filter(
            fold_filter
        )
        shard_lanes = list(
            enumerate(np.repeat(np.arange(len(lane_counts)), lane_counts).tolist())
        )
        entries = (
            self.counts.filter(fold_filter)
            .mapInArrow(emit_ngram_entries, _ENTRY_SCHEMA)
            .union(tokens.mapInArrow(emit_token_entries, _ENTRY_SCHEMA))
            .join(
                F.broadcast(create_small_df(spark, shard_lanes, "lane int, shard int")),
                "shard",
            )
            .drop("shard")
        )
        # Sort deterministically so that a retried task produces the same blocks.
        sorted_texts = texts.filter(fold_filter).sortWithinPartitions(
            "doc_id", "lang", "digest"
        )
        return (
            union_by_name(
                sorted_texts.mapInArrow(emit_requests, f"lane int, {_MESSAGE_SCHEMA}"),
                entries,
            )
            .repartitionById(min(shuffle_partitions(spark), len(shard_lanes)), "lane")
            .sortWithinPartitions("lane", F.asc_nulls_first("block"))
            .mapInArrow(emit_responses, _MESSAGE_SCHEMA)
            .groupBy("block")
            .applyInArrow(_sum_responses, f"{_DOC_METADATA_SCHEMA}, units bigint")
        )


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class _Smoothing:
    """The discounts, plus each fold's number of bigrams and unseen-word probability."""

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    mass: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of(cls, counts_by_suffix: DataFrame, tokens: DataFrame) -> "_Smoothing":
        """Estimate the smoothing parameters from the counts of counts of each n-gram order."""
        count_of_counts = np.zeros((3, _NUM_FOLDS, 6))
        mass = np.zeros(_NUM_FOLDS)
        predicted_tokens = tokens.filter("preceders > 0")
        partial_counts = union_by_name(
            predicted_tokens.selectExpr(
                "1L AS n",
                "token & 1 AS fold",
                "least(preceders, 5) AS times",
                "1L AS grams",
                "*",
            ),
            counts_by_suffix.mapInArrow(
                tidy(_compute_count_of_counts), _COUNT_OF_COUNTS_SCHEMA
            ),
        )
        totals = partial_counts.groupBy("n", "fold", "times").agg(
            F.sum("grams"), F.sum("preceders")
        )
        for n, fold, count, num_ngrams, continuation_count in totals.collect():
            count_of_counts[n - 1, fold, count] = num_ngrams
            mass[fold] += continuation_count or 0
        unigram, bigram, trigram = (
            discounts(*histogram[1:5]) for histogram in count_of_counts.sum(axis=1)
        )

        # The uniform distribution covers the vocabulary of both folds plus one unseen token.
        vocab_size = (
            predicted_tokens.select(F.shiftright("token", 1)).distinct().count() + 1
        )
        backoff_mass = np.where(
            mass > 0, count_of_counts[0] @ unigram[np.minimum(np.arange(6), 3)], 1
        )
        mass = np.maximum(mass, 1)
        return cls(trigram, bigram, unigram, mass, backoff_mass / mass / vocab_size)

    def unigram(
        self, tokens: np.ndarray, continuation_counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's smoothed unigram probability."""
        discounted_counts = (
            continuation_counts
            - self.unigram_discounts[np.minimum(continuation_counts, 3)]
        )
        return discounted_counts / self.mass[tokens & 1] + self.unseen[tokens & 1]

    def weight(
        self, total: np.ndarray, follower_counts: list[np.ndarray]
    ) -> np.ndarray:
        """Return each context token's backoff weight to the unigram distribution."""
        backoff_mass = sum(
            d * count for d, count in zip(self.bigram_discounts[1:], follower_counts)
        )
        return np.where(total > 0, backoff_mass / np.maximum(total, 1), 1)


class _ModelShard:
    """The factors of one shard's unigrams and bigrams, and of trigrams starting with those bigrams.

    An n-gram's factor is the ratio of its probability to its backoff-only probability, times its
    backoff weight as the context of the next token.
    """

    def __init__(self, parts: list[bytes], smoothing: _Smoothing):
        keys, units = _compute_log_factors(parts, smoothing.trigram_discounts)
        self._keys, inverse = unique_with_inverse(keys)
        self._units = np.bincount(inverse, units)

    def log_factors(self, keys: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to its text's log probability, in fixed-point units."""
        return lookup_sorted(self._keys, self._units, keys, 0)


def _compute_log_factors(
    parts: list[bytes], trigram_discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys and log factors computed from a shard's packed entries."""
    pairs, trigrams, counts, lower_order = _decompress_all(_ENTRY_TYPES, parts)
    is_lower_order = counts == 0
    lower_order_keys = pairs[is_lower_order]
    lower_order_units = _units(_bits_to_floats(lower_order[is_lower_order]))
    pairs = pairs[~is_lower_order]
    trigrams = trigrams[~is_lower_order]
    counts = counts[~is_lower_order]
    lower_order = _bits_to_floats(lower_order[~is_lower_order])
    contexts, context_indices = unique_with_inverse(pairs)
    count_buckets = np.minimum(counts, 3).astype(np.uint8)
    backoff_mass = sum(
        trigram_discounts[n] * np.bincount(context_indices, count_buckets == n)
        for n in (1, 2, 3)
    )
    units = [
        lower_order_units,
        _units(backoff_mass / np.bincount(context_indices, counts)),
        _units(
            1
            + (counts - trigram_discounts[count_buckets])
            / backoff_mass[context_indices]
            / lower_order
        ),
    ]
    return np.hstack([lower_order_keys, contexts, trigrams]), np.hstack(units)


def _units(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) * _UNITS_PER_NAT).astype(np.int32)


def _fold_id(cross_fit: bool) -> Column:
    return text_fold_id() if cross_fit else F.lit(0).cast("bigint")


def _fold_filters(cross_fit: bool) -> list[Column]:
    return [F.col("fold") == fold for fold in range(_NUM_FOLDS if cross_fit else 1)]


def _materialize_model_tables(
    counts_by_suffix: DataFrame, num_shards: int, cross_fit: bool
) -> tuple[DataFrame, ...]:
    """Materialize each fold's shard counts with their token statistics, and the token table."""

    @tidy
    def emit_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_emit_token_statistics(row, num_shards) for row in _iter_rows(batches))

    def enrich_shard(parts: pa.Table) -> pa.Table:
        return release_memory_and_return(_attach_statistics(parts, num_shards))

    partial_statistics = counts_by_suffix.mapInArrow(
        emit_statistics, _STATISTIC_SCHEMA
    ).groupBy("fold", "home")
    totals = partial_statistics.applyInArrow(_sum_statistics, _STATISTIC_SCHEMA)
    with materialized(totals, _PACKED_WRITE_OPTIONS) as statistics:
        parts = union_by_name(counts_by_suffix, statistics.filter("shard IS NOT NULL"))
        folds = (
            parts.filter(fold_filter).groupBy("shard")
            for fold_filter in _fold_filters(cross_fit)
        )
        counts = [
            materialize(
                f.applyInArrow(enrich_shard, _MODEL_SCHEMA), _PACKED_WRITE_OPTIONS
            )
            for f in folds
        ]
        schema = ", ".join(f"{name} bigint" for name in ("token", *_STATISTICS))
        tokens = materialize(
            statistics.filter("shard IS NULL").mapInArrow(_unpack_token_table, schema)
        )
    return union_by_name(*counts), tokens


def _total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, with a minimum of 1."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1


def _extract_trigrams(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each trigram's row index and tokens, padding texts with two markers on each side."""
    tokens, counts = encode(block["text"])
    rows = np.repeat(np.arange(len(block)), counts + 2)
    offsets = lengths_to_offsets(counts + 2)
    folds = block["fold"].to_numpy()
    third = np.insert(tokens, np.repeat(np.cumsum(counts), 2), END) & ~1 | folds[rows]
    second = np.roll(third, 1)
    second[offsets[:-1]] = BEGIN & ~1 | folds
    first = np.roll(second, 1)
    first[offsets[:-1]] = BEGIN & ~1 | folds
    return rows, first, second, third


def _hash_ngram(prefix_hash: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Return an n-gram's hash, given its prefix hash and its last token."""
    return hash_windows(np.stack([prefix_hash, token]).view(np.uint64).T, 2)[:, 0].view(
        np.int64
    )


def _get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys >> 32 & 0xFFFFFFFF) * num_shards >> 32


def _group_indices_by_shard(
    keys: np.ndarray, lane_counts: np.ndarray
) -> dict[int, np.ndarray]:
    """Group the indices of ``keys`` by shard, skipping shards with no lanes."""
    shard_ids = _get_shard_ids(keys, len(lane_counts))
    active_indices = np.flatnonzero((lane_counts > 0)[shard_ids])
    return {
        shard: active_indices[indices]
        for shard, indices in group_indices_by_label(shard_ids[active_indices])
    }


def _floats_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.uint32)


def _bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)


def _partition_entries(
    lane_counts: np.ndarray, *tables: list[np.ndarray]
) -> pa.RecordBatch:
    """Partition entries into one packed row per shard, skipping shards with no lanes."""
    active_indices = (
        np.flatnonzero(lane_counts[_get_shard_ids(table[0], len(lane_counts))])
        for table in tables
    )
    entries = np.hstack(
        [
            [column[indices] for column in table]
            for table, indices in zip(tables, active_indices)
        ]
    )
    entries = entries[:, stable_argsort(entries[0])]
    rows = [
        {"shard": shard, "cells": compress(_ENTRY_TYPES, *entries[:, indices])}
        for shard, indices in group_indices_by_label(
            _get_shard_ids(entries[0], len(lane_counts))
        )
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"shard": pa.int32(), "cells": pa.binary()})
    )


def _pack_counts(
    fold: int,
    shard: int,
    tokens: np.ndarray,
    token_indices: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Sum and pack the counts per trigram, given as its second, third and first token indices."""
    vocab_size = np.int64(len(tokens))
    keys = (
        unique_with_inverse(token_indices[0] * vocab_size + token_indices[1])[1]
        * vocab_size
        + token_indices[2]
    )
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    totals = np.add.reduceat(counts[order], starts)
    unique_indices = order[starts]
    del keys, order, starts
    return {
        "fold": fold,
        "shard": shard,
        "traffic": int(totals.sum()),
        "tokens": compress(_TOKEN_TYPES, tokens),
        "cells": compress(
            _COUNT_TYPES, *token_indices.take(unique_indices, axis=1), totals
        ),
    }


def _unpack_counts(row: dict) -> list[np.ndarray]:
    """Return the token ids and the four columns packed by :func:`_pack_counts`."""
    return [
        *decompress(_TOKEN_TYPES, row["tokens"]),
        *decompress(_COUNT_TYPES, row["cells"]),
    ]


def _count_block(block: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Count a block's trigrams, sharded by suffix bigram for computing continuation counts."""
    first, second, third = _extract_trigrams(block)[1:]
    valid_indices = np.flatnonzero(second >> 1 != END >> 1)
    group_ids = (
        _get_shard_ids(_hash_ngram(second, third), num_shards) * _NUM_FOLDS
        + (second & 1)
    )[valid_indices]
    rows = []
    for group_id, indices in group_indices_by_label(group_ids):
        tokens, token_indices = unique_with_inverse(
            np.hstack([ids[valid_indices[indices]] for ids in (second, third, first)])
        )
        shard, fold = divmod(group_id, _NUM_FOLDS)
        rows.append(
            _pack_counts(
                fold, shard, tokens, token_indices.reshape(3, -1), np.ones_like(indices)
            )
        )
    return pa.RecordBatch.from_pylist(rows)


def _merge_counts(parts: pa.Table) -> pa.Table:
    fold = parts["fold"][0].as_py()
    shard = parts["shard"][0].as_py()
    return pa.Table.from_pylist([_pack_counts(fold, shard, *_concat_counts(parts))])


def _concat_counts(parts: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the merged token dictionary, the trigrams as indices into it, and their counts.

    Only the dictionaries are merged. Trigrams stay 32-bit indices and are never decoded to ids.
    """
    dictionaries = [
        decompress(_TOKEN_TYPES, payload.as_py())[0] for payload in parts["tokens"]
    ]
    tokens, inverse = unique_with_inverse(np.hstack(dictionaries))
    token_indices, counts = [], []
    for payload, offset in zip(
        parts["cells"],
        lengths_to_offsets([len(dictionary) for dictionary in dictionaries]),
    ):
        *part_indices, part_counts = decompress(_COUNT_TYPES, payload.as_py())
        token_indices.append(inverse[offset:][np.stack(part_indices)])
        counts.append(part_counts)
    return tokens, np.hstack(token_indices), np.hstack(counts)


def _count_bigram_continuations(
    second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix bigram's token indices and its number of distinct preceding tokens."""
    starts = run_starts(second << 32 | third)
    return second[starts], third[starts], run_lengths(starts, len(second))


def _emit_token_statistics(row: dict, num_shards: int) -> pa.RecordBatch:
    """Emit a shard's partial token statistics, grouped by each token's home partition."""
    tokens, second, third, _, _ = _unpack_counts(row)
    contexts, targets, counts = _count_bigram_continuations(second, third)
    statistic_indices = [
        targets,
        second,
        *(contexts[np.minimum(counts, 3) == n] for n in (1, 2, 3)),
    ]
    table = np.stack(
        [
            tokens,
            *(
                np.bincount(indices, minlength=len(tokens))
                for indices in statistic_indices
            ),
        ]
    )
    shard_key = {"fold": row["fold"], "shard": row["shard"]}
    parts = [
        {
            **shard_key,
            "home": home,
            "statistics": compress(_TABLE_TYPES, *table[:, indices]),
        }
        for home, indices in group_indices_by_label(_get_shard_ids(tokens, num_shards))
    ]
    return pa.RecordBatch.from_pylist(parts)


def _sum_statistics(parts: pa.Table) -> pa.Table:
    """Return the summed statistics for each shard's tokens, plus the home partition's full table."""
    rows = parts.to_pylist()
    partial_statistics = [decompress(_TABLE_TYPES, row["statistics"]) for row in rows]
    ids, *columns = np.hstack(partial_statistics)
    tokens, inverse = np.unique(ids, return_inverse=True)
    sums = np.stack([np.bincount(inverse, column) for column in columns]).astype(
        np.int64
    )
    for row, indices in zip(
        rows,
        np.split(inverse, np.cumsum([len(part[0]) for part in partial_statistics])),
    ):
        row["statistics"] = compress(_STATISTIC_TYPES, *sums[:, indices])
    full_table_row = {
        **rows[0],
        "shard": None,
        "statistics": compress(_TABLE_TYPES, tokens, *sums),
    }
    return pa.Table.from_pylist([*rows, full_table_row], parts.schema)


def _attach_statistics(parts: pa.Table, num_shards: int) -> pa.Table:
    """Attach the aggregated token statistics to a shard's counts, in the shard's token order."""
    shard = parts.select(["fold", "tokens", "cells"]).drop_null()
    (tokens,) = decompress(_TOKEN_TYPES, shard["tokens"][0].as_py())
    payloads = (
        parts.select(["home", "statistics"]).drop_null().sort_by("home")["statistics"]
    )
    indices_by_home = np.hstack(
        [
            indices
            for _, indices in group_indices_by_label(_get_shard_ids(tokens, num_shards))
        ]
    )
    statistics = np.stack(_decompress_all(_STATISTIC_TYPES, payloads.to_pylist()))[
        :, stable_argsort(indices_by_home)
    ]
    return shard.append_column(
        "statistics", [[compress(_STATISTIC_TYPES, *statistics)]]
    )


def _unpack_token_table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        yield pa.record_batch(
            decompress(_TABLE_TYPES, row["statistics"]), ["token", *_STATISTICS]
        )


def _compute_count_of_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        _, second, third, _, trigram_counts = _unpack_counts(row)
        for n, counts in (
            (2, _count_bigram_continuations(second, third)[2]),
            (3, trigram_counts),
        ):
            count_buckets, num_ngrams = unique_with_counts(np.minimum(counts, 5))
            key_columns = {
                "n": np.full_like(count_buckets, n),
                "fold": np.full_like(count_buckets, row["fold"]),
            }
            yield pa.record_batch(
                {**key_columns, "times": count_buckets, "grams": num_ngrams}
            )


def _build_token_entries(
    batch: pa.RecordBatch, smoothing: _Smoothing, lane_counts: np.ndarray
) -> pa.RecordBatch:
    tokens, continuation_counts, total, *follower_counts = (
        batch[n].to_numpy() for n in ("token", *_STATISTICS)
    )
    prob_ratios = (
        smoothing.unigram(tokens, continuation_counts) / smoothing.unseen[tokens & 1]
    )
    factors = _floats_to_bits(prob_ratios * smoothing.weight(total, follower_counts))
    return _partition_entries(lane_counts, [tokens, tokens * 0, tokens * 0, factors])


def _reshard_ngrams(
    row: dict, smoothing: _Smoothing, lane_counts: np.ndarray
) -> pa.RecordBatch:
    """Reshard trigrams by their first two tokens, and bigrams (marked by count 0) by their key."""
    tokens, second, third, first, counts = _unpack_counts(row)
    continuation_counts, total, *follower_counts = decompress(
        _STATISTIC_TYPES, row["statistics"]
    )
    contexts, targets, bigram_counts = _count_bigram_continuations(second, third)
    backoff_probs = smoothing.weight(total, follower_counts)[contexts]
    backoff_probs *= smoothing.unigram(tokens, continuation_counts)[targets]
    discounted_counts = (
        bigram_counts - smoothing.bigram_discounts[np.minimum(bigram_counts, 3)]
    )
    bigram_probs = discounted_counts / total[contexts] + backoff_probs

    pairs = _hash_ngram(tokens[first], tokens[second])
    bigrams = _hash_ngram(tokens[contexts], tokens[targets])
    trigram_rows = [
        pairs,
        _hash_ngram(pairs, tokens[third]),
        counts,
        _floats_to_bits(bigram_probs).repeat(bigram_counts),
    ]
    bigram_rows = [
        bigrams,
        bigrams * 0,
        bigrams * 0,
        _floats_to_bits(bigram_probs / backoff_probs),
    ]
    return _partition_entries(lane_counts, trigram_rows, bigram_rows)


def _encode_request(ngrams: np.ndarray, rows: np.ndarray) -> bytes:
    """Count occurrences per n-gram and row, and pack them into a request payload."""
    order = stable_argsort(ngrams)
    ngrams, rows = ngrams[order], rows[order]
    starts = run_starts(ngrams, rows)
    return compress(
        _REQUEST_TYPES, ngrams[starts], rows[starts], run_lengths(starts, len(ngrams))
    )


def _build_requests(
    block: pa.RecordBatch, block_id: int, lane_counts: np.ndarray
) -> pa.RecordBatch:
    rows, first, second, third = _extract_trigrams(block)
    pairs = _hash_ngram(first, second)
    token_groups, pair_groups = (
        _group_indices_by_shard(keys, lane_counts) for keys in (second, pairs)
    )
    shard_ids = np.array(sorted({*token_groups, *pair_groups}), np.int64)
    payloads = []
    for shard in shard_ids.tolist():
        token_indices, pair_indices = (
            groups.get(shard, rows[:0]) for groups in (token_groups, pair_groups)
        )
        ngrams = np.hstack(
            [
                second[token_indices],
                pairs[pair_indices],
                _hash_ngram(pairs[pair_indices], third[pair_indices]),
            ]
        )
        payloads.append(
            _encode_request(
                ngrams, rows[np.hstack([token_indices, pair_indices, pair_indices])]
            )
        )

    salt = block_id + (block_id >> 32)
    lane_ids = [
        *(lengths_to_offsets(lane_counts)[shard_ids] + salt % lane_counts[shard_ids]),
        salt % lane_counts.sum(),
    ]
    doc_metadata = block.select(list(_PASSTHROUGH_FIELDS)).append_column(
        "n_tokens", np.bincount(rows) - 2
    )
    columns = {
        "lane": pa.array(lane_ids, pa.int32()),
        "block": np.full(len(lane_ids), block_id),
        "cells": pa.array([*payloads, None], pa.binary()),
        "roster": pa.array(
            [None] * len(payloads) + [doc_metadata.to_pylist()], _DOC_METADATA_TYPE
        ),
    }
    return pa.record_batch(columns)


def _process_requests(
    batches: Iterable[pa.RecordBatch], smoothing: _Smoothing
) -> Iterator[pa.RecordBatch]:
    """Load each lane's model entries, which sort first, then process its requests one at a time."""
    for _, lane_messages in groupby(
        _iter_rows(batches), key=lambda message: message["lane"]
    ):
        entries, shard, responses = [], None, []
        for message in lane_messages:
            if message["block"] is None:
                entries.append(message["cells"])
                continue
            if message["cells"] is not None:
                shard = shard or _ModelShard(entries, smoothing)
                keys, rows, counts = decompress(_REQUEST_TYPES, message["cells"])
                sums = np.bincount(rows, shard.log_factors(keys) * counts)
                nonzero_rows = np.flatnonzero(sums)
                message["cells"] = compress(
                    _RESPONSE_TYPES, nonzero_rows, sums[nonzero_rows]
                )
            responses.append(message)
            if len(responses) == _RESPONSES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(responses, _MESSAGE_FIELDS)
                responses = []
        yield pa.RecordBatch.from_pylist(responses, _MESSAGE_FIELDS)


def _sum_responses(messages: pa.Table) -> pa.Table:
    docs = pa.Table.from_struct_array(messages["roster"].combine_chunks().flatten())
    rows, partial_scores = _decompress_all(
        _RESPONSE_TYPES, messages["cells"].drop_null().to_pylist()
    )
    return docs.append_column(
        "units", [np.bincount(rows, partial_scores, len(docs)).astype(np.int64)]
    )


def _decompress_all(dtypes: tuple[str, ...], parts: list[bytes]) -> list[np.ndarray]:
    """Decompress and concatenate payloads, freeing each column's chunks once they are combined."""
    column_chunks = list(
        zip(
            np.empty((len(dtypes), 0), np.int64),
            *(decompress(dtypes, p) for p in parts),
        )
    )
    return [np.hstack(column_chunks.pop(0)) for _ in dtypes]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
