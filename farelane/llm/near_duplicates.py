"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

If the Hamming distance between two signatures is less than twice the number of chunks, some chunk
differs in at most one digit (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed
once per possible mismatch position, so all pairs under that distance collide in some bucket.
Candidate pairs are verified against the full shingle sets.

To avoid expanding a bucket of thousands of near duplicates into all pairs, there are three steps:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each bucket member with the bucket's leader, which connects most groups.
3. Split buckets that still span several groups into bounded tiles. Each tile compares cross-group
   pairs and returns only the edges that merge groups, so connectivity is preserved.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm import minhash
from farelane.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    run_starts,
    slice_by_weight,
    unique_with_counts,
)
from farelane.llm.corpus import text_or_empty, exclude_by_ids
from farelane.llm.minhash import MinHashSimilarity
from farelane.llm.repeats import deduplicate_hot_keys, find_hot_keys
from farelane.llm.workers import use_small_batches, release_memory_and_return, tidy
from farelane.operators.graphs import connected_components
from farelane.operators.joins import Lookup
from farelane.shipping import ship_library
from farelane.workspace import materialize, materialize_with_metrics

# Per-document overhead in a tile, measured in shingles. This also bounds the tile's row count.
_ROW_SHINGLES = 1000
# A bucket is hot if more than ten of its members appear in a 1% sample of the documents.
_ONE_IN, _CROWD = 100, 10
_PAIR_BATCH_SIZE = 4096
_TILE_COLUMNS = ("key", "row", "column")
_EDGE_SCHEMA = "source bigint, target bigint"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    task_shingles: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts are never truncated. A null text or one without words has no shingles and no edges.
    A row with a null id has no edges, has a null component and is kept. Duplicate rows get the
    same result, and an id with several texts gets the edges of all of them. Other columns are
    ignored, and empty input produces empty output.

    Args:
        task_shingles: approximate number of shingles on each side of a comparison task.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with use_small_batches(docs.sparkSession):
        return _cluster_texts(texts, similarity, task_shingles)


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep only the document with the smallest id in each group, preserving all columns."""
    return exclude_by_ids(
        docs, find_near_duplicate_groups(docs, similarity).filter(~F.col("kept"))
    )


def _cluster_texts(
    texts: DataFrame, similarity: MinHashSimilarity, task_shingles: int
) -> DataFrame:
    """MinHash, index and cluster the texts. The result reads only materialized intermediates."""
    signatures = materialize(
        texts.mapInArrow(
            tidy(partial(_compute_signatures, similarity)),
            "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>",
        )
    )
    canonical_id = F.when(F.count("*") > 1, F.min("doc_id")).alias("original")
    duplicate_digests = Lookup(
        signatures.groupBy("digest").agg(canonical_id).dropna(), ["digest"]
    )
    with_canonical_id = duplicate_digests.join(signatures, "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    if not duplicate_digests.is_broadcast:
        # Materialize to avoid repeating the shuffle in every downstream step.
        with_canonical_id = materialize(with_canonical_id)
    canonical_docs = with_canonical_id.filter(
        F.col("digest").isNotNull() & (F.col("original") == F.col("doc_id"))
    )
    hot_keys = find_hot_keys(signatures, "doc_id")
    if hot_keys.row_count:
        # Deduplicate to avoid skew: all rows with the same id would be shuffled to one task.
        canonical_docs = materialize(deduplicate_hot_keys(canonical_docs, hot_keys))
        texts = deduplicate_hot_keys(texts, hot_keys)

    index = _LshIndex(canonical_docs, texts, similarity, task_shingles)
    leader_edges = materialize(index.links_to_leaders())
    groups = _find_components(leader_edges)
    cross_group_edges, metrics = materialize_with_metrics(
        index.links_across(groups), links=F.count("*")
    )
    if metrics["links"]:
        groups = _merge_components(groups, cross_group_edges)

    grouped = groups.join(with_canonical_id, "left", names=["original", "group"])
    component_id = F.coalesce("group", "original")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


class _LshIndex:
    """LSH buckets with more than one signature, each stored as a leader and its other members."""

    def __init__(
        self,
        signatures: DataFrame,
        texts: DataFrame,
        similarity: MinHashSimilarity,
        task_shingles: int,
    ):
        self._texts = texts
        self._similarity = similarity
        self._task_shingles = task_shingles
        self._signed = signatures.select("doc_id", "n_shingles", "signature")
        self._members = materialize(_get_bucket_members(self._signed))

    def links_to_leaders(self) -> DataFrame:
        """Return verified member-to-leader edges, comparing at most one pair per bucket member."""
        pairs = (
            self._members.select("doc_id", "leader").distinct().toDF("source", "target")
        )
        sources, targets = (
            self._signed.toDF(side, f"{side}_size", f"{side}_signature")
            for side in pairs.columns
        )
        # The leader join can be skewed: a document is in few buckets, but bucket size is unbounded.
        leaders = targets.join(pairs.groupBy("target").count(), "target")
        pairs = Lookup(leaders, ["target"], weight="count").join(
            pairs.join(sources, "source")
        )
        distance = minhash.hamming_distance(
            F.col("source_signature"), F.col("target_signature")
        )
        candidates, metrics = materialize_with_metrics(
            pairs.filter(distance <= self._similarity.max_distance).select(
                "source",
                "target",
                (F.col("source_size") + F.col("target_size")).alias("size"),
            ),
            shingles=F.sum(F.col("size") + _ROW_SHINGLES),
        )
        n_tasks = math.ceil((metrics["shingles"] or 1) / (2 * self._task_shingles))
        task_pairs = candidates.withColumn(
            "task", F.pmod(F.xxhash64("source"), F.lit(n_tasks))
        )
        task_doc_ids = task_pairs.select(
            "task", F.explode(F.array("source", "target")).alias("doc_id")
        )
        texts = self._with_texts(task_doc_ids.distinct())
        tasks_with_texts = task_pairs.groupBy("task").cogroup(texts.groupBy("task"))
        verify = partial(_verify_pairs, self._similarity)
        return tasks_with_texts.applyInArrow(
            lambda pairs, docs: release_memory_and_return(verify(pairs, docs)),
            _EDGE_SCHEMA,
        )

    def links_across(self, groups: Lookup) -> DataFrame:
        """Return verified edges between groups whose members share a bucket.

        Tiles are prefiltered by signature, so text is joined only for documents with a candidate
        match in another group.
        """
        tiles = self._tiles(groups)
        similarity = self._similarity
        sorted_tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
            *_TILE_COLUMNS, "slice"
        )
        candidates = sorted_tiles.mapInArrow(
            tidy(partial(_filter_candidates, similarity)), tiles.schema
        )
        tiles_with_texts = self._with_texts(candidates).groupBy(*_TILE_COLUMNS)
        return tiles_with_texts.applyInArrow(
            lambda tile: release_memory_and_return(
                _build_spanning_forest(similarity, tile)
            ),
            _EDGE_SCHEMA,
        )

    def _tiles(self, groups: Lookup) -> DataFrame:
        """Assign the members of multi-group buckets to tiles, each of which pairs two slices.

        A bucket's largest group gets dedicated slices, which are never paired with each other.
        """
        group = F.coalesce("group", "doc_id")
        members = groups.join(self._members.drop("leader"), "left").withColumn(
            "group", group
        )
        group_loads = (
            members.join(self._signed, "doc_id")
            .groupBy("key", "group")
            .agg(F.sum(F.col("n_shingles") + _ROW_SHINGLES).alias("load"))
        )
        layouts = group_loads.groupBy("key").agg(
            F.max_by("group", "load").alias("largest"),
            F.ceil(F.max("load") / self._task_shingles).alias("own_slices"),
            F.ceil((F.sum("load") - F.max("load")) / self._task_shingles).alias(
                "mixed_slices"
            ),
        )
        with_layout = Lookup(layouts.filter("mixed_slices > 0"), ["key"]).join(members)

        doc_hash = F.xxhash64("doc_id")
        n_mixed_slices = F.col("mixed_slices")
        in_largest = F.col("group") == F.col("largest")
        dedicated_slice = n_mixed_slices + F.pmod(doc_hash, "own_slices")
        slice_id = F.when(in_largest, dedicated_slice).otherwise(
            F.pmod(doc_hash, n_mixed_slices)
        )
        n_paired_slices = F.when(in_largest, n_mixed_slices).otherwise(
            n_mixed_slices + F.col("own_slices")
        )
        return (
            with_layout.join(self._signed, "doc_id")
            .select(
                "*",
                slice_id.alias("slice"),
                _explode_range(n_paired_slices).alias("partner"),
            )
            .select(
                "key",
                F.least("slice", "partner").alias("row"),
                F.greatest("slice", "partner").alias("column"),
                *("slice", "doc_id", "group", "signature"),
            )
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return Lookup(df, ["doc_id"]).join(self._texts)


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``leader`` of every non-leader bucket member.

    Any member can be the leader. Hot buckets are detected by sampling and take their leader from
    the sample, so they can be salted instead of shuffled to a single task.
    """

    def explode_lsh_keys(df: DataFrame) -> DataFrame:
        chunks = df.select("doc_id", F.posexplode("signature").alias("number", "chunk"))
        keys = minhash.lsh_keys(F.col("number"), F.col("chunk"))
        return chunks.select("doc_id", F.explode(keys).alias("key"))

    sampled = explode_lsh_keys(
        signatures.filter(F.xxhash64("doc_id") % _ONE_IN == 0)
    ).groupBy("key")
    leaders = sampled.agg(
        F.when(F.count("*") > _CROWD, F.min("doc_id")).alias("leader")
    )
    members = Lookup(leaders.dropna(), ["key"]).join(
        explode_lsh_keys(signatures), "left"
    )
    salt = F.when(F.col("leader").isNotNull(), F.col("doc_id"))
    leader = F.coalesce("leader", F.min("doc_id").over(Window.partitionBy("key", salt)))
    return members.withColumn("leader", leader).filter("doc_id != leader")


def _compute_signatures(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle set sizes, digests and signatures. Null ids and empty sets get no digest."""
    for batch in split_batches(batches):
        shingle_sets = list(similarity.shingle_sets(batch["text"]))
        digests = [
            (
                xxhash.xxh3_128_digest(shingles.tobytes())
                if has_id and len(shingles)
                else None
            )
            for has_id, shingles in zip(
                batch["doc_id"].is_valid().to_pylist(), shingle_sets, strict=True
            )
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "signature": pa.array(
                map(similarity.signature, shingle_sets), pa.list_(pa.int64())
            ),
        }
        yield pa.record_batch(columns)


def _verify_pairs(
    similarity: MinHashSimilarity, pairs: pa.Table, texts: pa.Table
) -> pa.Table:
    """Keep the pairs whose full shingle sets meet the similarity threshold."""
    sets_by_id = defaultdict(list)
    for doc_id, shingles in zip(
        texts["doc_id"].to_pylist(), _get_shingle_sets(similarity, texts), strict=True
    ):
        sets_by_id[doc_id].append(shingles)
    is_similar = [
        any(
            similarity.holds(a, b)
            for a in sets_by_id[pair["source"]]
            for b in sets_by_id[pair["target"]]
        )
        for pair in pairs.to_pylist()
    ]
    return pairs.select(["source", "target"]).filter(pa.array(is_similar, pa.bool_()))


def _filter_candidates(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows within the maximum Hamming distance of a row from another group in their tile."""
    for tiles in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in _iter_candidate_pairs(similarity, tiles):
            is_candidate[pairs] = True
        yield from tiles.filter(is_candidate).to_batches()


def _build_spanning_forest(similarity: MinHashSimilarity, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the verified edges between the tile's groups."""
    tile = tile.sort_by("slice")
    shingle_sets = _get_shingle_sets(similarity, tile)
    groups = tile["group"].to_numpy().copy()
    edges = []
    for pairs in _iter_candidate_pairs(similarity, tile):
        for left, right in pairs[:, groups[pairs[0]] != groups[pairs[1]]].T.tolist():
            edge = groups[left], groups[right]
            if edge[0] != edge[1] and similarity.holds(
                shingle_sets[left], shingle_sets[right]
            ):
                edges.append(edge)
                groups[groups == edge[1]] = edge[0]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _iter_candidate_pairs(
    similarity: MinHashSimilarity, tiles: pa.Table
) -> Iterator[np.ndarray]:
    """Yield batches of cross-group row index pairs that first collide in their tile's bucket.

    Rows are sorted by tile and slice, so each pairs with a contiguous range at the end of its tile.
    """
    keys, tile_rows, slices, groups = (
        tiles[name].to_numpy() for name in ("key", "row", "slice", "group")
    )
    signatures = tiles["signature"].combine_chunks().flatten().to_numpy()
    signatures = signatures.reshape(-1, similarity.chunks)
    starts = _tile_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    stops = starts + sizes
    column_offsets = lengths_to_offsets(slices == tiles["column"].to_numpy())
    column_starts = np.repeat(
        stops - (column_offsets[stops] - column_offsets[starts]), sizes
    )
    right_starts = np.maximum(column_starts, np.arange(len(tiles)) + 1)
    pair_counts = np.where(
        slices == tile_rows, np.repeat(stops, sizes) - right_starts, 0
    )

    for span in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left_indices = np.repeat(np.arange(span.start, span.stop), pair_counts[span])
        shifts = np.repeat(
            right_starts[span] - lengths_to_offsets(pair_counts[span])[:-1],
            pair_counts[span],
        )
        pairs = np.stack([left_indices, np.arange(len(left_indices)) + shifts])
        pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
        differences = signatures[pairs[0]] ^ signatures[pairs[1]]
        yield pairs[
            :,
            minhash.is_first_collision(
                keys[pairs[0]], differences, similarity.max_distance
            ),
        ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches on tile boundaries so that no tile is split."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_starts(tiles)[-1]
        pending = tiles[last_tile_start:].to_batches()
        yield tiles[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _tile_starts(tiles: pa.Table) -> np.ndarray:
    return unique_with_counts(
        np.concatenate([run_starts(tiles[name].to_numpy()) for name in _TILE_COLUMNS])
    )[0]


def _get_shingle_sets(
    similarity: MinHashSimilarity, table: pa.Table
) -> list[np.ndarray]:
    return list(similarity.shingle_sets(table["text"].combine_chunks()))


def _find_components(edges: DataFrame) -> Lookup:
    """Map each ``doc_id`` with an edge to its ``group``, the smallest id in its component."""
    members = connected_components(edges)
    labels = members.groupBy("component").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    labelled = Lookup(labels, ["component"], weight="size").join(members)
    return Lookup(labelled.select(F.col("node").alias("doc_id"), "group"), ["doc_id"])


def _merge_components(groups: Lookup, edges: DataFrame) -> Lookup:
    """Merge the groups whose ids are connected by ``edges``."""
    group_mapping = _find_components(edges)
    remapped = group_mapping.join(groups.frame, "left", names=["group", "merged"])
    all_members = remapped.select("doc_id", F.coalesce("merged", "group")).union(
        group_mapping.frame
    )
    return Lookup(all_members.toDF("doc_id", "group").distinct(), ["doc_id"])


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
