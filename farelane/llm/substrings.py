"""Remove passages that occur more than once in a corpus, using a count-min sketch prefilter.

Most word windows are unique, and grouping them all would shuffle many times the corpus size.

1. Each block of documents counts its windows in a count-min sketch. The sketches are merged,
   and each block receives those of its cells with a count of at least two.
2. A sketch never underestimates, so a window with a cell count below two is unique. Only the
   remaining candidates are grouped, by a 128-bit hash of their words, to identify false positives.
3. Each block removes the words covered by its confirmed duplicate windows.

The sketch width scales with the corpus size, so it filters equally well at any scale. The texts are
shuffled once, and all three passes reuse that shuffle. A row whose duplicates would overflow a
block is processed in place, and only one representative of its text is added to the blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.frames import union_by_name
from farelane.llm.arrays import (
    ROW_BYTES,
    SLICE_BYTES,
    Words,
    to_binary_array,
    lengths_to_offsets,
    get_text_buffers,
    hash_windows,
)
from farelane.llm.corpus import text_or_empty
from farelane.llm.count_min import SKETCH_SCHEMA, CountMin
from farelane.llm.repeats import find_hot_keys
from farelane.llm.winnowing import WORD_DELIMITER
from farelane.llm.workers import release_memory_and_return
from farelane.shipping import ship_library
from farelane.workspace import materialize_with_metrics


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    depth: int = 2,
    cells_per_byte: float = 1.5,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and all occurrences are removed, including those within one document. Each word
    is removed with its trailing whitespace; everything else is unchanged. Adds or replaces
    ``n_words`` and ``n_removed``, and preserves all rows and other columns.

    A null text has no words and stays null. A text shorter than a window is never changed, and long
    texts are checked in full. Duplicate rows count as separate occurrences. Empty input produces
    empty output.

    Args:
        depth, cells_per_byte: the number of sketch rows, and their width per byte of the corpus.
        block_bytes: bytes of text a task holds at a time. These three affect only performance.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    ship_library(docs.sparkSession)
    input_docs = docs.drop("n_words", "n_removed")
    aliases = [
        "text" if name == "text" else f"column_{i}"
        for i, name in enumerate(input_docs.columns)
    ]
    hashed = input_docs.select("*", F.xxhash64("doc_id", "text")).toDF(*aliases, "lot")

    row_bytes = (F.octet_length(text_or_empty()) + ROW_BYTES).alias("bytes")
    row_sizes, metrics = materialize_with_metrics(
        hashed.select("lot", row_bytes), size=F.sum("bytes")
    )
    total_bytes = metrics["size"] or 1
    sketch = CountMin(
        depth,
        math.ceil(total_bytes * cells_per_byte),
        math.ceil(total_bytes / block_bytes),
    )

    hot_keys = find_hot_keys(row_sizes, "lot", F.col("bytes"), block_bytes)
    if hot_keys.row_count:
        duplicates = hot_keys.join(hashed, "semi")
        representatives = duplicates.select(
            "lot", "text", F.lit(True).alias("witness")
        ).distinct()
        processed = _remove_windows_by_block(
            union_by_name(hot_keys.join(hashed, "anti"), representatives),
            window,
            sketch,
        )
        deduplicated = union_by_name(
            processed.filter(F.col("witness").isNull()),
            _clear_duplicate_texts(duplicates, window),
        )
    else:
        deduplicated = _remove_windows_by_block(hashed, window, sketch)
    return deduplicated.select(*aliases, "n_words", "n_removed").toDF(
        *input_docs.columns, "n_words", "n_removed"
    )


def _clear_duplicate_texts(duplicates: DataFrame, window: int) -> DataFrame:
    """Remove all words from duplicate texts at least one window long, as every window repeats."""
    words = F.array_remove(F.split(text_or_empty(), WORD_DELIMITER), "")
    has_window = F.col("n_words") >= window
    leading_whitespace = F.regexp_extract("text", rf"\A{WORD_DELIMITER}*", 0)
    return duplicates.withColumn("n_words", F.size(words).cast("bigint")).withColumns(
        {
            "n_removed": F.when(has_window, F.col("n_words")).otherwise(0),
            "text": F.when(has_window, leading_whitespace).otherwise(F.col("text")),
        }
    )


def _remove_windows_by_block(
    docs: DataFrame, window: int, sketch: CountMin
) -> DataFrame:
    """Partition the documents into blocks by the hash in ``lot`` and run the three passes."""
    deduplicator = _BlockDeduplicator(window, sketch)
    with_block_id = docs.withColumn("block", F.pmod("lot", F.lit(sketch.sources))).drop(
        "lot"
    )
    blocks = with_block_id.groupBy("block")

    sketches = blocks.applyInArrow(
        lambda block: release_memory_and_return(deduplicator.count(block)),
        SKETCH_SCHEMA,
    )
    # Both later passes reuse this shuffle, so the sketches are merged only once.
    estimates = (
        sketch.merge(sketches).withColumnRenamed("source", "block").repartition("block")
    )

    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, block_estimates: release_memory_and_return(
            deduplicator.suspects(block, block_estimates)
        ),
        "high bigint, low bigint, block bigint, count bigint",
    )
    false_positives = (
        candidates.groupBy("high", "low")
        .agg(F.sum("count").alias("count"), F.min("block").alias("block"))
        .filter(F.col("count") == 1)
    )

    sketch_results = estimates.unionByName(false_positives, allowMissingColumns=True)
    schema = (
        StructType(with_block_id.schema.fields[:-1])
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    return blocks.cogroup(sketch_results.groupBy("block")).applyInArrow(
        lambda block, block_results: release_memory_and_return(
            deduplicator.cut(block, block_results)
        ),
        schema,
    )


@dataclass(frozen=True)
class _BlockDeduplicator:
    """The three deduplication passes for one block of documents. None depends on row order."""

    window: int
    sketch: CountMin

    def count(self, docs: pa.Table) -> pa.Table:
        """Build a count-min sketch of the block's windows."""
        _, hashes = self._windows(Words.of(docs["text"]))
        return self.sketch.sketch(docs["block"][0].as_py(), hashes)

    def suspects(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Count the block's occurrences of each window the merged sketch flags as a candidate."""
        _, hashes = self._windows(Words.of(docs["text"]))
        high, low = hashes[:, self.sketch.estimated_repeated(hashes, estimates)].astype(
            np.int64
        )
        windows = pa.table(
            {"high": high, "low": low, "block": pa.repeat(docs["block"][0], len(low))}
        )
        grouped = windows.group_by(windows.column_names, use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )

    def cut(self, docs: pa.Table, sketch_results: pa.Table) -> pa.Table:
        """Remove the words covered by candidate windows, excluding false positives."""
        words = Words.of(docs["text"])
        starts, hashes = self._windows(words)
        is_estimate = sketch_results["cell_range"].is_valid()
        is_candidate = self.sketch.estimated_repeated(
            hashes, sketch_results.filter(is_estimate)
        )
        false_positives = sketch_results.filter(pc.invert(is_estimate))
        unique_hashes = np.stack(
            [false_positives["high"].to_numpy(), false_positives["low"].to_numpy()]
        )
        is_false_positive = pc.is_in(
            _hashes_to_keys(hashes[:, is_candidate]), _hashes_to_keys(unique_hashes)
        )
        duplicate_starts = starts[is_candidate][
            ~is_false_positive.to_numpy(zero_copy_only=False)
        ]

        deltas = np.zeros(len(words.starts) + 1, np.int32)
        deltas[duplicate_starts] += 1
        deltas[duplicate_starts + self.window] -= 1
        is_removed = np.cumsum(deltas[:-1]) > 0
        texts = _remove_words(docs["text"], words, is_removed)
        return (
            docs.set_column(docs.column_names.index("text"), "text", texts)
            .drop_columns("block")
            .append_column("n_words", [words.counts()])
            .append_column(
                "n_removed", [np.diff(lengths_to_offsets(is_removed)[words.bounds])]
            )
        )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and two 64-bit hashes of every window within a document."""
        hashes = release_memory_and_return(words.hashes(lanes=2))
        doc_ends = np.repeat(words.bounds[1:], words.counts())
        starts = np.flatnonzero(np.arange(len(doc_ends)) + self.window <= doc_ends)
        return starts, hash_windows(hashes, self.window).take(starts, axis=1)


def _hashes_to_keys(hashes: np.ndarray) -> pa.Array:
    return to_binary_array(hashes.T.flatten(), np.arange(0, hashes.size + 1, 2))


def _remove_words(
    texts: pa.ChunkedArray, words: Words, is_removed: np.ndarray
) -> pa.ChunkedArray:
    """Remove the words flagged in ``is_removed``, along with their trailing whitespace."""
    data, offsets = get_text_buffers(texts)
    doc_indices = words.owners()[is_removed]
    starts = words.starts[is_removed]
    stops = np.minimum(
        np.append(words.starts, len(data))[1:][is_removed], offsets[doc_indices + 1]
    )
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[starts] += 1
    deltas[stops] -= 1
    removed_bytes = lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    cleaned_texts = to_binary_array(
        data[np.cumsum(deltas[:-1], dtype=np.int8) == 0], offsets - removed_bytes
    )
    return pc.if_else(texts.is_valid(), cleaned_texts.cast(texts.type), texts)
