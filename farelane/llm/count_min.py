"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) too wide to fit on one machine.

Counters saturate at two, which is enough to distinguish unique items from duplicates. Each source
sketches its own items and sends only its non-zero cells, partitioned by cell range. Each range is
merged in a separate task, which reports back to each source which of its cells are saturated.

With very many sources, each message would hold very few cells. To avoid this, the merge is a tree
aggregation: groups of sources (teams) merge coarse ranges and forward them as a single source,
split into finer ranges, and responses propagate back down the tree. At any scale, messages stay
large and each task holds roughly one source's worth of cells.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import (
    compress,
    decompress,
    unique_with_inverse,
    run_starts,
    unique_with_counts,
)

SKETCH_SCHEMA = "source bigint, cell_range bigint, cells binary"

_RESPONSE_SCHEMA = "source bigint, cell_range bigint, reached binary"
# The cell index, and whether the cell is already saturated in the sender's own sketch.
_CELL_TYPES = ("<u8", "u1")


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions. Each item has two 64-bit hashes, and source ids are zero-based.

    Attributes:
        team_bits: log2 of the fan-in. A task merges messages from at most ``2**team_bits`` sources.
    """

    depth: int
    width: int
    sources: int
    team_bits: int = 10

    def sketch(self, source: int, hashes: np.ndarray) -> pa.Table:
        """Sketch one source's items, returning one message per non-empty cell range."""
        cells, counts = unique_with_counts(self._cells(hashes))
        return _build_messages(source, cells, counts > 1, self._range_bits(level=1))

    def merge(self, sketches: DataFrame, level: int = 1) -> DataFrame:
        """Merge the sketches of all sources and return one response per message."""
        if self.sources <= 1 << level * self.team_bits:
            return sketches.groupBy("cell_range").applyInArrow(
                _merge_range, _RESPONSE_SCHEMA
            )
        next_range_bits = self._range_bits(level + 1)

        def merge_group(messages: pa.Table) -> pa.Table:
            merged = _MergedSketch(messages)
            return _build_messages(
                messages["team"][0].as_py(), merged.cells, merged.twice, next_range_bits
            )

        def propagate_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            merged = _MergedSketch(messages)
            return merged.answers(
                _decode_responses(merged.cells, responses, next_range_bits)
            )

        group_id = F.shiftright("source", self.team_bits)
        grouped_sketches = sketches.withColumn("team", group_id).groupBy(
            "team", "cell_range"
        )
        coarse_range = F.shiftright(
            "cell_range", self._range_bits(level) - next_range_bits
        )
        parent_responses = self.merge(
            grouped_sketches.applyInArrow(merge_group, SKETCH_SCHEMA), level + 1
        )
        grouped_responses = parent_responses.withColumn(
            "coarser", coarse_range
        ).groupBy("source", "coarser")
        return grouped_sketches.cogroup(grouped_responses).applyInArrow(
            propagate_responses, _RESPONSE_SCHEMA
        )

    def estimated_repeated(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Flag a source's likely duplicates: items whose merged counters are all saturated."""
        cells, inverse = unique_with_inverse(self._cells(hashes))
        saturated = _decode_responses(cells, responses, self._range_bits(level=1))
        return saturated[inverse].reshape(self.depth, -1).all(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return each item's cell index in every sketch row, flattened in row-major order."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            ((hashes[0] + rows * hashes[1]) % width + rows * width)
            .view(np.int64)
            .ravel()
        )

    def _range_bits(self, level: int) -> int:
        """Return log2 of the range size at ``level``, giving about one range per merged source."""
        merged_bits = min(level * self.team_bits, (self.sources - 1).bit_length())
        return max((self.depth * self.width).bit_length() - merged_bits, 0)


class _MergedSketch:
    """The sum of sketch messages: non-zero ``cells``, with ``twice`` flagging saturated ones."""

    def __init__(self, messages: pa.Table):
        decoded = [
            decompress(_CELL_TYPES, payload)
            for payload in messages["cells"].to_pylist()
        ]
        cells, saturated = map(np.concatenate, zip(*decoded, strict=True))
        self.cells, inverse = unique_with_inverse(cells)
        self.twice = np.bincount(inverse, 1 + saturated) > 1
        self._senders = messages.select(["source", "cell_range"])
        self._places = np.split(
            inverse, np.cumsum([len(sender_cells) for sender_cells, _ in decoded])[:-1]
        )

    def answers(self, saturated: np.ndarray) -> pa.Table:
        """Build each sender's response: a saturation bitmap with one bit per cell it sent."""
        bitmaps = [
            np.packbits(saturated[indices]).tobytes() for indices in self._places
        ]
        return self._senders.append_column("reached", pa.array(bitmaps, pa.binary()))


def _merge_range(messages: pa.Table) -> pa.Table:
    merged = _MergedSketch(messages)
    return merged.answers(merged.twice)


def _build_messages(
    source: int, cells: np.ndarray, saturated: np.ndarray, range_bits: int
) -> pa.Table:
    spans = _slice_by_range(cells, range_bits)
    payloads = [compress(_CELL_TYPES, cells[span], saturated[span]) for span in spans]
    columns = {
        "source": np.full(len(spans), source),
        "cell_range": cells[[span.start for span in spans]] >> range_bits,
        "cells": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def _decode_responses(
    cells: np.ndarray, responses: pa.Table, range_bits: int
) -> np.ndarray:
    saturated = np.zeros(len(cells), bool)
    bitmaps = responses.sort_by("cell_range")["reached"].to_pylist()
    for span, bitmap in zip(_slice_by_range(cells, range_bits), bitmaps, strict=True):
        saturated[span] = np.unpackbits(np.frombuffer(bitmap, np.uint8))[
            : span.stop - span.start
        ]
    return saturated


def _slice_by_range(cells: np.ndarray, range_bits: int) -> list[slice]:
    """Return one slice per cell range. ``cells`` must be sorted in ascending order."""
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(cells >> range_bits), len(cells)])
    ]
