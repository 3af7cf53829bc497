"""Helpers to limit the memory usage of an executor's Python workers.

Spark reuses workers, and a stage with two Python operators leaves two workers per core. Their
allocators retain freed memory, so each worker would otherwise stay at its peak memory usage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from farelane.llm.arrays import SLICE_BYTES
from farelane.session import default_settings

T = TypeVar("T")
BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Just under two slices of text, so a batch does not leave a tiny third slice.
BATCH_BYTES = SLICE_BYTES * 15 // 8

_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# malloc_trim is only available in glibc.
_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Use small Parquet reader and Arrow batch sizes, unless they are explicitly configured.

    A task holds several off-heap copies of its Arrow batch, and wide rows fill the default 64 MB.
    Reading thousands of texts at once also allocates arrays large enough to force heap growth.
    The settings apply only to actions inside the block, not to a DataFrame evaluated later.
    """
    return default_settings(spark, _BATCH_SETTINGS)


def release_memory() -> None:
    """Return this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM is not None:
        _MALLOC_TRIM(ctypes.c_size_t(0))


def release_memory_and_return(result: T) -> T:
    """Release the temporary memory used to compute ``result``, then return it unchanged."""
    release_memory()
    return result


def tidy(step: BatchTransform) -> BatchTransform:
    """Decorate a batch transform to release its working memory after the task's last batch."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return wrapper
