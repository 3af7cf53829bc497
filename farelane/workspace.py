"""Scratch space on shared cluster storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelane.filesystem import Location
from farelane.session import default_settings, is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="farelane-"))
        checkpoint_dir = context.getCheckpointDir()
    return Location(spark, checkpoint_dir).uri()


class Workspace:
    """A unique directory, with a database of the same name, for the files and tables of one run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"farelane_{uuid.uuid4().hex}"
        self._root = f"{shared_folder(spark)}/{self._name}"

    def path(self, name: str) -> str:
        """Return the URI of a file or directory in this workspace."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace, creating the database if needed."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {{folder}}",
            folder=self.path("tables"),
        )
        return f"{self._name}.{name}"

    def reopen(self) -> None:
        """Switch to an empty database over the same files, simulating an application restart."""
        self._name = f"farelane_{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.

    Args:
        options: Parquet writer options that override the defaults.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/farelane_scratch_{uuid.uuid4().hex}"
    frame.write.options(**(options or {})).parquet(path)
    scratch_locations = _scoped_locations.get()
    if scratch_locations is None:
        Location(spark, path).remove_at_exit()
    else:
        scratch_locations.append(Location(spark, path))
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def materialized(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the block exits. Data materialized in the block uses the outer scope."""
    outer_locations = _scoped_locations.get()
    with scratch_scope():
        materialized_df = materialize(frame, options)
        _scoped_locations.set(outer_locations)
        yield materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Configure Spark to delete shuffle files as soon as each action completes.

    Intended for steps that only materialize or collect, whose shuffle output is never reused.
    """
    return default_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized inside the block on exit."""
    scratch_locations: list[Location] = []
    token = _scoped_locations.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in scratch_locations:
            location.remove()
