"""Helpers for reading, writing and registering catalog tables.

Without a metastore, the catalog loses its table metadata when the application ends. The data
directories remain, so a table is re-registered from its directory on the next access.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.filesystem import Location
from farelane.session import default_settings
from farelane.sources.datasets import repartition_for_write, restore_partition_values
from farelane.workspace import materialize

STREAM_METADATA_DIR = "_spark_metadata"

_COLUMNS_FILE = "_columns.json"
_INFER_PARTITION_TYPES = "spark.sql.sources.partitionColumnTypeInference.enabled"


@dataclass(frozen=True)
class TableLayout:
    """Storage metadata for a catalog table. A view has no location or file format."""

    location: str | None
    file_format: str | None
    partition_columns: tuple[str, ...]
    is_external: bool


def table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Return a table's storage metadata, first re-registering it from its directory if needed."""
    table_exists(spark, name)
    section, partition_columns, details = None, [], {}
    for label, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if label in ("# col_name", ""):
            continue
        if label.startswith("# "):
            section = label
        elif section == "# Partition Information":
            partition_columns.append(label)
        elif section is not None:
            details[label] = value
    return TableLayout(
        location=details.get("Location"),
        file_format=details.get("Provider"),
        partition_columns=tuple(partition_columns),
        is_external=details.get("Type") == "EXTERNAL",
    )


def table_location(spark: SparkSession, name: str) -> str:
    """Return a table's location, falling back to its default location in the database."""
    if spark.catalog.tableExists(name):
        return table_layout(spark, name).location
    locations = (
        Location(spark, marker).read_text()
        for marker in sorted(_list_relocation_markers(spark, name))[::-1]
    )
    return next(filter(None, locations), None) or _default_location(spark, name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table exists, re-registering it if only its directory remains."""
    if spark.catalog.tableExists(name):
        return True
    folder = table_location(spark, name)
    has_files = (
        Location(spark, folder).has_data() or _columns_file(spark, folder).exists()
    )
    if has_files:
        register_table(spark, name, folder)
    return has_files


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet files as an external table with string partition values."""
    location = Location(spark, path)
    columns_file = _columns_file(spark, path)
    if not location.is_file() and not location.has_data() and columns_file.exists():
        _create_table(
            spark, name, location.uri(), **json.loads(columns_file.read_text())
        )
        return
    with default_settings(spark, {_INFER_PARTITION_TYPES: "false"}):
        spark.catalog.createTable(name, path=location.uri(), source="parquet")
    _recover_partitions(spark, name)


def prepare_table_for_append(
    spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create the table if missing, or recover partitions left by an interrupted write."""
    if table_exists(spark, name):
        _require_non_streaming_table(spark, name)
        _recover_partitions(spark, name)
    else:
        _create_table(
            spark,
            name,
            table_location(spark, name),
            schema.toNullable().toDDL(),
            partition_by,
        )
        _write_columns_file(spark, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, including rows that streams have appended since the last read."""
    layout = table_layout(spark, name)
    spark.catalog.refreshTable(name)
    return restore_partition_values(spark.table(name), layout.partition_columns)


def snapshot_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a snapshot of a table, so every action sees the same rows despite concurrent appends.

    For a Parquet table, this pins the file listing without copying any data.
    """
    layout = table_layout(spark, name)
    if layout.file_format != "parquet":
        return materialize(read_table(spark, name))
    snapshot = spark.read.schema(spark.table(name).schema).parquet(layout.location)
    return restore_partition_values(snapshot, layout.partition_columns)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or overwrite a table with ``df``. An external table keeps its location.

    With ``partition_by``, a small partition is written as one file and a large one as several.
    """
    spark = df.sparkSession
    writer = (
        repartition_for_write(df, partition_by)
        .write.format("parquet")
        .partitionBy(*partition_by)
    )
    folder = table_location(spark, name)
    is_managed = table_exists(spark, name) and not table_layout(spark, name).is_external
    if not is_managed and Location(spark, folder).exists():
        writer = writer.option("path", folder)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").saveAsTable(
        name
    )
    _write_columns_file(spark, name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    layout = table_layout(spark, name)
    _require_non_streaming_table(spark, name)
    aligned = df.select(spark.table(name).columns)
    repartition_for_write(aligned, layout.partition_columns).write.insertInto(name)


def rewrite_table(
    spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame]
) -> str:
    """Rewrite a table by applying ``transform`` to it, and return the backup table's name.

    The new data is fully written to a staging table before the names are swapped, and no files are
    deleted. An interrupted run therefore loses no data and can be completed by retrying.
    """
    staging_table = f"{name}_successor"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(staging_table):
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")

    version_id = uuid.uuid4().hex[:12]
    if spark.catalog.tableExists(staging_table):
        spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {name}_abandoned_{version_id}"
        )

    layout = table_layout(spark, name)
    _require_non_streaming_table(spark, name)
    new_location = posixpath.join(
        posixpath.dirname(layout.location), f"{name.split('.')[-1]}_{version_id}"
    )
    transformed = repartition_for_write(
        transform(read_table(spark, name)), layout.partition_columns
    )
    writer = transformed.write.format("parquet").partitionBy(*layout.partition_columns)
    writer.option("path", new_location).saveAsTable(staging_table)
    _write_columns_file(spark, staging_table)
    _write_relocation_marker(spark, name, new_location)

    backup_table = f"{name}_before_{version_id}"
    spark.sql(f"ALTER TABLE {name} RENAME TO {backup_table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
    if layout.partition_columns:
        # Renaming moves a managed table's directory, but not all catalogs update partition paths.
        spark.sql(f"REPAIR TABLE {backup_table} SYNC PARTITIONS")
    if layout.is_external:
        _write_relocation_marker(spark, backup_table, layout.location)
    return backup_table


def _default_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_uri}/{table.lower()}"


def _list_relocation_markers(spark: SparkSession, name: str) -> list[str]:
    """List the numbered marker files that record a table's location after each rewrite."""
    return Location(spark, f"{_default_location(spark, name)}.moved/[0-9]*").matches()


def _write_relocation_marker(spark: SparkSession, name: str, folder: str) -> None:
    marker_path = f"{_default_location(spark, name)}.moved/{len(_list_relocation_markers(spark, name)):06}"
    Location(spark, marker_path).write_bytes(folder.encode())


def _create_table(
    spark: SparkSession,
    name: str,
    folder: str,
    columns: str,
    partition_by: Sequence[str],
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    ddl = f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION {{folder}}"
    spark.sql(ddl, folder=folder)


def _columns_file(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/{_COLUMNS_FILE}")


def _write_columns_file(spark: SparkSession, name: str) -> None:
    """Save the schema to a sidecar file if the table has no data files to infer it from."""
    layout = table_layout(spark, name)
    if not Location(spark, layout.location).has_data():
        columns = spark.table(name).schema.toDDL()
        metadata = {"columns": columns, "partition_by": layout.partition_columns}
        _columns_file(spark, layout.location).write_bytes(json.dumps(metadata).encode())


def _recover_partitions(spark: SparkSession, name: str) -> None:
    if table_layout(spark, name).partition_columns:
        spark.catalog.recoverPartitions(name)


def _require_non_streaming_table(spark: SparkSession, name: str) -> None:
    if Location(spark, f"{table_location(spark, name)}/{STREAM_METADATA_DIR}").exists():
        raise ValueError(
            f"{name} is written by a stream, whose log must list all of its files"
        )
