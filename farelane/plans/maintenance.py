"""Trip table maintenance: data repairs, a typed copy for analysts and partitioning by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.functions.times import pickup_second
from farelane.functions.values import (
    fare,
    is_numeric,
    concat_matching_names,
    number,
    parse_unsigned_int,
)
from farelane.operators.months import MonthSet
from farelane.schema import MONTH_COLUMNS, RAW_FIELDS, ROUTE_COLUMNS
from farelane.sources.datasets import restore_partition_values
from farelane.sources.tables import read_table, rewrite_table, save_table
from farelane.workspace import scratch_scope

_TRAILING_N_PATTERN = r"\A(\d*+)n\z"


def without_stray_letters(trips: DataFrame) -> DataFrame:
    """Strip the trailing ``n`` from passenger counts such as ``1n`` and drop resulting duplicates.

    The ``n`` is left over from an escaped newline in a legacy loader. Only the months that
    contain affected rows are shuffled.
    """
    affected_months = MonthSet(
        trips.filter(F.col("passenger_count").rlike(_TRAILING_N_PATTERN))
    )
    repaired = affected_months.rows_within(trips).withColumn(
        "passenger_count",
        F.regexp_replace("passenger_count", _TRAILING_N_PATTERN, "$1"),
    )
    return affected_months.rows_outside(trips).unionByName(repaired.distinct())


@scratch_scope()
def repair_passenger_counts(spark: SparkSession, table: str) -> str:
    """Repair passenger counts with a crash-safe table rewrite and return the backup table name."""
    return rewrite_table(spark, table, without_stray_letters)


def cast_trip_fields(trips: DataFrame) -> DataFrame:
    """Cast the raw fields to their types; ``bad_fields`` lists those that are null after casting."""
    typed_trips = trips.select(*RAW_FIELDS).withColumns(
        {
            "fare_amount": fare(),
            "pickup_datetime": F.timestamp_seconds(pickup_second()),
            **{
                name: F.when(is_numeric(F.col(name)), number(F.col(name)))
                for name in ROUTE_COLUMNS
            },
            "passenger_count": parse_unsigned_int(F.col("passenger_count")),
        }
    )
    null_checks = {name: F.col(name).isNull() for name in RAW_FIELDS[1:]}
    return typed_trips.withColumn("bad_fields", concat_matching_names(null_checks))


def write_typed_table(spark: SparkSession, table: str, typed_table: str) -> None:
    """Write a copy of a trip table with numeric and timestamp types, overwriting any existing copy."""
    save_table(cast_trip_fields(read_table(spark, table)), typed_table)


def partition_by_month(spark: SparkSession, table: str, partitioned_table: str) -> None:
    """Write a copy of a trip table partitioned by month, overwriting any existing copy."""
    save_table(read_table(spark, table), partitioned_table, partition_by=MONTH_COLUMNS)


def build_month_manifest(spark: SparkSession, table: str) -> DataFrame:
    """Return each month's row count, distinct key count, pickup time range and data file count."""
    trips = restore_partition_values(
        spark.table(table).withColumn("file", F.col("_metadata.file_name")),
        MONTH_COLUMNS,
    )
    file_stats = trips.groupBy(*MONTH_COLUMNS, "file").agg(
        F.count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    key_counts = trips.groupBy(*MONTH_COLUMNS).agg(
        F.count_distinct("key").alias("key_count")
    )
    return (
        union_by_name(file_stats, key_counts)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("key_count").alias("key_count"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.count("file").alias("file_count"),
        )
    )
