"""Data quality diagnostics for trip tables, including issues the default suite does not catch."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.functions.geo import DROPOFF, PICKUP
from farelane.functions.times import pickup_second
from farelane.functions.values import is_numeric, concat_matching_names
from farelane.operators.joins import Lookup, semi_join_by_hash
from farelane.operators.readings import (
    has_valid_coordinates,
    with_fare,
    with_coordinates,
)
from farelane.operators.records import clean_rows
from farelane.schema import MONTH_COLUMNS, RAW_FIELDS
from farelane.workspace import materialize

PLAUSIBLE_PASSENGERS = ("1", "2", "3", "4", "5", "6")

_VALUE_FIELDS = RAW_FIELDS[1:]


def find_key_conflicts(trips: DataFrame) -> Lookup:
    """Find duplicate keys and their ``row_count``, reading only the key column."""
    key_counts = trips.groupBy("key").agg(F.count("key").alias("row_count"))
    return Lookup(
        key_counts.filter(F.col("row_count") > 1), ["key"], weight="row_count"
    )


def describe_duplicate_keys(trips: DataFrame) -> DataFrame:
    """Return the row count, month count and conflicting fields for each duplicate key."""
    field_differs = {name: F.min(name) != F.max(name) for name in _VALUE_FIELDS}
    return (
        find_key_conflicts(trips)
        .join(trips)
        .groupBy("key", "row_count")
        .agg(
            F.count_distinct("pickup_year_month").alias("month_count"),
            concat_matching_names(field_differs).alias("differing_fields"),
        )
    )


def diff_delivery(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each cleaned staged trip as ``new``, ``replayed`` or ``changed``.

    ``stored_versions`` counts the stored rows with the same key. For a changed trip,
    ``changed_fields`` lists the fields whose value matches none of those rows. Versions are never
    joined pairwise, so the cost stays linear even for a key with many rows on both sides.
    """
    cleaned = materialize(clean_rows(staged).select(*RAW_FIELDS))
    candidates = semi_join_by_hash(stored.select(*RAW_FIELDS), cleaned, ["key"])
    stored_lookup = Lookup(
        candidates.withColumn("status", F.lit("replayed")), RAW_FIELDS
    )
    version_counts = Lookup(
        stored_lookup.frame.groupBy("key").agg(F.count("*").alias("stored_versions")),
        ["key"],
    )
    matched = materialize(
        stored_lookup.join(version_counts.join(cleaned), "left")
        .fillna({"status": "changed"})
        .select(*RAW_FIELDS, "status", "stored_versions")
    )
    is_changed = F.col("status") == "changed"
    return union_by_name(
        _with_changed_fields(matched.filter(is_changed), stored_lookup.frame),
        matched.filter(~is_changed),
        version_counts.join(cleaned, "anti"),
    ).fillna({"status": "new", "stored_versions": 0})


def _with_changed_fields(changed: DataFrame, stored: DataFrame) -> DataFrame:
    fields = list(_VALUE_FIELDS)
    candidates = semi_join_by_hash(stored, changed, ["key"])
    stored_values = candidates.unpivot("key", fields, "field", "value").distinct()
    value_lookup = Lookup(
        stored_values.withColumn("known", F.lit(True)), ["key", "field", "value"]
    )
    field_changed = {
        name: F.bool_or((F.col("field") == name) & F.col("known").isNull())
        for name in fields
    }
    return (
        value_lookup.join(
            changed.unpivot(changed.columns, fields, "field", "value"), "left"
        )
        .groupBy(changed.columns)
        .agg(concat_matching_names(field_changed).alias("changed_fields"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column of an all-string table in a single scan.

    Value frequencies are aggregated first, so each distinct value is evaluated only once.
    """
    frequencies = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Ensure every column gets an output row, even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("frequency")
    )
    value = F.col("value")
    frequency = F.col("frequency")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    conditions = {
        "null": value.isNull(),
        "empty": value == "",
        "numeric": is_numeric(value),
    }
    return (
        union_by_name(frequencies, placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            *(
                F.sum(F.when(condition, frequency).otherwise(0)).alias(f"{name}_count")
                for name, condition in conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.char_length(value)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def count_implausible_values_by_month(trips: DataFrame) -> DataFrame:
    """Count rows per month with an implausible fare, pickup time, location or passenger count."""
    violations = {
        "no_fare": F.col("fare").isNull(),
        "nonpositive_fare": F.coalesce(F.col("fare") <= 0, F.lit(False)),
        "bad_time": pickup_second().isNull(),
        "bad_pickup": ~has_valid_coordinates(PICKUP),
        "bad_dropoff": ~has_valid_coordinates(DROPOFF),
        "bad_passengers": ~F.col("passenger_count").isin(*PLAUSIBLE_PASSENGERS),
    }
    return (
        with_fare(with_coordinates(trips, PICKUP, DROPOFF))
        .withColumns(violations)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in violations),
            F.count_if(reduce(or_, map(F.col, violations))).alias("faulty_rows"),
        )
    )
