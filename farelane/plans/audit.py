"""Reconciliation of published reports against their source trip table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.functions.values import fare
from farelane.plans.reports import MAIN_REPORTS, Report
from farelane.sources.tables import snapshot_table

# Half a unit in a fare's last decimal place.
FARE_TOLERANCE = 0.00005


def audit_reports(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Return the groups where the four reports differ from a trip table; empty if up to date.

    The ``finding`` is ``missing`` if only the table has the group, ``left_over`` if only the report
    has it, and ``wrong`` if ride counts or fare totals differ. A missing report is treated as empty.
    """
    trips = snapshot_table(spark, table)
    return union_by_name(
        *(
            _reconcile_report(report, report.read(spark, root), trips)
            for report in MAIN_REPORTS
        )
    )


def _reconcile_report(
    report: Report, published: DataFrame, trips: DataFrame
) -> DataFrame:
    """Find discrepancies by aggregating the union of both sides: one shuffle versus two for a join."""
    combined = union_by_name(
        published.select(*report.keys, "total_ride", "total_fare_amount"),
        trips.select(*report.keys, F.lit(1).alias("ride"), fare().alias("fare")),
    )
    totals = combined.groupBy(*report.keys).agg(
        F.coalesce(F.sum("total_ride"), F.lit(0)).alias("report_rides"),
        F.count("ride").alias("table_rides"),
        F.sum("total_fare_amount").alias("report_fare"),
        F.sum("fare").cast("double").alias("table_fare"),
    )
    label_columns = [
        F.lit(report.name).alias("report"),
        *report.keys,
        _classify_discrepancy().alias("finding"),
    ]
    return totals.select(*label_columns, *totals.drop(*report.keys).columns).dropna(
        subset=["finding"]
    )


def _classify_discrepancy() -> Column:
    report_fare = F.col("report_fare")
    table_fare = F.col("table_fare")
    is_mismatch = (
        (F.col("report_rides") != F.col("table_rides"))
        | (report_fare.isNull() != table_fare.isNull())
        | (F.abs(report_fare - table_fare) > FARE_TOLERANCE)
    )
    return (
        F.when(F.col("report_rides") == 0, "missing")
        .when(F.col("table_rides") == 0, "left_over")
        .when(is_mismatch, "wrong")
    )
