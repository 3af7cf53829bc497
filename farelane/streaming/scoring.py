"""Streaming fare alerts and scoring based on historical trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.analytics.fares import filter_paid_rides, compute_median_route_fares
from farelane.functions.geo import CELL_PAIR
from farelane.models.tariff import Tariff
from farelane.operators.joins import Lookup
from farelane.schema import MONTH_COLUMNS, RAW_FIELDS
from farelane.streaming.ingestion import append_trips


def alert_on_fares(
    messages: DataFrame,
    history: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    factor: int = 3,
    min_history: int = 5,
) -> StreamingQuery:
    """Append trips whose fare exceeds ``factor`` times the median for their pickup and dropoff cells.

    Medians are computed once per query start. Redelivered trips do not produce duplicate alerts.
    """
    medians = compute_median_route_fares(filter_paid_rides(history)).filter(
        F.col("history_rides") >= min_history
    )
    median_lookup = Lookup(medians, CELL_PAIR)

    def build_alerts(trips: DataFrame) -> DataFrame:
        return (
            median_lookup.join(filter_paid_rides(trips))
            .filter(F.col("fare") > F.col("usual_fare") * factor)
            .select(
                *RAW_FIELDS,
                F.col("usual_fare").cast("double"),
                "history_rides",
                *MONTH_COLUMNS
            )
        )

    return append_trips(messages, build_alerts, table, checkpoint, interval)


def score_fares(
    messages: DataFrame,
    model_path: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every trip with the ``expected_fare`` predicted by a saved tariff model."""
    tariff = Tariff.load(messages.sparkSession, model_path)

    def score_trips(trips: DataFrame) -> DataFrame:
        return tariff.apply(trips.select(*RAW_FIELDS, *MONTH_COLUMNS), "expected_fare")

    return append_trips(messages, score_trips, table, checkpoint, interval)
