"""Anomaly scoring for trips."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import (
    DISTRICT_GRID,
    DROPOFF,
    PICKUP,
    distance_km,
    grid_position,
    encode_location_id,
)
from farelane.functions.times import hour_of_week, month_number, pickup_second
from farelane.models.tariff import Tariff
from farelane.operators.joins import Lookup
from farelane.operators.readings import (
    with_pushdown_barrier,
    with_fare,
    with_coordinates,
)
from farelane.schema import RAW_FIELDS

SCORE_COMPONENTS = ("fare", "distance", "place", "time")

# Maps each frequency table's outcome column to the context column it is conditioned on. The grid
# and the calendar limit each context to 120,000 distinct outcomes.
_FREQUENCY_TABLE_CONTEXTS = {
    "pickup_cell": None,
    "dropoff_cell": "pickup_cell",
    "km_band": "district",
    "month": None,
    "part_of_day": "district",
}
_MIN_SPREAD = 0.02


def score_trip_anomalies(trips: DataFrame) -> DataFrame:
    """Add ``unusual_score``, the sum of four surprisals, and ``main_reason``, the largest's name.

    A surprisal is the log of how much less likely a value is than a typical trip's. The fare is
    compared with the fitted tariff for that distance and time; distance and time of day with
    other trips from the same district; the month with all trips. The place component scores the
    route: the pickup cell among all trips, and the dropoff cell given the pickup cell. Missing or
    invalid values are scored like a value seen only once.
    """
    features = _build_features(trips, Tariff.fit(trips))
    is_first_table = F.col("table") == 0
    frequency_tables = Lookup(
        _build_frequency_tables(features),
        ["table", "context", "outcome"],
        **{
            name: F.coalesce(F.sum(F.when(is_first_table, F.col(name))), F.lit(0))
            for name in ("rides", "fares", "fare_errors")
        },
    )
    totals = frequency_tables.metrics
    missing_surprisal = F.lit(math.log(totals["rides"] + 1))
    error_scale = max(totals["fare_errors"] / max(totals["fares"], 1), _MIN_SPREAD)

    scored_df = features
    for table_id, outcome in enumerate(_FREQUENCY_TABLE_CONTEXTS):
        joined_df = frequency_tables.join(
            scored_df.select("*", *_frequency_table_key(table_id, outcome)), "left"
        )
        scored_df = joined_df.select(
            *scored_df.columns, F.col("surprise").alias(f"{outcome}_rarity")
        )

    def get_surprisal(outcome: str, default: Column = missing_surprisal) -> Column:
        return F.coalesce(f"{outcome}_rarity", default)

    # Missing coordinates also make distance and price null; penalize that once, under "place".
    surprisals = {
        "fare": F.coalesce(
            F.col("fare_error") / error_scale,
            F.when(F.col("fare") > 0, 0.0),
            missing_surprisal,
        ),
        "distance": get_surprisal("km_band", default=F.lit(0.0)),
        "place": F.coalesce(
            F.col("pickup_cell_rarity") + F.col("dropoff_cell_rarity"),
            missing_surprisal,
        ),
        "time": F.greatest(get_surprisal("month"), get_surprisal("part_of_day")),
    }
    component_cols = [F.col(f"{name}_surprise") for name in SCORE_COMPONENTS]
    max_position = F.array_position(
        F.array(*component_cols), F.greatest(*component_cols)
    ).cast("int")
    return (
        scored_df.select(
            *RAW_FIELDS,
            *(surprisals[name].alias(f"{name}_surprise") for name in SCORE_COMPONENTS),
        )
        .withColumn("unusual_score", sum(component_cols))
        .withColumn(
            "main_reason", F.element_at(F.lit(list(SCORE_COMPONENTS)), max_position)
        )
    )


def _build_features(trips: DataFrame, tariff: Tariff) -> DataFrame:
    epoch_seconds = F.col("pickup_second")
    parsed_df = with_fare(with_coordinates(trips.select(*RAW_FIELDS), PICKUP, DROPOFF))
    return with_pushdown_barrier(
        tariff.with_price(
            parsed_df.withColumn("pickup_second", pickup_second()), "price"
        ),
        fare_error=F.abs(F.log(F.col("fare").cast("double") / F.col("price"))),
        district=encode_location_id(*grid_position(PICKUP, DISTRICT_GRID)),
        pickup_cell=encode_location_id(*grid_position(PICKUP)),
        dropoff_cell=encode_location_id(*grid_position(DROPOFF)),
        km_band=F.floor(2 * F.log2(distance_km() + 1)),
        month=month_number(epoch_seconds).cast("bigint"),
        part_of_day=F.floor(hour_of_week(epoch_seconds) % 24 / 3),
    )


def _frequency_table_key(table_id: int, outcome: str) -> list[Column]:
    context = _FREQUENCY_TABLE_CONTEXTS[outcome]
    context_col = F.lit(0) if context is None else F.coalesce(context, F.lit(0))
    return [
        F.lit(table_id).alias("table"),
        context_col.cast("bigint").alias("context"),
        F.col(outcome).alias("outcome"),
    ]


def _build_frequency_tables(features: DataFrame) -> DataFrame:
    """Build all frequency tables and sum the fare errors in a single pass."""
    keys = [
        F.struct(*_frequency_table_key(table_id, outcome))
        for table_id, outcome in enumerate(_FREQUENCY_TABLE_CONTEXTS)
    ]
    window = Window.partitionBy("table", "context")
    mean_log_count = F.sum(F.col("rides") * F.log("rides")).over(window) / F.sum(
        "rides"
    ).over(window)
    return (
        features.select(F.inline(F.array(*keys)), "fare_error")
        .dropna(subset=["outcome"])
        .groupBy("table", "context", "outcome")
        .agg(
            F.count("*").alias("rides"),
            F.count("fare_error").alias("fares"),
            F.sum("fare_error").alias("fare_errors"),
        )
        .withColumn("surprise", F.greatest(mean_log_count - F.log("rides"), F.lit(0.0)))
    )
