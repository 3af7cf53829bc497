"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.joins import Lookup
from farelane.schema import MONTH_COLUMNS, RAW_FIELDS

_BAND_BITS = 16


def sample_by_month(
    trips: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``1 / downsample_factor`` of each month's trips, rounded up, and add ``sample_weight``.

    Trips with the lowest seeded hash of their fields are selected, so the result is independent of
    input order. The first pass counts rows in 65,536 hash bands to find each month's cutoff; the
    second shuffles only the rows up to the cutoff band.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *RAW_FIELDS), 1)
    # The cutoff is well below this band for all but very small months, so higher bands are merged.
    max_band = (2 << _BAND_BITS) // downsample_factor + 1
    band = F.least(F.shiftright("lot", 63 - _BAND_BITS), F.lit(max_band))
    hashed_trips = trips.withColumn("lot", row_hash).withColumn("band", band)

    month_window = Window.partitionBy(*MONTH_COLUMNS)
    month_total = F.sum("count").over(month_window)
    sample_size = F.ceil(month_total / downsample_factor)
    preceding_count = F.sum("count").over(month_window.orderBy("band")) - F.col("count")
    quotas = (
        hashed_trips.groupBy(*MONTH_COLUMNS, "band")
        .count()
        .withColumns(
            {
                "quota": sample_size - preceding_count,
                "sample_weight": month_total / sample_size,
            }
        )
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*MONTH_COLUMNS, "band").orderBy("lot", *RAW_FIELDS)
    )
    return (
        Lookup(quotas, [*MONTH_COLUMNS, "band"], weight="count")
        .join(hashed_trips)
        .filter(F.col("quota") > 0)
        .withColumn("place", rank_in_band)
        .filter(F.col("place") <= F.col("quota"))
        .select(*trips.columns, "sample_weight")
    )
