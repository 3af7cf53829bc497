"""Ordered window computations that scale to groups of any size.

A plain window processes a whole group in one task. Here the ordering column is split into ranges
(bands): one window runs within each band, and a second combines them using one row per band.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 16


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str, band_bits: int = 16
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group; null for the first row.

    ``order_col`` must be an integer column, unique within a group, so a band has at most
    ``2 ** band_bits`` rows.
    """
    struct_cols = [
        order_col,
        *(name for name in df.columns if name not in (*group_cols, order_col)),
    ]
    banded = df.select(
        *group_cols,
        F.shiftright(order_col, band_bits).alias("band"),
        F.struct(*struct_cols).alias("row"),
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(
        F.col("row")[order_col]
    )
    lagged_rows = banded.withColumn("previous", F.lag("row").over(band_window)).dropna(
        subset=["previous"]
    )

    band_bounds = banded.groupBy(*group_cols, "band").agg(
        F.min("row").alias("row"), F.max("row").alias("last_row")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("band")
    first_rows = band_bounds.withColumn(
        "previous", F.lag("last_row").over(group_window)
    ).drop("last_row")
    return lagged_rows.unionByName(first_rows).select(*group_cols, "row.*", "previous")


def with_running_totals(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add running totals to a histogram with one row per group and numeric value.

    For each weight column this adds ``<weight>_so_far``, the group's cumulative sum up to and
    including the current value, and ``<weight>_in_all``, the group total.
    """
    banded = histogram.withColumn("_band", _magnitude_band(F.col(value_col)))
    keys = [*group_cols, "_band"]

    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    preceding_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    band_totals = band_totals.select(
        *keys,
        *(
            F.sum(name).over(preceding_bands).alias(f"{name}_so_far")
            for name in weight_cols
        ),
        *(F.sum(name).over(all_bands).alias(f"{name}_in_all") for name in weight_cols),
    )

    band_window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.coalesce(f"{name}_so_far", F.lit(0))
        + F.sum(name).over(band_window)
        for name in weight_cols
    }
    return banded.join(band_totals, keys).withColumns(running_totals).drop("_band")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group, with a column for each entry of ``percentiles``.

    Percentile p is the smallest value with at least p% of the values at or below it, so 0 gives
    the minimum and 100 the maximum. Null values are ignored; group keys must not be null.
    ``extra_aggs`` are additional aggregates over the distinct values and their ``frequency``.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("frequency")
    )
    cumulative = with_running_totals(histogram, group_cols, value_col, ["frequency"])

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("frequency_so_far") * 100 >= F.col("frequency_in_all") * percent
        )
        return F.min(F.when(meets_threshold, F.col(value_col)))

    percentile_aggs = [
        percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(*extra_aggs, *percentile_aggs)


def _magnitude_band(value: Column) -> Column:
    """Bin numbers into order-preserving bands about 4% wide (under 2,100 for 64-bit values)."""
    as_double = value.cast("double")
    band = F.floor(
        F.signum(as_double) * F.log2(F.abs(as_double) + 1) * _BANDS_PER_DOUBLING
    )
    # A non-nullable join key avoids an inferred null filter on one side, so both share one shuffle.
    return F.coalesce(band, F.lit(0))
