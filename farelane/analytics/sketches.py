"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value.

Sketches are built per partition and merged in two stages, first by partition bucket and then
globally, so that no single task has to read every partition's sketches.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.operators.readings import filter_valid_fares
from farelane.schema import MONTH_COLUMNS, ROUTE_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_PRECISION = 14
# KLL sketch size (k) for a rank error of about 0.15%.
RANK_PRECISION = 2000
MERGE_GROUPS = 256

FILTER_WORDS = 4
FILTER_BITS_PER_KEY = 14


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Compute each month's ride count and HyperLogLog sketches of its routes and keys."""
    # Hash the inputs because the sketch ignores empty strings, which are valid values here.
    hashes = {
        "route_sketch": F.xxhash64(*ROUTE_COLUMNS),
        "key_sketch": F.xxhash64("key"),
    }
    partial_sketches = _group_by_partition_bucket(trips, *MONTH_COLUMNS).agg(
        F.count("*").alias("rides"),
        *(
            F.hll_sketch_agg(hashes[name], DISTINCT_PRECISION).alias(name)
            for name in hashes
        ),
    )
    return partial_sketches.groupBy(*MONTH_COLUMNS).agg(
        F.sum("rides").alias("total_ride"),
        *(F.hll_union_agg(name).alias(name) for name in hashes),
    )


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct route and key counts by month, year and overall from monthly sketches."""
    aggregates = [
        F.coalesce(F.sum("total_ride"), F.lit(0)).alias("total_ride"),
        F.hll_sketch_estimate(F.hll_union_agg("route_sketch")).alias("route_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("key_estimate"),
    ]
    rollups = (
        monthly_sketches.groupBy(*keys)
        .agg(*aggregates)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in (
            ("month", MONTH_COLUMNS),
            ("year", MONTH_COLUMNS[:1]),
            ("all", ()),
        )
    )
    return union_by_name(*rollups)


def approx_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 fares by year and hour of day. Every estimate is an observed fare."""
    quantiles = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
    keys = ["pickup_year", "pickup_hour"]
    sketch = F.kll_sketch_agg_double(F.col("fare").cast("double"), RANK_PRECISION)
    partial_sketches = _group_by_partition_bucket(filter_valid_fares(trips), *keys).agg(
        sketch.alias("sketch")
    )
    merged = F.kll_merge_agg_double("sketch", RANK_PRECISION)
    return partial_sketches.groupBy(*keys).agg(
        F.kll_sketch_get_n_double(merged).alias("fare_count"),
        *(
            F.kll_sketch_get_quantile_double(merged, F.lit(q)).alias(name)
            for name, q in quantiles.items()
        ),
    )


def find_heavy_hitter_routes(
    trips: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find every route with more than ``1 / share_denominator`` of all rides, and none below half that.

    A Misra-Gries sketch tracking k routes has an error below 3 / k of the total ride count. k is
    chosen so that this bound equals the distance from the filter threshold to either limit.
    """
    max_tracked = F.lit(12 * share_denominator)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.array(*ROUTE_COLUMNS)), max_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top_routes = F.call_function(
        "approx_top_k_estimate", merged, F.lit(2 * share_denominator)
    )
    route_values = F.from_json("item", "array<string>")
    return (
        _group_by_partition_bucket(trips)
        .agg(sketch.alias("sketch"), F.count("*").alias("rides"))
        # Group by a constant so that empty input yields no rows; a global aggregate would fail.
        .groupBy(F.lit("all"))
        .agg(top_routes.alias("frequent"), F.sum("rides").alias("table_rows"))
        .select(F.inline("frequent"), "table_rows")
        .filter(F.col("count") * share_denominator > F.col("table_rows") * 0.75)
        .select(
            *(
                route_values[position].alias(name)
                for position, name in enumerate(ROUTE_COLUMNS)
            ),
            F.col("count").alias("ride_estimate"),
            "table_rows",
        )
    )


def build_bloom_filter(trips: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the keys, as a DataFrame with one row per block.

    The filter is built and probed with shuffles, so it never has to fit on one machine. It uses
    about two bytes per key and has a false positive rate of about 0.3%.
    """
    num_blocks = F.lit(
        max(math.ceil(trips.count() * FILTER_BITS_PER_KEY / (64 * FILTER_WORDS)), 1)
    )
    return (
        trips.groupBy(_bloom_block_index(num_blocks))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()))
        .withColumn("blocks", num_blocks.cast("bigint"))
    )


def probe_bloom_filter(staged_trips: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return a ``maybe_stored`` flag for each staged key; false means the key is definitely new."""
    size_row = bloom_filter.select("blocks").first()
    word_matches = [
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _bloom_bit_masks().items()
    ]
    return (
        staged_trips.dropna(subset=["key"])
        .groupBy("key")
        .agg(F.count("*").alias("staged_rows"))
        .select("*", _bloom_block_index(F.lit(size_row.blocks if size_row else 1)))
        .join(bloom_filter, "block", "left")
        .select("key", "staged_rows", reduce(and_, word_matches).alias("maybe_stored"))
        .fillna(False)
    )


def _group_by_partition_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("tasks", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "tasks"
    )


def _bloom_block_index(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key"), num_blocks).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Build a key's mask for each word, taking two bit positions from 6-bit slices of a second hash."""
    mask_hash = F.xxhash64(F.lit("bits"), "key")

    def bit_mask(index: int) -> Column:
        position = F.shiftright(mask_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        f"word_{i}": bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i in range(FILTER_WORDS)
    }
