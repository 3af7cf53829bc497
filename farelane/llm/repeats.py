"""Handle skew from duplicate rows, which hash partitioning cannot distribute across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.joins import Lookup


def find_hot_keys(
    df: DataFrame, key: str, weight: Column | int = 1, threshold: int = 1
) -> Lookup:
    """Find duplicated non-null values of ``key`` whose total ``weight`` exceeds ``threshold``."""
    is_hot = (F.count(key) > 1) & (F.sum(F.lit(weight)) > threshold)
    flagged_keys = df.groupBy(key).agg(is_hot.alias("is_heavy"))
    return Lookup(flagged_keys.filter("is_heavy").select(key), [key])


def deduplicate_hot_keys(df: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Deduplicate only the rows with a hot key, so the other rows skip the aggregation."""
    return hot_keys.join(df, "anti").union(hot_keys.join(df, "semi").distinct())
