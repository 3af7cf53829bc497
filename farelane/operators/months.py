"""Month filters that support partition pruning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.joins import Lookup
from farelane.schema import MONTH_COLUMNS

_NUM_BUCKETS = 4096


class MonthSet:
    """The distinct months in a DataFrame. Malformed times can make the set arbitrarily large."""

    def __init__(self, rows: DataFrame):
        self._lookup = Lookup(
            rows.select(*MONTH_COLUMNS).distinct(),
            MONTH_COLUMNS,
            buckets=collect_month_buckets(),
        )

    def rows_within(self, rows: DataFrame) -> DataFrame:
        """Keep the rows in these months, pruning partitions of a table partitioned by month."""
        candidates = rows.filter(in_month_buckets(self._lookup.metrics["buckets"]))
        return self._lookup.join(candidates, "semi").select(rows.columns)

    def rows_outside(self, rows: DataFrame) -> DataFrame:
        """Keep the rows that are not in these months."""
        return self._lookup.join(rows, "anti").select(rows.columns)


def collect_month_buckets() -> Column:
    """Return an aggregate that collects the months' hash buckets, a set of bounded size."""
    return F.collect_set(_month_bucket())


def in_month_buckets(buckets: list[int] | None) -> Column:
    """Return a predicate for the given buckets, which Spark uses for partition pruning."""
    return _month_bucket().isin(buckets or [])


def _month_bucket() -> Column:
    return F.pmod(F.xxhash64("pickup_year_month"), F.lit(_NUM_BUCKETS))
