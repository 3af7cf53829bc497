"""Deduplication of an incoming batch against a much larger stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelane.operators.joins import semi_join_by_hash
from farelane.operators.months import in_month_buckets, collect_month_buckets
from farelane.schema import RAW_FIELDS
from farelane.workspace import materialize_with_metrics


def anti_join_stored(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not in ``stored``. Reads ``incoming`` twice.

    Stored rows are prefiltered by key hash before the full keys are compared.
    """
    candidate_keys = semi_join_by_hash(stored.select(*keys), incoming, keys)
    return incoming.join(candidate_keys, list(keys), "anti").select(incoming.columns)


def unstored_trips(
    stored: DataFrame, trips: DataFrame, keys: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Return the trips not already in ``stored``, scanning only the relevant month partitions."""
    trips, metrics = materialize_with_metrics(trips, months=collect_month_buckets())
    return anti_join_stored(
        stored.filter(in_month_buckets(metrics["months"])), trips, keys
    )
