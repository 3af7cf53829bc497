"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.types import StructType

from farelane.analytics import queries as analytics
from farelane.operators import records, rollups
from farelane.quality import queries as quality
from farelane.schema import TRIP_TOPIC
from farelane.sources import archive
from farelane.streaming.live_reports import TOP_ROUTES
from tests.comparing import get_executed_plan


def test_cleaning_does_not_repeat_decoding_or_splitting(spark, small_data):
    messages_df = records.filter_topics(
        archive.trip_messages(spark, small_data), [TRIP_TOPIC]
    )
    lines_df = records.unwrap_messages(messages_df.select("value"))
    plan = get_executed_plan(records.clean_rows(records.parse_lines(lines_df)))
    assert plan.count("get_json_object") == get_executed_plan(lines_df).count(
        "get_json_object"
    )
    assert plan.count("split(line") == 1
    assert "EqualTo(topic,transactions)" in plan
    assert "Python" not in plan


def test_rollup_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_data
):
    plan = get_executed_plan(
        rollups.fares_by_month(archive.stored_trips(spark, small_data))
    )
    assert (
        "struct<fare_amount:string,pickup_year:string,pickup_year_month:string>" in plan
    )
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_top_routes_applies_window_group_limit_before_shuffle(spark, small_data):
    counts_df = rollups.routes_by_month(archive.stored_trips(spark, small_data))
    counts_df = counts_df.to(StructType.fromDDL(TOP_ROUTES.schema))
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(TOP_ROUTES.merge(counts_df))
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.fare_percentiles,
        analytics.fare_drift,
        analytics.fare_subtotals,
        analytics.missing_hours,
        analytics.monthly_growth,
        quality.arrival_delays,
        quality.topic_offset_audit,
        quality.profile_columns,
    ],
)
def test_query_scans_table_once(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)
