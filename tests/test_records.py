from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelane.operators import records
from farelane.schema import HEADER
from tests import awkward, plain
from tests.builders import make_single_column_df, line, make_message, make_message_df
from tests.comparing import assert_same_rows, collect_rows

LINES_STRATEGY = st.lists(st.text(' :"a\u00e9', max_size=4), max_size=10).map(",".join)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(LINES_STRATEGY, min_size=60))
@example(
    [
        *awkward.MALFORMED_LINES,
        *(line(1, time=time) for time in awkward.EDGE_CASE_TIMESTAMPS),
        None,
    ]
)
def test_parsing_and_both_cleaning_paths_match_python_reference(spark, texts):
    lines_df = make_single_column_df(spark, "line", texts)
    expected_parsed = [plain.parse_trip(text) for text in texts]
    assert collect_rows(records.parse_lines(lines_df)) == expected_parsed

    expected_clean = {
        plain.raw(row): row for row in expected_parsed if plain.is_complete(row)
    }.values()
    assert_same_rows(
        collect_rows(records.clean_rows(records.parse_lines(lines_df))), expected_clean
    )
    assert_same_rows(collect_rows(records.trips_from_lines(lines_df)), expected_clean)


def test_cleaning_drops_headers_and_duplicate_rows_but_keeps_empty_fields_and_duplicate_keys(
    spark,
):
    lines = [
        line("a"),
        HEADER,
        line("a") + ",extra",
        line("a", "abc"),
        line("b", dropoff=("", "")),
    ]
    trips_df = records.trips_from_lines(make_single_column_df(spark, "line", lines))
    assert sorted((row.key, row.fare_amount) for row in trips_df.collect()) == [
        ("a", "7.5"),
        ("a", "abc"),
        ("b", "7.5"),
    ]


def test_line_ending_is_stripped_from_last_field(spark):
    messages_df = make_message_df(
        spark, [make_message(0, line("o'neil", passengers=2))]
    )
    row = records.parse_lines(
        records.unwrap_messages(records.select_payloads(messages_df))
    ).first()
    assert (row.key, row.passenger_count) == ("o'neil", "2")


def test_split_fields_treats_separator_as_literal(spark):
    lines_df = make_single_column_df(spark, "line", ["a|b.c|d", "a"])
    fields_df = records.split_fields(lines_df, ["first", "second"], sep="|")
    assert [tuple(row) for row in fields_df.collect()] == [("a", "b.c"), ("a", None)]
