"""Builders for synthetic test trips, CSV lines and messages."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from farelane.schema import TRIP_COLUMNS, TRIP_TOPIC
from tests import plain

MIDTOWN = ("-73.985", "40.755")
AIRPORT = ("-73.785", "40.645")
START_TIME = datetime(2012, 3, 4, 7, 8, 9, tzinfo=UTC)

TRIP_SCHEMA = pa.schema([(name, pa.string()) for name in TRIP_COLUMNS])
LINE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
)
SUITE_SCHEMA = pa.schema({"suite_name": pa.string(), "suite_json": pa.string()})
MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "key": pa.binary(),
        "value": pa.binary(),
        "msg_time": pa.timestamp("us", "UTC"),
        "time_type": pa.int32(),
    }
)


def make_timestamp(**offset):
    return START_TIME + timedelta(**offset)


def line(
    key, fare="7.5", time=START_TIME, pickup=MIDTOWN, dropoff=AIRPORT, passengers="1"
):
    time_str = time if isinstance(time, str) else f"{time:%Y-%m-%d %H:%M:%S} UTC"
    return ",".join([str(key), str(fare), time_str, *pickup, *dropoff, str(passengers)])


def make_trip(*args, **kwargs):
    return plain.parse_trip(line(*args, **kwargs))


def make_payload(text, line_ending="\n"):
    return json.dumps(json.dumps(text + line_ending)).encode()


def make_message(offset, content, timestamp=None, topic=TRIP_TOPIC, partition=0):
    """Build a message from a CSV line, raw bytes or None."""
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "key": None,
        "value": make_payload(content) if isinstance(content, str) else content,
        "msg_time": timestamp or make_timestamp(minutes=20),
        "time_type": 0,
    }


def make_trip_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), TRIP_SCHEMA))


def make_message_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), MESSAGE_SCHEMA))


def make_single_column_df(spark, name, values, data_type=None):
    return spark.createDataFrame(
        pa.table({name: pa.array(values, data_type or pa.string())})
    )


def write_datasets(folder, **rows):
    schemas = {
        "stored_trips": TRIP_SCHEMA,
        "staged_trips": TRIP_SCHEMA,
        "trip_lines": LINE_SCHEMA,
        "trip_messages": MESSAGE_SCHEMA,
        "resent_messages": MESSAGE_SCHEMA,
        "quality_suites": SUITE_SCHEMA,
    }
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_dataset(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
