"""Column names, schemas and topic names shared by all jobs."""

ROUTE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
MONTH_COLUMNS = ("pickup_year", "pickup_year_month")
DATE_HOUR_COLUMNS = ("pickup_date", "pickup_hour")

# The fields of a raw trip line, in file order, and the columns of a trip table (all strings).
RAW_FIELDS = (
    "key",
    "fare_amount",
    "pickup_datetime",
    *ROUTE_COLUMNS,
    "passenger_count",
)
TRIP_COLUMNS = (*RAW_FIELDS, *MONTH_COLUMNS, "pickup_date", "hour", "pickup_hour")

HEADER = ",".join(RAW_FIELDS)

TRIP_TOPIC = "transactions"
CORRECTION_TOPIC = "corrections"


def string_columns_ddl(*names: str) -> str:
    """Return the DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


TRIP_SCHEMA = string_columns_ddl(*TRIP_COLUMNS)

MESSAGE_ID_COLUMNS = ("topic", "partition_id", "msg_offset")
MESSAGE_ID_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, key binary, value binary, msg_time timestamp, time_type int"
)
