"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR

_TIMESTAMP_PREFIX_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_FIRST_MONDAY = 4 * DAY


def pickup_second() -> Column:
    """Parse the ``yyyy-MM-dd HH:mm:ss`` prefix of ``pickup_datetime``; return null if invalid."""
    text = F.col("pickup_datetime")
    epoch_day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PREFIX_PATTERN),
        epoch_day * DAY + hour * HOUR + minute * MINUTE + second,
    )


def period_number(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp; 0 starts at the epoch."""
    return F.floor(epoch_seconds / period_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_number(epoch_seconds, DAY).cast("int"))


def month_number(epoch_seconds: Column) -> Column:
    """Return a calendar month index in which consecutive months differ by one."""
    date = utc_date(epoch_seconds)
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format an index from :func:`month_number` as ``yyyy-MM``."""
    return F.format_string(
        "%04d-%02d", F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1
    )


def hour_of_week(epoch_seconds: Column) -> Column:
    """Return the hours since Monday 00:00, from 0 to 167."""
    return F.pmod(
        period_number(epoch_seconds - _FIRST_MONDAY, HOUR), F.lit(HOURS_PER_WEEK)
    ).cast("int")
