"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as a `yyyy-MM` string, such as `2025-03`."""
    day = utc_day(time)
    return format_string("%04d-%02d", year(day), month(day))
