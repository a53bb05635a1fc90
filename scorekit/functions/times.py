"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    make_dt_interval,
    minute,
    regexp_replace,
    weekday,
    when,
)

_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a ``timestamp_ntz``."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def time_bucket_start(timestamp: Column, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to a bucket of width ``minutes``, aligned to midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def parse_month_day_year(text: Column) -> Column:
    """Parse an M/D/YYYY date such as ``3/9/2025``; other formats and invalid dates return null."""
    iso = regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN) & ~text.endswith("0000"),
        iso.try_cast("date"),
    )
