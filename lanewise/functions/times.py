"""UTC date arithmetic on Unix epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, trunc, unix_seconds

from lanewise.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def has_date(seconds: Column) -> Column:
    """Check whether a Unix timestamp falls within the 2**32-day range of the date type."""
    return seconds.between(-(2**31) * DAY, 2**31 * DAY - 1)


def utc_week(seconds: Column) -> Column:
    """Truncate a Unix timestamp to the Monday of its UTC week."""
    return trunc(utc_date(seconds), "week")


def start_date() -> Column:
    """Return the UTC date on which a match started, as ``start_date``."""
    return utc_date(col("start_time")).alias("start_date")


def week_start() -> Column:
    """Return the Monday of the UTC week in which a match started, as ``week_start``."""
    return utc_week(col("start_time")).alias("week_start")


def fetch_date() -> Column:
    """Return the UTC date on which a row was fetched."""
    return utc_date(unix_seconds("fetched_at"))
