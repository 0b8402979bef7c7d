"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def month_number(date: Column | str) -> Column:
    """Return months since January of year 0, so that months can be subtracted and enumerated."""
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))
