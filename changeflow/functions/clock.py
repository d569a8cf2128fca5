"""UTC date and time expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

LAST_SECOND_OF_2099 = 4_102_444_799


def midnight_epoch_seconds(day: date) -> int:
    """Return midnight UTC on the given date as epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def is_plausible_time(seconds: Column) -> Column:
    """Check that epoch seconds fall in the years 1970 to 2099, rejecting e.g. milliseconds."""
    return seconds.between(0, LAST_SECOND_OF_2099)


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values become null instead of failing."""
    return F.when(is_plausible_time(seconds), F.timestamp_seconds(seconds))


def period_index(position: Column, length: int) -> Column:
    """Return the index of the period containing an integer position, using floor division."""
    return F.call_function("div", position - F.pmod(position, length), F.lit(length))


def period_start(period: Column, seconds: int) -> Column:
    """Return the start timestamp of a period, given its ``period_index``."""
    return F.timestamp_seconds(period * seconds)


def floor_time(time: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return period_start(period_index(F.unix_seconds(time), seconds), seconds)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def dates_within(seconds: Column, margin_seconds: int) -> Column:
    """Return an array of the UTC dates spanned by ``seconds`` plus or minus ``margin_seconds``."""
    epoch_days = F.sequence(
        period_index(seconds - margin_seconds, DAY),
        period_index(seconds + margin_seconds, DAY),
    )
    return F.transform(epoch_days, lambda day: F.date_from_unix_date(day.cast("int")))


def utc_hour_of_day(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return period_index(F.pmod(seconds, DAY), HOUR).cast("int")


def iso_text(time: Column) -> Column:
    """Format a timestamp as UTC ISO 8601 with microseconds, e.g. ``2024-11-07T08:05:09.000000``."""
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    format_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.when(time.isNotNull(), F.to_csv(F.struct(time), format_options))
