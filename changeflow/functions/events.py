"""Predicates, derived columns and aggregates that reference event payload columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.clock import MINUTE, is_plausible_time, period_index, utc_date

# Event types that the feed is known to emit.
EVENT_TYPES = ("edit", "new", "log", "categorize")

# Allowed clock skew: event times further ahead of broker time than this are not trusted.
CLOCK_TOLERANCE_SECONDS = 10 * MINUTE

# Anonymous users are identified by their IPv4 or IPv6 address.
_IP_ADDRESS_PATTERN = r"\A([0-9]+(\.[0-9]+){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:]+)\z"


def is_bot() -> Column:
    """Return the bot flag, treating null as human."""
    return F.coalesce(F.col("bot"), F.lit(False))


def is_anonymous() -> Column:
    """Check whether the event's user was not logged in."""
    return F.col("user").rlike(_IP_ADDRESS_PATTERN)


def is_content_change() -> Column:
    """Check whether the event is a page edit or creation, rather than a log or categorize event."""
    return F.col("type").isin("edit", "new")


def is_human_page_change() -> Column:
    """Check for a non-bot page edit or creation with a non-null wiki, title and user."""
    return is_content_change() & ~is_bot() & all_not_null("wiki", "title", "user")


def has_event_time() -> Column:
    """Check whether the event has a valid timestamp for deriving windows and dates."""
    return is_plausible_time(F.col("timestamp"))


def is_future_event() -> Column:
    """Check whether event time exceeds broker time by more than the allowed clock skew."""
    return F.col("timestamp") > F.unix_seconds("broker_time") + CLOCK_TOLERANCE_SECONDS


def has_watermark_safe_time() -> Column:
    """Check whether the event time may advance a watermark; a future one would close every window."""
    return (F.col("timestamp") >= 0) & ~is_future_event()


def event_date() -> Column:
    """Return the event's UTC date, or null if its timestamp is missing or invalid."""
    return F.when(has_event_time(), utc_date(F.col("timestamp")))


def event_period(seconds: int) -> Column:
    """Return the index since the epoch of the minute, hour or other period containing the event."""
    return period_index(F.col("timestamp"), seconds)


def event_counts() -> list[Column]:
    """Return the total and bot event count aggregates used by most reports."""
    return [F.count("*").alias("event_count"), F.count_if("bot").alias("bot_events")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(column: str, condition: Column) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null; unlike ``dropna``, this supports predicate pushdown."""
    condition = F.col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= F.col(column).isNotNull()
    return condition
