"""Time expressions that work in UTC, whatever the session's time zone is."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.events import as_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The pause after which a visit counts as over.
VISIT_TIMEOUT = timedelta(minutes=30)

_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    """A duration in whole microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column | str) -> Column:
    """Parse a time like ``2025-03-03T10:00:00.123Z``; anything else gives null.

    The date must exist, the fraction has one to six digits, and the zone is ``Z`` or an offset
    like ``+05:30``.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def period_number(time: Column | str, length: timedelta) -> Column:
    """Number the periods of the given length from the Unix epoch, and give the one of ``time``."""
    instant = F.unix_micros(time)
    width = F.lit(to_micros(length))
    return F.call_function("div", instant - F.pmod(instant, width), width)


def period_start(time: Column | str, length: timedelta) -> Column:
    """Cut a time down to the start of its period, such as its UTC hour."""
    return F.timestamp_micros(period_number(time, length) * to_micros(length))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. Unlike a day interval, it ignores daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a time."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday that starts the UTC week of a time."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """The microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """The seconds from ``start`` to ``end``, fractions kept."""
    return micros_between(start, end) / 1e6
