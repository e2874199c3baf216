"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers use only intervals, so they are independent of the time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time slots are indexed from a midnight that precedes all data, so truncation always rounds down.
_ORIGIN = datetime(1, 1, 1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or the current wall-clock time if ``timestamp`` is ``None``."""
    return (
        F.localtimestamp()
        if timestamp is None
        else F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
    )


def now(spark: SparkSession) -> datetime:
    """Return the current wall-clock time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def week_of(day: date) -> date:
    """Return the Monday of the week containing ``day``, matching ``trunc(day, 'week')``."""
    return day - day.weekday() * DAY


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    day = timestamp.cast("date")
    # Casting an interval truncates it to whole seconds, so multiply by 10^6 first to preserve microseconds.
    micros_of_day = ((timestamp - midnight(day)) * to_micros(SECOND)).cast("bigint")
    return F.unix_date(day) * to_micros(DAY) + micros_of_day


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(datetime(1970, 1, 1)) + micros * interval(MICROSECOND)


def micros_between(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the slot (tumbling window) containing ``timestamp``. ``duration`` must be whole seconds."""
    seconds = (timestamp - timestamp_literal(_ORIGIN)).cast("bigint")
    return F.call_function("div", seconds, F.lit(duration // SECOND))


def slot_start(slot: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a slot indexed by :func:`slot_number`."""
    return timestamp_literal(_ORIGIN) + slot * interval(duration)
