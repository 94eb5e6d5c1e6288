"""Date and time expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

These avoid built-ins that depend on the session time zone, such as ``date_format`` and
``date_trunc``, so that results are consistent across environments.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    day,
    expr,
    floor,
    get,
    hour,
    lit,
    month,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

# Weekday names used in output tables, and the definitions of weekend days and night hours.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND = ("Saturday", "Sunday")
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def calendar_date(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(calendar_date(ts), "week")


def weekday_name(ts: Column | str) -> Column:
    """Return the English weekday name of a date or timestamp, regardless of locale."""
    return get(lit(list(WEEKDAYS)), weekday(calendar_date(ts)))


def is_night(ts: Column | str) -> Column:
    """Check whether the hour is 22, 23 or 0 to 5."""
    return hour(ts).isin(*NIGHT_HOURS)


def is_weekend(ts: Column | str) -> Column:
    """Check whether the day is a Saturday or a Sunday."""
    return weekday(calendar_date(ts)) >= WEEKDAYS.index(WEEKEND[0])


def event_hour_columns(ts: Column | str = "event_ts") -> dict[str, Column]:
    """Return the bronze partition columns: year, month, day and hour."""
    date = calendar_date(ts)
    return {
        "year": year(date),
        "month": month(date),
        "day": day(date),
        "hour": hour(ts),
    }


def calendar_columns(ts: Column | str = "event_ts") -> dict[str, Column]:
    """Return the date, hour of day and weekday columns added to silver events."""
    return {
        "fecha": calendar_date(ts),
        "hora_del_dia": hour(ts),
        "dia_semana": weekday_name(ts),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def arrived_within(hours: int) -> Column:
    """Check whether ``kafka_timestamp`` is 0 to ``hours`` hours after ``event_ts``, inclusive."""
    min_event_ts = expr(f"kafka_timestamp - INTERVAL {hours} HOURS")
    return col("event_ts").between(min_event_ts, col("kafka_timestamp"))


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``; non-decreasing over time."""
    return floor((_to_column(ts) - expr(_EPOCH)).cast("long") / bucket_seconds)


def to_instant(ts: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, which watermarks require."""
    return timestamp_seconds((_to_column(ts) - expr(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to a UTC ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def to_local(ts: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone`` (a region name or an offset)."""
    return convert_timezone(lit("UTC"), lit(time_zone), ts)


def extract_iso_zone(text: Column | str) -> Column:
    """Extract the raw zone designator of an ISO-8601 timestamp, or an empty string if absent."""
    return regexp_extract(text, rf"{_ISO_DATETIME_PATTERN}({_ISO_ZONE_PATTERN})\z", 1)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp to UTC, returning null if it is malformed or invalid.

    Timestamps without a zone are treated as UTC. The patterns reject input that Spark's lenient
    cast would otherwise accept, such as a bare year or a time without a date.
    """
    text = _to_column(text)
    return when(
        text.rlike(_ISO_DATETIME_PATTERN + _ISO_ZONE_PATTERN + r"\z"),
        from_instant(text.try_cast("timestamp_ltz")),
    ).when(text.rlike(_ISO_DATETIME_PATTERN + r"\z"), text.try_cast("timestamp_ntz"))
