"""Timestamp and date helpers that do not depend on the session time zone.

Spark's built-in date functions use the session time zone and can be off by an hour when that
zone observes daylight saving time. These helpers use epoch microseconds and a fixed UTC offset,
so results are the same in every session.
"""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 patterns (ASCII digits, year 1 onwards). Failed casts are expensive because Spark throws
# an exception internally, so the patterns also reject dates that are invalid in every year.
_ISO_DAY = (
    r"(?!0000)\d{4}-(?!02-3|0[469]-31|11-31)(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
)
_ISO_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ISO_OFFSET = r"(Z|[+-][01]\d:[0-5]\d)"


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    if dt.utcoffset() is None:
        raise ValueError(f"the clock {dt} needs a time zone")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def format_path_timestamp(dt: datetime) -> str:
    """Format ``dt`` as a path-safe string that sorts chronologically."""
    return from_micros(to_micros(dt)).strftime("%Y%m%dT%H%M%S.%fZ")


def format_iso_timestamp(dt: datetime, offset_hours: int) -> str:
    """Format ``dt`` the same way ``to_local_iso_string`` formats a timestamp column."""
    tz = timezone(timedelta(hours=offset_hours))
    return from_micros(to_micros(dt)).astimezone(tz).isoformat(timespec="microseconds")


def month_start(dt: datetime, months_back: int, offset_hours: int = 0) -> datetime:
    """Return the start of the local month ``months_back`` months before the month of ``dt``."""
    tz = timezone(timedelta(hours=offset_hours))
    local_dt = from_micros(to_micros(dt)).astimezone(tz)
    year, month = divmod(local_dt.year * 12 + local_dt.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1, tzinfo=tz)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a literal, so that all rows and task retries see the same timestamp."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def add_hours(ts: Column, hours: int) -> Column:
    """Add ``hours`` of elapsed time to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * HOUR)


def local_date(ts: Column, offset_hours: int) -> Column:
    """Return the date of ``ts`` at the given UTC offset."""
    epoch_days = floor_div(F.unix_micros(ts) + offset_hours * HOUR, DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def format_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    date_str = date_col.cast("string")
    return F.left(date_str, F.length(date_str) - len("-dd"))


def local_month(ts: Column, offset_hours: int) -> Column:
    """Return the month of ``ts`` at the given UTC offset, formatted as ``yyyy-MM``."""
    return format_month(local_date(ts, offset_hours))


def month_partition(ts: Column, offset_hours: int) -> Column:
    """Return the local month as a partition value, or ``unknown`` if ``ts`` is null."""
    return F.coalesce(local_month(ts, offset_hours), F.lit("unknown"))


def at_local_hour(date_col: Column, hour: int, offset_hours: int) -> Column:
    """Return the timestamp for ``hour`` local time on the given date."""
    return F.timestamp_micros(
        F.unix_date(date_col).cast("long") * DAY + (hour - offset_hours) * HOUR
    )


def to_local_iso_string(ts: Column, offset_hours: int) -> Column:
    """Format ``ts`` as a local ISO 8601 string with microsecond precision and the UTC offset."""
    micros = F.unix_micros(ts) + offset_hours * HOUR
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("MICROSECOND", micros, epoch_ntz).cast("string")
    return F.concat(
        F.replace(F.substring_index(wall_clock, ".", 1), F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(F.pmod(micros, F.lit(SECOND)).cast("string"), 6, "0"),
        F.lit(f"{offset_hours:+03d}:00"),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset. Return null for any other input."""
    well_formed = text.rlike(rf"\A{_ISO_DAY}T{_ISO_TIME}{_ISO_OFFSET}\z")
    return F.when(well_formed, text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Return null for any other input."""
    return F.when(text.rlike(rf"\A{_ISO_DAY}\z"), text.try_cast("date"))
