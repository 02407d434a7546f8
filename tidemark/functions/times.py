"""Time parsing and formatting that does not depend on the session time zone.

Spark renders and truncates ``TIMESTAMP`` values in the session time zone.
The wire formats here are all UTC, so formatting goes through
``TIMESTAMP_NTZ`` values built from epoch arithmetic, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict wire pattern of an article's fetch time: seconds, then Z, +HH or +HHmm.
FETCHED_AT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# Wire pattern written for a fetch time (always UTC, whole seconds).
FETCHED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Window bounds and trigger times on the count topic.
COUNT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Day part of the daily index name.
INDEX_DAY_FORMAT = "yyyy.MM.dd"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fetched_at(c: Column | str) -> Column:
    """Parse a fetch time with the strict pattern; anything else is null.

    ``+00:00``, fractional seconds, a space instead of ``T`` and impossible
    dates give null instead of failing the job.
    """
    # The pattern itself would also accept lower-case letters.
    exact = _col(c).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$")
    return F.when(exact, F.try_to_timestamp(_col(c), F.lit(FETCHED_AT_PATTERN)))


def parse_trigger_time(c: Column | str) -> Column:
    """Parse an emission time in either ISO-8601 or ``yyyy-MM-dd HH:mm:ss[.f]``.

    A time without a zone is read as UTC whatever the session zone is;
    anything else (a bare date, free text) gives null.
    """
    text = _col(c)
    zone_free = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    zoned = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$")
    return (
        F.when(zone_free, F.try_to_timestamp(F.concat(text, F.lit("Z"))))
        .when(zoned, F.try_to_timestamp(text))
    )


def epoch_micros(c: Column | str) -> Column:
    return F.unix_micros(_col(c))


def utc_wall_clock(c: Column | str) -> Column:
    """The UTC wall clock of an instant, as a zone-free ``TIMESTAMP_NTZ``."""
    micros = epoch_micros(c)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    rest = micros - days.cast("long") * F.lit(_MICROS_PER_DAY)
    midnight = F.date_from_unix_date(days).cast("timestamp_ntz")
    secs = (rest.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def utc_format(c: Column | str, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(c), pattern)


def utc_count_time_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a fraction only when non-zero, trailing zeros trimmed."""
    base = utc_format(c, COUNT_TIME_FORMAT)
    frac = F.regexp_replace(utc_format(c, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """The instant cut down to the whole UTC hour."""
    micros = epoch_micros(c)
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def whole_second(c: Column | str) -> Column:
    """The instant with any fraction of a second dropped (not rounded)."""
    return F.timestamp_seconds(F.floor(epoch_micros(c) / F.lit(1_000_000)))


def fetch_time_text(c: Column | str) -> Column:
    """Fetch time on the wire: whole-second UTC ``yyyy-MM-dd'T'HH:mm:ss'Z'``."""
    return utc_format(whole_second(c), FETCHED_AT_FORMAT)


def index_day(c: Column | str) -> Column:
    """Day of the daily index, ``yyyy.MM.dd`` in UTC."""
    return utc_format(c, INDEX_DAY_FORMAT)


def utc_instant(value) -> Column:
    """A literal instant from a UTC string (``2026-03-05 00:00:00``) or a datetime.

    A zone-free string or a naive datetime is read as UTC, never in the
    session or machine zone. A bare date is its midnight; text that is no time
    raises ``ValueError``.
    """
    import datetime as dt

    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo is not None else value.replace(tzinfo=dt.timezone.utc)
        micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
        return F.timestamp_micros(F.lit(micros))
    if isinstance(value, dt.date):
        return utc_instant(dt.datetime(value.year, value.month, value.day))
    return utc_instant(dt.datetime.fromisoformat(str(value).strip()))
