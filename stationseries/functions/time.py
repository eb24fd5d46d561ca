"""Time expressions that do not depend on the session time zone.

Spark's ``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``.
Buckets here are computed on microseconds since the epoch instead, so an
hour or a day is always a UTC hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SLOT_MICROS = 10 * MICROS_PER_MINUTE

# ISO 8601 date-time text: date, a 'T' (or space) separator, hours and
# minutes, optional seconds and fraction, optional 'Z' or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
ZONE_SUFFIX = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"
# Interval bound text written as YYYY-MM-DDTHH:MM:SSZ.
STRICT_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(col, micros: int) -> Column:
    """Floor an instant to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_bucket(col) -> Column:
    """The UTC hour holding the instant."""
    return floor_to(col, MICROS_PER_HOUR)


def utc_day(col) -> Column:
    """The UTC calendar date of the instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day_col) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(_c(day_col)).cast("long") * F.lit(86400))


def utc_hour_of_day(col) -> Column:
    us = F.unix_micros(_c(col))
    return (F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def on_grid(col) -> Column:
    """True when the instant is on the ten-minute grid (zero seconds)."""
    return F.pmod(F.unix_micros(_c(col)), F.lit(SLOT_MICROS)) == 0


def slot_index(col) -> Column:
    """Number of ten-minute slots since the epoch (exact for grid instants)."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(SLOT_MICROS)).cast("long")


def add_micros(col, micros) -> Column:
    return F.timestamp_micros(F.unix_micros(_c(col)) + micros)


def parse_iso_instant(text) -> Column:
    """ISO 8601 date-time text to an instant; null when the text is not one.

    An offset is honoured; text without one is read as UTC, whatever the
    session time zone.
    """
    t = _c(text)
    norm = F.regexp_replace(F.regexp_replace(t, "^(.{10})[t ]", "$1T"), "z$", "Z")
    zoned = F.when(norm.rlike(ZONE_SUFFIX), norm).otherwise(F.concat(norm, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), zoned.try_cast(T.TimestampType())).otherwise(F.lit(None).cast(T.TimestampType()))


def parse_utc_text(text) -> Column:
    """Strict ``YYYY-MM-DDTHH:MM:SSZ`` text to an instant, else null."""
    t = _c(text)
    return F.when(t.rlike(STRICT_UTC_TEXT), t.try_cast(T.TimestampType())).otherwise(F.lit(None).cast(T.TimestampType()))


def format_utc(col) -> Column:
    """Write an instant as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC."""
    c = _c(col)
    us = F.unix_micros(c)
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("long")
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_format(day, "yyyy-MM-dd"),
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def interval_bound(request_datetime, which: int) -> Column:
    """Instant of the start (0) or end (1) of a ``start/end`` request interval."""
    part = F.get(F.split(_c(request_datetime), "/"), which)
    return parse_iso_instant(part)


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_HOUR))


def request_day(request_datetime) -> Column:
    """Date of the first ten characters of a request interval."""
    return F.try_to_date(F.substring(_c(request_datetime), 1, 10), "yyyy-MM-dd")


def add_calendar_months(col, months: int) -> Column:
    """Shift an instant by calendar months in UTC, clamping the day of month.

    Spark's interval arithmetic on instants follows the session time zone;
    this works on the UTC date and time of day instead.
    """
    us = F.unix_micros(_c(col))
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    shifted = F.add_months(day, months)
    return F.timestamp_micros(F.unix_date(shifted).cast("long") * F.lit(MICROS_PER_DAY) + tod)
