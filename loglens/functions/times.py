"""Event-time parsing for uploaded logs.

Accepted forms (surrounding spaces are not):

- ``YYYY-MM-DDTHH:MM:SS`` or ``YYYY-MM-DD HH:MM:SS``, optionally with a fraction
  of up to six digits, then an optional ``Z`` (the wall time is kept as is);
- ``MM/DD/YYYY HH:MM``;
- a whole number of seconds since 1970-01-01 00:00:00.

Anything else, including impossible dates, parses to null. Each form is matched
by a regular expression and built with ``try_make_timestamp_ntz``, so the result
does not depend on the session time zone and a bad value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z?\z"
US_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"
EPOCH_PATTERN = r"^\d+\z"
LAST_SECOND = 9_223_372_036_854  # the last one that a timestamp in microseconds can hold


def _part(raw: Column, pattern: str, i: int, kind: str = "int") -> Column:
    return F.regexp_extract(raw, pattern, i).try_cast(kind)


def parse_event_time(raw: Column) -> Column:
    """TIMESTAMP_NTZ from text, or null."""
    iso_seconds = _part(raw, ISO_PATTERN, 6, "decimal(8,6)")
    iso = F.try_make_timestamp_ntz(
        _part(raw, ISO_PATTERN, 1), _part(raw, ISO_PATTERN, 2), _part(raw, ISO_PATTERN, 3),
        _part(raw, ISO_PATTERN, 4), _part(raw, ISO_PATTERN, 5), iso_seconds,
    )
    us = F.try_make_timestamp_ntz(
        _part(raw, US_PATTERN, 3), _part(raw, US_PATTERN, 1), _part(raw, US_PATTERN, 2),
        _part(raw, US_PATTERN, 4), _part(raw, US_PATTERN, 5), F.lit(0),
    )
    seconds = raw.try_cast("bigint")
    seconds = F.when(seconds < LAST_SECOND, seconds)
    epoch = F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return (
        # second 60 would roll over to the next minute; it is not a valid time
        F.when(raw.rlike(ISO_PATTERN) & (iso_seconds < 60), iso)
        .when(raw.rlike(US_PATTERN), us)
        .when(raw.rlike(EPOCH_PATTERN), epoch)
    )


def parse_port(raw: Column) -> Column:
    """The integer a port text writes, also as ``443.0``; other text gives null."""
    return F.when(raw.rlike(r"^-?\d+(\.0)?\z"), F.regexp_extract(raw, r"^(-?\d+)", 1).try_cast("int"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value, computed
    from its wall-clock parts, so the session time zone never enters."""
    day = F.unix_date(ts.cast("date")).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(ts).cast("bigint") * F.lit(3_600_000_000) + F.minute(ts).cast("bigint") * F.lit(60_000_000))
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return day + clock + seconds


def ntz_from_micros(us: Column) -> Column:
    """The TIMESTAMP_NTZ value that ``ntz_micros`` turns into ``us``."""
    return F.timestamp_add("MICROSECOND", us, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
