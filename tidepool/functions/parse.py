"""Strict field parsing for raw text lines.

Spark's casts are lenient (`try_cast('+5' as bigint)` is 5, blanks and tabs are trimmed), so
every numeric field is first gated by a regular expression that states exactly what is
accepted, and only then cast. Nothing here raises on bad input: a rejected field is null and
the job routes the line to its quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional blanks, optional minus sign, ASCII digits, optional blanks.
INTEGER_TEXT = r"^[ \t]*-?[0-9]+[ \t]*\z"

# Access-log time, exactly dd/MM/yyyy:HH:mm:ss.
LOG_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Access-log zone offset: a sign and four digits HHMM, minutes below 60.
ZONE_TEXT = r"^[+-][0-9]{2}[0-5][0-9]\z"


def split_all(text: Column, separator: str) -> Column:
    """Split at every occurrence of a one-character separator, keeping empty fields."""
    pattern = "\\" + separator if not separator.isalnum() else separator
    return F.split(text, pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Field `index` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, F.lit(index))


def strict_long(text: Column) -> Column:
    """64-bit integer from text, or null when the text is not an integer or overflows."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text, F.lit(" \t")).try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """32-bit integer from text, or null when the text is not an integer or overflows."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text, F.lit(" \t")).try_cast("int"))


LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss Z"


def log_time_utc(text: Column) -> Column:
    """Parse `dd/MM/yyyy:HH:mm:ss` as a UTC wall-clock time; null unless a real date-time.

    An explicit `+0000` offset is appended before parsing, so the result does not depend on
    the session zone; day 32, month 13, 29 February of a common year, hour 24 or second 60
    give null.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT))
    return F.when(text.rlike(LOG_TIME_TEXT), parsed)


def log_time_zoned(text: Column, zone: Column) -> Column:
    """Parse a log time with its `+HHMM` / `-HHMM` offset into the UTC instant it names;
    null when either part is malformed (minutes of the offset must be below 60)."""
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 4, 2).try_cast("int")
    ahead = F.when(F.substring(zone, 1, 1) == "-", -minutes).otherwise(minutes)
    instant = F.timestamp_seconds(F.unix_timestamp(log_time_utc(text)) - ahead * 60)
    return F.when(zone.rlike(ZONE_TEXT), instant)
