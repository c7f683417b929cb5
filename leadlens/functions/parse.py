"""Typing of export text: blanks, timestamps, money and counts.

All parsers are total: text that does not fit gives NULL instead of an error,
also with ANSI mode on, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp layouts: 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss',
# 'yyyy-MM-dd' and 'MM/dd/yyyy h:mm a'.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
US_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$"
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
WHITE_SPACE = " \t\n\r\f\u000b"
# Characters dropped from money and count text before casting.
NUMBER_NOISE = "$," + WHITE_SPACE


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without white space of any kind at either end."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Text that is empty after trimming becomes NULL; other text is kept as given."""
    c = col_(c)
    return F.when(strip(c) != "", c)


def parse_timestamp(c: Column | str) -> Column:
    """Parse export date text to TIMESTAMP_NTZ; anything else is NULL."""
    t = strip(c)
    iso = F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp_ntz"))
    hour12 = F.regexp_extract(t, US_PATTERN, 4).try_cast("int")
    pm = F.upper(F.regexp_extract(t, US_PATTERN, 6)) == "PM"
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    us = F.when(
        t.rlike(US_PATTERN) & hour12.between(1, 12),
        F.try_make_timestamp_ntz(
            F.regexp_extract(t, US_PATTERN, 3).try_cast("int"),
            F.regexp_extract(t, US_PATTERN, 1).try_cast("int"),
            F.regexp_extract(t, US_PATTERN, 2).try_cast("int"),
            hour24,
            F.regexp_extract(t, US_PATTERN, 5).try_cast("int"),
            F.lit(0),
        ),
    )
    return F.coalesce(iso, us)


def parse_number(c: Column | str) -> Column:
    """Money or measure text to DOUBLE after dropping '$', ',' and white space; words such as 'NaN' are no numbers."""
    return F.regexp_extract(F.translate(col_(c), NUMBER_NOISE, ""), NUMBER_PATTERN, 0).try_cast("double")


def parse_count(c: Column | str) -> Column:
    """Count text to BIGINT, truncating toward zero ('30.0' is 30)."""
    return parse_number(c).try_cast("bigint")


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of 12-hour clock text such as '7:00 PM'."""
    t = strip(c)
    hour12 = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(t, CLOCK_PATTERN, 3)) == "PM"
    valid = t.rlike(CLOCK_PATTERN) & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(valid, (F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)) * 60 + minute)


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


# Text read as true or false (trimmed, any case); anything else is NULL.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def parse_boolean(c: Column | str) -> Column:
    t = F.lower(strip(col_(c).cast("string")))
    return F.when(t.isin(*TRUE_WORDS), True).when(t.isin(*FALSE_WORDS), False)
