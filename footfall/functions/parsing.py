"""Lenient typing of feed text.

Both feeds deliver every field as text. These functions type it without ever
failing a job: text that does not fit the rules becomes NULL. They use only
native expressions, behave the same with ANSI mode on or off, and do not
depend on the session time zone.

Beside each function is the same rule written for DuckDB (a template with a
``{c}`` placeholder), used by the tests as an independent statement of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string shapes accepted by the typing rules.
COUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d*)$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# ISO date, optionally followed by a time (T or space), optional seconds and
# fraction, and an optional Z or +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
# The usual shapes, which plain casts read many times faster than the general rules do.
PLAIN_COUNT = r"^\d{1,9}\z"
PLAIN_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed from both ends of feed text before typing it.
WHITE_SPACE = " \t\n\r\f"

# Datetime pattern for validated ISO text, once an offset ('Z' when absent)
# is appended: optional time with T or space, optional seconds and fraction.
ISO_FORMAT = "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSSSSS]]]XXX"


def _whole(pattern: str) -> str:
    """The pattern without the line break that ``$`` lets through."""
    return pattern.removesuffix("$") + r"\z"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_count(c) -> Column:
    """Text to a 32-bit count: an optional sign and digits with an optional
    fraction that is truncated toward zero ('12.7' is 12, '.5' is 0). Anything
    else, or a value outside the 32-bit range, is NULL."""
    # Without a fraction, and with a digit where there is none before the point; other text becomes empty.
    valid = F.regexp_extract(strip_ws(c), _whole(COUNT_PATTERN), 0)
    whole = F.regexp_replace(valid, r"^([+-]?)(?=[\d.])(\d*)(?:\.\d*)?\z", "$10$2")
    return F.when(_col(c).rlike(PLAIN_COUNT), _col(c).try_cast("int")).otherwise(whole.try_cast("int"))


def parse_timestamp(c) -> Column:
    """Text to a timestamp: an ISO date or date-time with optional fraction and
    zone offset. Text without an offset is read as UTC, text with one is
    converted to UTC; anything else (including impossible dates) is NULL.

    One regular expression validates the shape; parsing then always sees an
    offset, so the result never depends on the session zone.
    """
    # Times hold microseconds; the parser reads nine digits of a fraction at most.
    valid = F.regexp_extract(F.regexp_replace(strip_ws(c), r"(\.\d{9})\d+", "$1"), _whole(TIMESTAMP_PATTERN), 0)
    zoned = F.regexp_replace(valid, r"^(\d{4}-\d{2}-\d{2}(?:[T ][\d:.]+)?)\z", "$1Z")
    # Looking up a zone costs as much as reading the time. Spark settles this constant when it plans the query.
    in_utc = F.date_format(F.timestamp_seconds(F.lit(0)), "VV") == "UTC"
    plain = F.when(in_utc, _col(c).try_cast("timestamp")).otherwise(F.concat(_col(c), F.lit("Z")).try_cast("timestamp"))
    return F.when(_col(c).rlike(PLAIN_TIMESTAMP), plain).otherwise(F.try_to_timestamp(zoned, F.lit(ISO_FORMAT)))


def parse_coordinate(c) -> Column:
    """Decimal text to the nearest 32-bit float; white space around it is
    ignored and anything that is not a plain decimal number is NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))


def widen_coordinate(c) -> Column:
    """A 32-bit coordinate widened exactly to 64 bits for consumers."""
    return _col(c).cast("double")


def is_decimal(c) -> Column:
    return strip_ws(c).rlike(DECIMAL_PATTERN)


# DuckDB statements of the same rules, for tests.
STRIP_WS_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

PARSE_COUNT_SQL = (
    r"(CASE WHEN regexp_matches(" + STRIP_WS_SQL + r", '^[+-]?(\d+(\.\d*)?|\.\d*)$') "
    r"THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(" + STRIP_WS_SQL + r", '\.\d*$', ''), '\d') "
    r"THEN regexp_replace(" + STRIP_WS_SQL + r", '\.\d*$', '') ELSE '0' END AS INTEGER) END)")

PARSE_TIMESTAMP_SQL = (
    r"(CASE WHEN regexp_matches(" + STRIP_WS_SQL + r", '" + TIMESTAMP_PATTERN + r"') THEN "
    r"timezone('UTC', TRY_CAST("
    r"regexp_extract(" + STRIP_WS_SQL + r", '" + TIMESTAMP_PATTERN + r"', 1) || 'T' || "
    r"coalesce(nullif(regexp_extract(" + STRIP_WS_SQL + r", '" + TIMESTAMP_PATTERN + r"', 2), ''), '00:00') || "
    r"coalesce(nullif(regexp_extract(" + STRIP_WS_SQL + r", '" + TIMESTAMP_PATTERN + r"', 3), ''), ':00') || "
    r"coalesce(nullif(regexp_extract(" + STRIP_WS_SQL + r", '" + TIMESTAMP_PATTERN + r"', 4), ''), 'Z') "
    r"AS TIMESTAMPTZ)) END)")

PARSE_COORDINATE_SQL = (
    r"(CASE WHEN regexp_matches(" + STRIP_WS_SQL + r", '" + DECIMAL_PATTERN + r"') "
    r"THEN TRY_CAST(" + STRIP_WS_SQL + r" AS FLOAT) END)")
