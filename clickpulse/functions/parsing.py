"""Text-to-type parsing rules of the event log, as Spark column expressions.

Every rule is a guarded ``try_cast``: a regular expression decides whether
the text spells a value, and the cast never raises (ANSI mode stays on).
All expressions run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.config import EVENT_TIME_REGEX

# An optional sign followed by digits and nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent: '12', '-1.00', '.5', '12.5e1'.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional leading white space, an optional sign and digits (report cells).
_COUNT_TEXT = r"^\s*[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for the empty string, the text unchanged otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def parse_long(c: str | Column) -> Column:
    """The 64-bit integer the text spells (sign and digits only), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def parse_price(c: str | Column) -> Column:
    """The number the text spells in decimal or exponent form, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def event_timestamp(c: str | Column) -> Column:
    """The UTC instant of 'YYYY-MM-DD HH:MM:SS UTC' text, else NULL.

    Once the shape is checked, Spark's own timestamp cast reads the text,
    zone suffix included, so the result does not depend on the session time
    zone; impossible dates such as 30 February give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_REGEX), c.try_cast("timestamp"))


def category_root(c: str | Column) -> Column:
    """Text before the first dot: the whole code without a dot, '' for '.x'."""
    return F.substring_index(_col(c), ".", 1)


def count_text_value(c: str | Column) -> Column:
    """A stored count: optional white space, optional sign and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_COUNT_TEXT), F.trim(c).try_cast("bigint"))


def window_end(ts: str | Column, seconds: int) -> Column:
    """End of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    ts = _col(ts)
    return F.timestamp_seconds((F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) + 1) * F.lit(seconds))


def millis_row_key(ts: str | Column) -> Column:
    """History row key of a batch time: '<epoch millis> ms'."""
    return F.concat(F.unix_millis(_col(ts)).cast("string"), F.lit(" ms"))


# Calendar keys computed from epoch seconds, so they are UTC whatever the
# session time zone.
def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def utc_week(ts: str | Column) -> Column:
    """The Monday starting the UTC week of an instant (1970-01-01 was a Thursday)."""
    day = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Day of the UTC week, 1 (Sunday) to 7 (Saturday)."""
    day = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))
    return (F.pmod(day + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")
