"""Typing rules for landed text.

Landed values keep their source text. These expressions turn that text into
typed values: a value that does not follow the rule becomes null instead of
failing the job, and nothing is guessed (``12,50`` is not 12.5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with surrounding white space, captured in group 1: optional
# sign, digits with an optional fraction (or a bare fraction), optional exponent. No
# thousands separators, currency signs, NaN or infinity.
PADDED_DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# The usual look of a number. Spark's cast reads it as it is, without a group to capture,
# and it is too short to overflow.
SHORT_DECIMAL_PATTERN = r"^-?[0-9]{1,15}(?:\.[0-9]{1,15})?\z"
# Only ASCII digits; leading zeros allowed.
DIGITS_PATTERN = r"^[0-9]+\z"
# Exactly four, two and two digits separated by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def finite_double(number_text: str | Column) -> Column:
    """Decimal text as a double; a value overflowing to infinity is null."""
    value = _col(number_text).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncate_to_int(value: str | Column) -> Column:
    """A double truncated toward zero into a 32-bit integer; out of range is null."""
    v = _col(value)
    return F.when((v > F.lit(INT32_MIN - 1.0)) & (v < F.lit(INT32_MAX + 1.0)), v.cast("int"))


def decimal_text_to_double(c: str | Column) -> Column:
    """Trimmed decimal text as a finite double; anything else is null."""
    text = _col(c)
    # A failed match extracts '', which casts to null.
    padded = finite_double(F.regexp_extract(text, PADDED_DECIMAL_PATTERN, 1))
    return F.when(text.rlike(SHORT_DECIMAL_PATTERN), text.try_cast("double")).otherwise(padded)


def decimal_text_to_int(c: str | Column) -> Column:
    """Trimmed decimal text truncated toward zero into a 32-bit integer.

    '2.7' gives 2 and '1e1' gives 10; text that is no number, or a value
    outside the 32-bit range, gives null.
    """
    return truncate_to_int(decimal_text_to_double(c))


def digits_to_long(c: str | Column) -> Column:
    """Text made of digits only as a 64-bit integer ('00100123' is 100123).

    Anything else, or a number beyond 64 bits, gives null.
    """
    text = _col(c)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def strict_date(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A date only for exact ``yyyy-MM-dd`` text naming a real calendar day."""
    text = _col(c)
    # The cast reads the default pattern several times faster than a date formatter does.
    value = text.try_cast("date") if pattern == "yyyy-MM-dd" else F.try_to_date(text, pattern)
    return F.when(text.rlike(ISO_DATE_PATTERN), value)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; null parts are skipped."""
    return F.concat_ws(" ", _col(first), _col(last))


def adult_flag(age: str | Column, adult_age: int = 18) -> Column:
    """True when age is at least ``adult_age``; false otherwise, never null."""
    return F.coalesce(_col(age) >= F.lit(adult_age), F.lit(False))


def premium_flag(price: str | Column, premium_price: float = 10.0) -> Column:
    """True when price is at least ``premium_price``; false otherwise, never null."""
    return F.coalesce(_col(price) >= F.lit(float(premium_price)), F.lit(False))


def large_order_label(total: str | Column, threshold: float = 50.0) -> Column:
    """1 when the order total reaches the threshold (inclusive), else 0."""
    return F.coalesce(_col(total) >= F.lit(float(threshold)), F.lit(False)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def year_month_text(d: str | Column) -> Column:
    """A date's year and month as 'yyyy-MM'."""
    return F.date_format(_col(d), "yyyy-MM")
