"""Column functions that normalize contact identifiers for exact comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(email: str | Column) -> Column:
    """Trimmed, lower-cased email; NULL when NULL or empty."""
    key = F.lower(F.trim(_col(email)))
    return F.when(F.length(key) > 0, key)


def email_is_well_formed(key: str | Column) -> Column:
    """Exactly one '@', non-empty on both sides, and no white space."""
    k = _col(key)
    parts = F.split(k, "@", -1)
    return (
        (F.size(parts) == 2)
        & (F.length(F.element_at(parts, 1)) > 0)
        & (F.length(F.element_at(parts, 2)) > 0)
        & ~k.rlike(r"\s")
    )


def phone_digits(phone: str | Column) -> Column:
    """ASCII digits of a phone in order, after cutting an extension that
    starts with 'x' or 'ext' (any case); an 11-digit number starting with
    '1' loses that country code."""
    base = F.regexp_replace(_col(phone), r"(?i)(ext|x).*$", "")
    digits = F.regexp_replace(base, r"[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)


def phone_status(phone: str | Column) -> Column:
    """'missing', 'placeholder', 'short', 'long' or 'ok' for a phone number."""
    d = phone_digits(phone)
    return (
        F.when(_col(phone).isNull() | (F.length(d) == 0), F.lit("missing"))
        .when(d.rlike("^0+$"), F.lit("placeholder"))
        .when(F.length(d) < 10, F.lit("short"))
        .when(F.length(d) > 10, F.lit("long"))
        .otherwise(F.lit("ok"))
    )


def phone_key(phone: str | Column, min_digits: int = 7) -> Column:
    """Digits of the phone for exact linking; NULL under ``min_digits``."""
    d = F.regexp_replace(_col(phone), r"[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) >= min_digits, d)


def collapse_spaces(text: str | Column) -> Column:
    """Trim, collapse white-space runs to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(text), r"\s+", " ")))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
