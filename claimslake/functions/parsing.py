"""Lenient typing of raw text fields.

Every conversion is a ``try_`` form behind a strict pattern: text that does
not have the documented shape becomes NULL instead of failing the job (ANSI
mode would otherwise abort on the first bad value) or being read too
generously (a plain cast accepts ``2024-2-5`` or `` 12``).  All expressions
are built-in, so they stay inside whole-stage code generation.  Results do
not depend on the session time zone: timestamps are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# yyyy-mm-dd hh:mm:ss with a space or T, optional fraction, optional Z
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
PLAIN_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FRACTION_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """A valid ``yyyy-mm-dd`` calendar date, else NULL (``2024-02-30`` too)."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_amount(text: Column | str, scale: int = 2, exponent: bool = False) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    Currency signs, thousands separators, blanks and words give NULL, as
    does a value too large for ``decimal(18, scale)``.  With ``exponent``
    the text of a JSON number (``1.5E7``) is accepted too.
    """
    t = _col(text)
    pattern = NUMBER_TEXT if exponent else DECIMAL_TEXT
    return F.when(t.rlike(pattern), t.try_cast(f"decimal(18,{scale})"))


def parse_utc_timestamp(text: Column | str, fraction: bool = False, iso_forms: bool = True) -> Column:
    """``yyyy-mm-dd hh:mm:ss`` (space or ``T``, optional ``Z``) read as UTC.

    With ``fraction`` up to six fractional digits are kept.  Without
    ``iso_forms`` only the plain space-separated form is accepted.  Any
    other text, or an impossible calendar value, gives NULL.
    """
    t = _col(text)
    pattern = TIMESTAMP_FRACTION_TEXT if fraction else TIMESTAMP_TEXT
    if not iso_forms:
        pattern = PLAIN_TIMESTAMP_TEXT
    canonical = F.concat(F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " "), F.lit("Z"))
    return F.when(t.rlike(pattern), canonical.try_cast("timestamp"))


def split_codes(text: Column | str, upper: bool = False) -> Column:
    """Split a ``;``-separated code list, pieces kept as they are."""
    t = _col(text)
    if upper:
        t = F.upper(t)
    return F.split(t, ";")


def utc_midnight(date: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("bigint") * F.lit(86_400))


def month_start(date: Column | str) -> Column:
    """Midnight UTC on the first day of the date's month, as a timestamp."""
    return utc_midnight(F.trunc(_col(date), "month"))


def date_of_utc_timestamp(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    t = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
