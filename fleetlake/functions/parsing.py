"""Typed parsing of raw text fields, all JVM-side built-ins.

Every parser returns NULL for text it does not accept, so a caller can tell
"missing" (the cleaned text is NULL) from "present but invalid" (text is set,
the parsed value is NULL). Nothing here raises on bad input, which matters
because ANSI mode makes plain ``cast`` fail the whole job on one bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: unlike $, it does not match before a last line break.
# Accepted timestamp text: date, space or 'T', time, optional fraction, optional 'Z'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
# Plain or exponent decimal numbers; no thousands separators, symbols or words.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Signed integer text.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Calendar date text.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Accepted spellings of a boolean flag (compared lower-case).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces; blank text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def upper_text(c: Column | str) -> Column:
    """``clean_text`` then upper-case."""
    return F.upper(clean_text(c))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or 'T', fraction, 'Z') as a UTC instant.

    The text is pinned to UTC with an explicit zone, so the result does not
    depend on the session time zone. Impossible dates and times give NULL.
    """
    t = _col(text)
    zoned = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def parse_epoch_millis(text: Column | str) -> Column:
    """Parse exactly 13 digits as milliseconds since 1970-01-01 UTC."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(t.try_cast("bigint")))


def parse_finite_double(text: Column | str) -> Column:
    """Parse a plain or exponent decimal as a finite double, else NULL."""
    t = _col(text)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse a plain or exponent decimal, rounded half up to ``scale``; NULL if it does not fit."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(text: Column | str) -> Column:
    """Parse integer text that fits a 32-bit int."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a decimal whose value is whole ('2', '2.0', '2e0') as an int, else NULL."""
    t = _col(text)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a real 'YYYY-MM-DD' calendar date."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_flag(text: Column | str) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 in any case."""
    t = F.lower(_col(text))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_HOUR))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up at ``scale`` places, computed exactly on the decimal value."""
    return F.round(_col(c).cast("decimal(38,10)"), scale)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes of a partition folder value; '+' and any other '%' stay literal."""
    escaped = F.regexp_replace(_col(text), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
