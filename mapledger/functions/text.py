"""Typing of attribute text.

Extract attributes are read as text and typed here.  Spark's own casts trim
white space and accept forms such as ``1e3`` for integers' neighbours, so each
cast is guarded by an exact pattern: a value is typed only when its text is a
plain number, and is NULL otherwise.  All patterns use ``\\z`` (end of input)
because Java's ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Edit times as written by the extract tool, and the space-separated variant.
ISO_EDIT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
SPACED_EDIT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
YEAR_PREFIX = r"^[0-9]{4}-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_long(c: Column | str) -> Column:
    """Text as a 64-bit integer; NULL unless it is a plain decimal integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def as_double(c: Column | str) -> Column:
    """Text as a double; NULL unless it is a plain decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def text_or_empty(c: Column | str) -> Column:
    """Text unchanged, '' when absent."""
    return F.coalesce(_col(c), F.lit(""))


def version_order(c: Column | str) -> Column:
    """Sort key for "greatest version wins": a struct whose natural order puts
    NULL or non-integer versions below every integer version."""
    v = as_long(c)
    return F.struct(v.isNotNull().alias("has_version"), v.alias("version"))


def _time_parts(c: Column) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )


def _valid_clock(c: Column) -> Column:
    return (
        (F.substring(c, 12, 2).cast("int") <= 23)
        & (F.substring(c, 15, 2).cast("int") <= 59)
        & (F.substring(c, 18, 2).cast("int") <= 59)
    )


def edit_time(c: Column | str, allow_spaced: bool = True) -> Column:
    """Edit time as TIMESTAMP_NTZ in UTC.

    Accepts exactly ``YYYY-MM-DDTHH:MM:SSZ`` and, when ``allow_spaced``,
    ``YYYY-MM-DD HH:MM:SS``; a shape match with an invalid calendar date or
    clock time gives NULL, as does anything else.
    """
    c = _col(c)
    shape = c.rlike(ISO_EDIT_TIME)
    if allow_spaced:
        shape = shape | c.rlike(SPACED_EDIT_TIME)
    return F.when(shape & _valid_clock(c), _time_parts(c))


def edit_year(c: Column | str) -> Column:
    """Integer year from the first four characters when followed by '-'."""
    c = _col(c)
    return F.when(c.rlike(YEAR_PREFIX), F.substring(c, 1, 4).cast("int"))


def simple_lower(c: Column | str) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` applies Java's full mapping, which differs from the
    simple one only for U+0130 (to 'i' plus a combining dot) and for a
    word-final capital sigma (to final sigma).  Replacing those two first
    makes the result the per-character simple mapping.
    """
    c = _col(c)
    return F.lower(F.replace(F.replace(c, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ")))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.btrim(_col(c), F.lit(" "))


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters stay as written."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def length_or_zero(c: Column | str) -> Column:
    """Number of entries of an array; 0 for NULL whatever ``sizeOfNull`` says."""
    return F.greatest(F.coalesce(F.size(_col(c)), F.lit(0)), F.lit(0)).cast("bigint")
