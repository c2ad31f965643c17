"""Strict, never-failing parsing of raw text fields, and file-path helpers.

Spark's ``try_cast`` is more lenient than the feed allows (it accepts tabs
around integers and Java suffixes such as ``1.5d`` in doubles), so each cast
is guarded by a pattern of the accepted notation. A value that does not match
becomes NULL; nothing here can raise, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted notation, stated as patterns for readers and tests:
# an optional sign then decimal digits, with U+0020 spaces allowed around it;
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# plain or scientific decimal notation, or NaN / Infinity in any case (optionally signed).
DOUBLE_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|infinity))$"

# The casts enforce the structure. They would also accept tabs and control characters around
# a number, Java suffixes such as 1.5d, hexadecimal floats and the short form 'inf'. All but
# the hexadecimal ones show in the first or last character, so no text is searched whole for them.
_SPECIAL_DOUBLES = ("nan", "+nan", "-nan", "infinity", "+infinity", "-infinity")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ends_as_number(text: Column) -> Column:
    """Whether ``text`` begins with a sign, point or digit and ends with a point or digit.

    The characters between '+' and '9' that are none of these never pass a cast.
    """
    last = F.substring(text, -1, 1)
    return (text >= "+") & (text < ":") & (last >= ".") & (last < ":")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def parse_int(c: str | Column) -> Column:
    """32-bit integer from text, NULL unless it is a plain signed integer in range."""
    text = F.trim(_col(c))
    return F.when(_ends_as_number(text), text.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    """64-bit integer from text, NULL unless it is a plain signed integer in range."""
    text = F.trim(_col(c))
    return F.when(_ends_as_number(text), text.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Double from decimal or scientific notation, NaN or Infinity; else NULL."""
    raw = _col(c)
    decimal = _ends_as_number(raw) & ~raw.contains("x") & ~raw.contains("X")
    return F.when(decimal | F.lower(raw).isin(*_SPECIAL_DOUBLES), raw.try_cast("double"))


def base_name(path: str | Column) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def folder_of(path: str | Column) -> Column:
    """The text before the last '/' of a path ('' when there is none)."""
    return F.regexp_extract(_col(path), r"(?s)\A(.*)/[^/]*\z", 1)


def run_date_digits(name: str | Column, pattern: str) -> Column:
    """The run-date digits of a file name matching ``pattern``, else NULL."""
    col = _col(name)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """UTC instant of an epoch second; independent of the session time zone."""
    return F.timestamp_seconds(_col(seconds))
