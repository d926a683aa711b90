"""Column expressions for the landed text dialect.

Every line is a comma-separated record. A backslash makes the next character
literal (``\\,`` is a comma inside a field, ``\\\\`` a backslash), a field
written exactly ``\\N`` is null and an empty field is the empty string.

All functions here build JVM-side Catalyst expressions (regular expressions,
casts, ``CASE``), so parsing stays inside whole-stage code generation and never
round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its separator: runs of ordinary characters or an
# escape pair. Possessive quantifiers keep very long fields from backtracking.
FIELD_PATTERN = r"(?s)((?:[^,\\]++|\\.)*+),"

# The trailing run of backslashes of a line.
TRAILING_BACKSLASHES = r"(\\*)\z"

# Written form of a null field.
NULL_TOKEN = "\\N"

# Integer syntax: optional sign, then ASCII digits only. ``\z`` rather than
# ``$`` so that a trailing U+0085 or other line separator is not accepted.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def decimal_pattern(scale: int) -> str:
    """Decimal syntax: optional sign, digits, optionally a point and at most
    ``scale`` digits."""
    if scale == 0:
        return INTEGER_PATTERN
    return r"\A[+-]?[0-9]+(?:\.[0-9]{1,%d})?\z" % scale


def is_malformed(line: Column) -> Column:
    """True when the line ends in an unpaired backslash."""
    odd = (F.length(F.regexp_extract(line, TRAILING_BACKSLASHES, 1)) % 2) == 1
    return F.when(line.endswith("\\"), odd).otherwise(F.lit(False))


def split_fields(line: Column) -> Column:
    """Raw (still escaped) fields of a line, as ``array<string>``.

    The line gets a closing separator so that every field, the last one
    included, is matched as ``field,``. Only meaningful for lines that are not
    malformed: a trailing lone backslash would swallow that separator.
    """
    escaped = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    # Without a backslash every comma separates: a plain split gives the same
    # fields, trailing empty ones included, much faster.
    return F.when(line.contains("\\"), escaped).otherwise(F.split(line, ",", -1))


def decode_field(raw: Column) -> Column:
    """Decoded value of a raw field: ``\\N`` is null, ``\\x`` is ``x``."""
    return (F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string"))
            .when(raw.contains("\\"), F.regexp_replace(raw, r"(?s)\\(.)", "$1"))
            .otherwise(raw))


def encode_field(value: Column) -> Column:
    """Written form of a text value, the inverse of :func:`decode_field`.

    Backslashes and commas are escaped, so a text equal to ``\\N`` becomes
    ``\\\\N``; a null becomes ``\\N``.
    """
    escaped = F.regexp_replace(value, r"([\\,])", r"\\$1")
    return F.coalesce(escaped, F.lit(NULL_TOKEN))


def integer_value(text: Column, spark_type: str) -> Column:
    """Integer value of a decoded field, or null when the text is null, does
    not follow the integer syntax, or does not fit ``spark_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def decimal_value(text: Column, precision: int, scale: int) -> Column:
    """Exact decimal value of a decoded field, or null when the text is null,
    has more than ``scale`` fraction digits or does not fit the precision."""
    return F.when(
        text.rlike(decimal_pattern(scale)),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def plain_text(value: Column) -> Column:
    """Tab-separated output form of a value: its string cast, ``\\N`` if null.

    Integers cast to plain decimal, without sign or leading zeros except a
    minus.
    """
    return F.coalesce(value.cast("string"), F.lit(NULL_TOKEN))


def has_line_break_or_tab(value: Column) -> Column:
    """True when a text value would corrupt a line-oriented output."""
    return value.rlike(r"[\t\n\r]")
