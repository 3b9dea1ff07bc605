"""Expressions over label text: case folding, substring tests, numbers inside labels.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation and, where Spark can, is pushed into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.schema import MOTORCYCLE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_label(c: str | Column) -> Column:
    """Upper-case a label (Unicode default case mapping) so a match ignores case."""
    return F.upper(_col(c))


def one_spelling(c: str | Column) -> Column:
    """A label in upper case, without outer spaces and with single ones inside (U+0020 only)."""
    return upper_label(F.regexp_replace(F.trim(_col(c)), " +", " "))


def names_motorcycle(style: str | Column) -> Column:
    """True when a body style, upper-cased, contains MOTORCYCLE; NULL for a NULL style."""
    return upper_label(style).contains(MOTORCYCLE)


def any_contains(columns: list[str | Column], text: str) -> Column:
    """True when any column contains ``text`` (case-sensitive).

    Three-valued OR: one match outweighs a NULL in another column; no match with a
    NULL gives NULL, which a filter drops.
    """
    return reduce(lambda a, b: a | b, [_col(c).contains(text) for c in columns])


def first_digits(c: str | Column) -> Column:
    """The first maximal run of ASCII digits, leading zeros kept; empty text when the
    label has no digit; NULL for NULL."""
    return F.regexp_extract(_col(c), "[0-9]+", 0)


def lenient_int(c: str | Column) -> Column:
    """Convert text to an int, giving NULL (never an error) where it does not convert."""
    return _col(c).try_cast("int")


# The largest int, as text, for comparing ten-digit runs.
_INT_MAX_TEXT = "2147483647"


def digits_to_int(digits: str | Column) -> Column:
    """The int value of a text of ASCII digits; NULL for empty text, NULL or a value
    beyond the int range.

    Same result as a lenient cast, but the cast only ever sees text that converts:
    a failing cast is far slower than these length checks.
    """
    digits = _col(digits)
    significant = F.ltrim(digits, F.lit("0"))
    return (
        F.when(digits == "", F.lit(None).cast("int"))
        .when(significant == "", F.lit(0))
        .when(F.length(significant) <= 9, significant.cast("int"))
        .when((F.length(significant) == 10) & (significant <= F.lit(_INT_MAX_TEXT)), significant.cast("int"))
    )


def label_level(c: str | Column) -> Column:
    """The integer value of a label's first run of digits (``DAMAGED 05`` is 5);
    NULL when the label has no digit or is NULL (or the run exceeds the int range)."""
    return digits_to_int(first_digits(c))


def level_above(c: str | Column, level: int) -> Column:
    """True when the number in a label's first run of digits exceeds ``level`` (0 to 8),
    however long the run; NULL when the label has no digit or is NULL."""
    significant = F.ltrim(first_digits(c), F.lit("0"))
    return F.when(first_digits(c) != "", (F.length(significant) > 1) | (significant > F.lit(str(level))))


# A real vehicle identification number: 17 characters, digits and upper-case letters
# except I, O and Q.
_VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"
_ALL_ZERO_VIN = "00000000000000000"


def is_real_vin(c: str | Column) -> Column:
    """True for a well-formed 17-character VIN that is not the all-zero placeholder."""
    vin = _col(c)
    return vin.rlike(_VIN_PATTERN) & (vin != F.lit(_ALL_ZERO_VIN))
