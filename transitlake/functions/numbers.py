"""Number parsing and exact arithmetic on counts.

Text columns are typed only after they pass a strict pattern, so the result
does not depend on the session's ANSI setting and Spark's lenient parsing
(``'1d'`` as a double, ``'1.0'`` as an integer) cannot slip through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal floating-point literal with optional sign, fraction and exponent,
# or an infinity / not-a-number word, with optional surrounding whitespace.
FLOAT_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$"
)


def is_valid_float_text(col: Column) -> Column:
    """True when ``col`` is NULL or reads as an 8-byte float."""
    return col.isNull() | col.rlike(FLOAT_PATTERN)


def is_valid_int_text(col: Column) -> Column:
    """True when ``col`` is NULL or reads as a 32-bit integer.

    The cast accepts an optional sign and digits between optional spaces and
    rejects anything out of range; a decimal point is refused explicitly, as
    some sessions' casts would truncate '1.0' to 1.
    """
    return col.isNull() | (col.try_cast("int").isNotNull() & ~col.contains("."))


def float_from_text(col: Column) -> Column:
    """Parse a validated float text to an 8-byte float (NULL stays NULL)."""
    return F.trim(col).try_cast("double")


def int_from_text(col: Column) -> Column:
    """Parse a validated integer text to a 32-bit integer (NULL stays NULL)."""
    return col.try_cast("int")


def cast_coordinate(col: Column) -> Column:
    """A coordinate as an 8-byte float; a 4-byte float would change its digits."""
    return col.cast("double")


def nullif_zero(col: Column) -> Column:
    """NULL where ``col`` is 0, so that it can be a divisor."""
    return F.nullif(col, F.lit(0))


def decimal_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two counts as an exact decimal; NULL for a zero divisor.

    Counts are cast to ``decimal(20,0)`` (every bigint fits), so the quotient is
    ``decimal(38,18)`` rather than a rounded double.
    """
    return numerator.cast("decimal(20,0)") / nullif_zero(denominator).cast("decimal(20,0)")


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal to ``places``, halves away from zero (not banker's rounding)."""
    return F.round(col, places)


def average_per(numerator: Column, denominator: Column) -> Column:
    """Events per trip: the exact quotient rounded half-up to 2 places, as ``decimal(23,2)``."""
    return round_half_up(decimal_divide(numerator, denominator), 2).cast("decimal(23,2)")
