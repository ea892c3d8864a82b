"""Exact arithmetic on distances."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelog.functions.text import as_column
from ridelog.schema import DISTANCE_TYPE, PUBLISHED_DISTANCE_TYPE

_MANTISSA_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_SAFE_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,3})? *\z"
_SCIENTIFIC_NOTATION_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d+ *\z"


def parse_distance(text: Column | str) -> Column:
    """Parse text as ``decimal(21,6)``; null if non-numeric or too large. Accepts a sign, exponent and space padding.

    Spark's decimal cast hangs or fails on exponents in the millions, even with ``try_cast``. Such values bypass the
    cast, since they either overflow or underflow to zero.
    """
    text = as_column(text)
    only_digits_and_points = ~text.rlike(
        "[^0-9.]"
    )  # Fast path: this much cheaper check covers nearly all values.
    is_safe_to_cast = only_digits_and_points | text.rlike(_SAFE_NUMBER_PATTERN)
    underflows = text.rlike(_SCIENTIFIC_NOTATION_PATTERN) & (
        text.try_cast("double") == 0
    )
    return F.coalesce(
        F.when(is_safe_to_cast, text.try_cast(DISTANCE_TYPE)),
        F.when(underflows, F.lit(0).cast(DISTANCE_TYPE)),
    )


def repair_distance(text: Column | str) -> Column:
    """Replace decimal commas with points and strip the ``km`` suffix: ``'4,3km'`` becomes ``'4.3'``."""
    trimmed = F.trim(text)
    number = F.when(
        F.lower(trimmed).endswith("km"), F.left(trimmed, F.length(trimmed) - 2)
    ).otherwise(trimmed)
    return F.replace(number, F.lit(","), F.lit("."))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that remains exact beyond a double's 53-bit precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact ceiling division of a non-negative integer."""
    return integer_divide(dividend + (divisor - 1), divisor)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-up to two decimal places, or null if ``count`` is zero.

    Uses integer hundredths to avoid the double rounding that decimal division would cause. Decimal division is also
    slow, so it is only a fallback for totals that overflow a long.
    """
    scaled_total = total * 200
    divisor = F.nullif(count * 2, F.lit(0))
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = F.coalesce(
        integer_divide(
            F.try_add(scaled_total.try_cast("long"), rounding_offset), divisor
        ),
        integer_divide(scaled_total + rounding_offset, divisor),
    )
    return (hundredths * Decimal("0.01")).try_cast(PUBLISHED_DISTANCE_TYPE)
