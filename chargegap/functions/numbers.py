"""Lenient number parsing and safe arithmetic that do not raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, when

# Spark's cast also accepts "1d", "0x1p3" and "NaN", so the format is validated first. A short
# number without an exponent cannot overflow, so most values skip the infinity check.
_SHORT_DECIMAL = r"\A-?\d{1,18}+(?:\.\d++)?+\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+\z"


def is_number(text: Column) -> Column:
    """Return whether the text is a finite decimal, allowing a sign, exponent and outer spaces."""
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return text.isNotNull() & (
        text.rlike(_SHORT_DECIMAL) | (text.rlike(_DECIMAL) & is_finite)
    )


def parse_number(text: Column) -> Column:
    """Parse the text as a double, or return null if it isn't a number."""
    return when(is_number(text), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse the text as a long, truncating toward zero; null if it is invalid or overflows."""
    return when(text.rlike(_DECIMAL), text.try_cast("double")).try_cast("long")


def parse_count(text: Column) -> Column:
    """Parse a port or vehicle count, truncating fractions and keeping negatives; 0 if invalid."""
    return coalesce(parse_whole_number(text), lit(0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, else null."""
    return when(denominator > 0, numerator / denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, else 0."""
    return ratio_or_null(numerator, denominator).otherwise(0.0)


def round_share(share: Column) -> Column:
    """Round half to even at four decimal places by scaling in double precision.

    ``round`` and ``bround`` use the decimal representation and disagree on 1/32 and 17/800.
    """
    return rint(share * 1e4) / 1e4


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Return the ceiling of ``dividend / divisor`` for integer operands.

    The divisor must be positive. No floating point is involved, so the result is exact.
    """
    return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "long"
    )
