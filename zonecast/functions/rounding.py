"""Rounding that breaks ties on the exact value rather than its floating-point approximation.

Rounded values feed ranks and thresholds, so rounding a tie in the wrong direction changes results.
Adding 0.0 at the end normalizes negative zero to positive zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return a ratio rounded half to even, or null if the denominator is 0.

    Scaling before dividing makes a tie an exact half, which a double represents without error.
    """
    scale = f"1e{decimals}"
    return F.expr(
        f"rint(try_divide(({numerator}) * {scale}, {denominator})) / {scale} + 0.0"
    )


def round_half_even(value: str, decimals: int) -> Column:
    """Round half to even, treating values within floating-point summation error of a half as ties."""
    scale = f"1e{decimals}"
    return F.expr(f"rint(round(({value}) * {scale}, 9)) / {scale} + 0.0")


def round_half_up(value: str) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return F.expr(f"floor(({value}) + 0.5D)")


def format_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Format a ratio with fixed decimals, rounding ties away from zero. Return null if the denominator is 0."""
    scaled = f"try_divide(({numerator}) * 1e{decimals}, {denominator})"
    return F.expr(
        f"CAST(try_cast(round({scaled}) / 1e{decimals} AS DECIMAL(38, {decimals})) AS STRING)"
    )
