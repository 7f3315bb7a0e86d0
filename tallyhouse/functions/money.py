"""Exact rounding and formatting of monetary amounts and ratios."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rounding(Enum):
    """Rounding mode for ties. Each value is the name of the corresponding Spark SQL function."""

    HALF_EVEN = "bround"
    HALF_UP = "round"


HALF_EVEN = Rounding.HALF_EVEN
HALF_UP = Rounding.HALF_UP


def divide_rounded(
    numerator: str, denominator: str, rounding: Rounding, places: int = 2
) -> Column:
    """Return the quotient, rounded once from its exact value; null if the denominator is 0 or null.

    Spark's ``avg`` and high-precision decimal division keep only six decimal places, so rounding
    again can be off by a cent. Casting to a narrower type keeps at least sixteen. That type fits
    any sum of rounded amounts; use :mod:`tallyhouse.functions.unrounded` for higher-scale values.
    """
    quotient = f"try_divide(CAST({numerator} AS decimal(30,10)), {denominator})"
    return F.expr(f"{rounding.value}({quotient}, {places})")


def percentage(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return ``100 * numerator / denominator`` rounded half-even; null if the denominator is 0."""
    return divide_rounded(f"100 * ({numerator})", denominator, HALF_EVEN, places).cast(
        f"decimal(5,{places})"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient as an unrounded double; null if the denominator is 0 or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def mean(value_col: str) -> Column:
    """Return the unrounded mean aggregate, using an exact sum so row order cannot affect it."""
    return ratio(f"sum({value_col})", f"count({value_col})")


def rounded_mean(value_col: str, rounding: Rounding, places: int = 2) -> Column:
    """Return the mean aggregate, rounded once from its exact value."""
    return divide_rounded(f"sum({value_col})", f"count({value_col})", rounding, places)


def format_money(amount_col: Column | str) -> Column:
    """Format an amount already rounded to cents as a string such as ``1,234.50``."""
    return F.format_number(amount_col, 2)
