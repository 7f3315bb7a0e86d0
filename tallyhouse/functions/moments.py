"""Means, standard deviations and z-scores of monetary values, with exact comparison and rounding.

Floating point cannot tell whether a value is *exactly* two standard deviations from the mean, and
its result depends on row order. Such ties are common: in a population of two, each value is exactly
one standard deviation from the mean. Each group is therefore summarized by three integers: its
count ``n``, and the sum ``S`` and sum of squares ``Q`` of its values in minor units. Then

    variance_numerator = n * Q - S * S
    scaled_residual    = n * x - S
    variance           = variance_numerator / (n * d)
    z * z              = scaled_residual * scaled_residual * d / (variance_numerator * n)

where ``d`` is ``n - 1`` for a sample and ``n`` for a population. Threshold checks and rounding ties
use these integers, falling back to floating point only when they overflow 38 digits.
"""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_UP, Rounding, divide_rounded

MOMENT_COLUMNS = ("n", "sum_units", "sum_squares")

_VARIANCE_NUMERATOR = (
    "try_subtract(try_multiply(n, sum_squares), try_multiply(sum_units, sum_units))"
)
_APPROX_VARIANCE_NUMERATOR = f"coalesce(double({_VARIANCE_NUMERATOR}), abs(n * double(sum_squares) - pow(double(sum_units), 2)))"


@dataclass(frozen=True)
class Moments:
    """Summary statistics for the decimal column ``value`` with ``scale`` decimal places.

    Add ``MOMENT_COLUMNS`` with :meth:`aggregates` or :meth:`over` first, since the other methods
    read those columns. Moments are additive across disjoint groups.
    """

    value: str
    sample: bool
    scale: int = 2

    def terms(self) -> dict[str, Column]:
        """Return one row's contribution to each moment column."""
        return {
            "n": F.expr(f"bigint({self.value} IS NOT NULL)"),
            "sum_units": F.expr(self._units),
            "sum_squares": F.expr(f"{self._units} * {self._units}"),
        }

    def aggregates(self) -> list[Column]:
        """Return the moment columns as aggregate expressions for ``agg``."""
        return [total.alias(name) for name, total in self._totals().items()]

    def over(
        self, window: WindowSpec, without: WindowSpec | None = None
    ) -> dict[str, Column]:
        """Return the moment columns over a window, as a mapping for ``withColumns``.

        Spark recomputes a sliding frame for every row. It is much faster to pass a cumulative
        ``window`` and subtract a shorter cumulative window, given as ``without``.
        """
        totals = self._totals().items()
        if without is None:
            return {name: total.over(window) for name, total in totals}
        return {
            name: total.over(window) - F.coalesce(total.over(without), F.lit(0))
            for name, total in totals
        }

    def mean(self) -> Column:
        """Return the unrounded mean."""
        return F.expr(f"try_divide(double(sum_units), n) / 1e{self.scale}")

    def deviation(self) -> Column:
        """Return the unrounded standard deviation: 0 for equal values, null for a sample of one."""
        return F.expr(self._deviation)

    def z_score(self) -> Column:
        """Return the row's absolute z-score, or null if the standard deviation is 0 or null."""
        return F.expr(self._z_score)

    def above_mean(self) -> Column:
        """Check whether the row's value is greater than the mean."""
        return F.expr(f"{self._gap} > 0")

    def beyond(self, z_threshold: float) -> Column:
        """Check whether the absolute z-score strictly exceeds the threshold; false if undefined."""
        threshold_squared = Fraction(str(z_threshold)) ** 2
        lhs_factor = f"{threshold_squared.denominator}BD"
        rhs_factor = f"{threshold_squared.numerator}BD"
        if self.sample:
            lhs_factor = f"{lhs_factor} * (n - 1)"
            rhs_factor = f"{rhs_factor} * n"
        exact_predicate = (
            f"try_multiply(try_multiply({self._gap}, {self._gap}), {lhs_factor})"
            f" > try_multiply({_VARIANCE_NUMERATOR}, {rhs_factor}) AND {_VARIANCE_NUMERATOR} > 0"
        )
        return F.expr(
            f"coalesce({exact_predicate}, {self._z_score} > {float(z_threshold)}D, false)"
        )

    def rounded_mean(self, rounding: Rounding, places: int = 2) -> Column:
        """Return the mean, rounded once from its exact value."""
        total = (
            f"CAST(sum_units AS decimal(27,0)) * {_decimal_unit_literal(self.scale)}"
        )
        return divide_rounded(total, "n", rounding, places)

    def rounded_deviation(self, rounding: Rounding, places: int = 2) -> Column:
        """Return the standard deviation, rounded once from its exact value."""
        scale_factor = Fraction(100**places, 100**self.scale)
        return rounded_sqrt(
            estimate=self._deviation,
            numerator=f"try_multiply({_VARIANCE_NUMERATOR}, {scale_factor.numerator}BD)",
            denominator=f"try_multiply(n * {scale_factor.denominator}BD, {self._freedom})",
            rounding=rounding,
            places=places,
        )

    def rounded_z_score(self, rounding: Rounding, places: int) -> Column:
        """Return the absolute z-score, rounded once from its exact value."""
        dof_factor, count_factor = (self._freedom, "n") if self.sample else ("1", "1")
        squared_residual = f"try_multiply({self._gap}, {self._gap})"
        return rounded_sqrt(
            estimate=self._z_score,
            numerator=f"try_multiply({squared_residual}, {100**places}BD * {dof_factor})",
            denominator=f"try_multiply({_VARIANCE_NUMERATOR}, {count_factor})",
            rounding=rounding,
            places=places,
        )

    def _totals(self) -> dict[str, Column]:
        terms = self.terms()
        return {
            "n": F.expr(f"count({self.value})"),
            "sum_units": F.sum(terms["sum_units"]),
            "sum_squares": F.sum(terms["sum_squares"]),
        }

    @property
    def _units(self) -> str:
        return f"CAST({self.value} * {10**self.scale}BD AS decimal(25,0))"

    @property
    def _freedom(self) -> str:
        return "(n - 1)" if self.sample else "n"

    @property
    def _gap(self) -> str:
        return f"(n * {self._units} - sum_units)"

    @property
    def _deviation(self) -> str:
        variance = (
            f"try_divide({_APPROX_VARIANCE_NUMERATOR}, double(n) * {self._freedom})"
        )
        return f"(sqrt({variance}) / 1e{self.scale})"

    @property
    def _z_score(self) -> str:
        scaled_variance = (
            f"try_divide({_APPROX_VARIANCE_NUMERATOR} * n, n - 1)"
            if self.sample
            else _APPROX_VARIANCE_NUMERATOR
        )
        return f"try_divide(abs(double({self._gap})), sqrt({scaled_variance}))"


def _decimal_unit_literal(places: int) -> str:
    return f"{Decimal(1).scaleb(-places):f}BD"


def rounded_sqrt(
    estimate: str, numerator: str, denominator: str, rounding: Rounding, places: int
) -> Column:
    """Round a square root using a floating-point estimate and its exact square.

    ``numerator / denominator`` is the exact square of ``root * 10**places``. The estimate narrows
    the result to two adjacent candidates. Comparing the exact square with the square of their
    midpoint determines the rounding direction.
    """
    scaled = f"({estimate} * 1e{places})"
    lower = f"CAST(floor({scaled}) AS decimal(20,0))"
    doubled_midpoint = f"({lower} * 2 + 1)"
    boundary = f"try_multiply(try_multiply({doubled_midpoint}, {doubled_midpoint}), {denominator})"
    tie_increment = "1" if rounding is HALF_UP else f"int({lower} % 2)"
    increment = f"""CASE int(sign(try_subtract(try_multiply({numerator}, 4), {boundary})))
        WHEN -1 THEN 0 WHEN 1 THEN 1 WHEN 0 THEN {tie_increment} ELSE int({scaled} - {lower} >= 0.5D) END"""
    return F.expr(f"({lower} + {increment}) * {_decimal_unit_literal(places)}")
