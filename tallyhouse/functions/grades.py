"""Business constants and classification rules."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSACTION_TYPES = ("TRANSFER", "DEPOSIT", "WITHDRAWAL", "PAYMENT")
UNKNOWN_TYPE = "UNKNOWN"
ALL_TYPES = (*TRANSACTION_TYPES, UNKNOWN_TYPE)
STATISTICAL_OUTLIER = "statistical_outlier"

# Minimum score for each quality level above POOR, and the threshold below which loads warn.
QUALITY_LEVELS = {"EXCELLENT": 95, "GOOD": 85, "ACCEPTABLE": 75}
LOW_QUALITY_SCORE = 80

# Assumed percentages of a bank's volume per transaction type, keyed by bank name substring.
TYPE_PERCENTAGES_BY_NAME = {"Digital": (25, 25, 20, 30), "Heritage": (35, 35, 20, 10)}
DEFAULT_TYPE_PERCENTAGES = (35, 25, 20, 20)

# Assumed shares of a bank's customers and volume per tier. All remaining customers are regular.
TIER_CUSTOMER_SHARES = {"high": "0.15", "medium": "0.35"}
TIER_VOLUME_SHARES = {"high": "0.60", "medium": "0.25", "regular": "0.15"}


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the value for the first true condition."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def quality_level(numerator: str, denominator: str = "100") -> Column:
    """Classify the unrounded score ``100 * numerator / denominator``. A missing score is POOR."""
    cases = [
        (
            F.expr(
                f"{denominator} > 0 AND 100 * {numerator} >= {min_score} * {denominator}"
            ),
            level,
        )
        for level, min_score in QUALITY_LEVELS.items()
    ]
    return first_match(cases, "POOR")


def market_segment(size_col: str = "size_multiplier") -> Column:
    """Classify a bank as Large, Medium or Small by its planned size. A null size is Small."""
    return F.expr(
        f"CASE WHEN {size_col} > 1.5 THEN 'Large' WHEN {size_col} > 1.0 THEN 'Medium' ELSE 'Small' END"
    )


def assumed_type_share(
    transaction_type: str, bank_name_col: str = "bank_name"
) -> Column:
    """Return the share of a bank's volume assumed in planning for one of the four known types."""
    type_index = TRANSACTION_TYPES.index(transaction_type)
    when_clauses = " ".join(
        f"WHEN contains({bank_name_col}, '{keyword}') THEN {Decimal(percentages[type_index]) / 100}"
        for keyword, percentages in TYPE_PERCENTAGES_BY_NAME.items()
    )
    return F.expr(
        f"CASE {when_clauses} ELSE {Decimal(DEFAULT_TYPE_PERCENTAGES[type_index]) / 100} END"
    )
