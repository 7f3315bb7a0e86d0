"""Transaction processing settings."""

from dataclasses import dataclass
from decimal import Decimal

from tallyhouse.functions.parsing import AMOUNT_CEILING

REQUIRED_COLUMNS = (
    "transaction_id",
    "bank_id",
    "customer_id",
    "amount",
    "transaction_date",
)


@dataclass(frozen=True)
class ProcessingSettings:
    """Transaction validation settings. Each field can be overridden independently.

    Amounts must always be positive; ``min_amount`` raises that lower bound. Both limits apply
    before amounts are rounded to ``currency_precision`` decimal places. ``outlier_threshold`` is
    measured in standard deviations from the bank's mean.
    """

    max_amount: Decimal = Decimal(1_000_000)
    min_amount: Decimal = Decimal(0)
    currency_precision: int = 2
    outlier_threshold: float = 3.0
    remove_duplicates: bool = True
    remove_outliers: bool = True
    required_columns: tuple[str, ...] = REQUIRED_COLUMNS

    def __post_init__(self) -> None:
        if not 0 <= self.min_amount <= self.max_amount < AMOUNT_CEILING:
            raise ValueError(
                f"amount limits must satisfy 0 <= min <= max < {AMOUNT_CEILING}"
            )
        if not 0 <= self.currency_precision <= 6:
            raise ValueError("currency_precision must lie between 0 and 6")
        if self.outlier_threshold <= 0:
            raise ValueError("outlier_threshold must be above 0")


DEFAULT_SETTINGS = ProcessingSettings()
