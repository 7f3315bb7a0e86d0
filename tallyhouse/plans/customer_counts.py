"""Estimate distinct customers for any bank and period from sketches stored per bank-day."""

from pyspark.sql import DataFrame

from tallyhouse.operators import sketches
from tallyhouse.periods import ALL_TIME, Period
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import ProgressMarker, Replace, Warehouse

CUSTOMER_SKETCHES = Table(
    name="customer_sketches",
    columns="bank_id string, transaction_date date, transaction_count bigint, customers binary",
    key=("transaction_date", "bank_id"),
    dated_by="transaction_date",
)


def add_transactions(
    warehouse: Warehouse, transactions: DataFrame, load_id: str
) -> None:
    """Merge cleaned transactions into the stored bank-day sketches. Idempotent per ``load_id``."""
    marker = ProgressMarker(f"sketched/{load_id}", warehouse.version)
    if marker.key in warehouse.marks:
        return
    new_sketches = materialize(sketches.build_customer_sketches(transactions))
    months = CUSTOMER_SKETCHES.months_in(new_sketches)
    combined = warehouse.read_months(CUSTOMER_SKETCHES, months).unionByName(
        new_sketches
    )
    merged = sketches.merge_customer_sketches(combined, *CUSTOMER_SKETCHES.key)
    warehouse.commit(Replace(CUSTOMER_SKETCHES, merged, months), marker)


def count_customers(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Estimate the period's distinct customers per bank-month, bank, month and overall."""
    return sketches.roll_up_customer_sketches(warehouse.read(CUSTOMER_SKETCHES, period))
