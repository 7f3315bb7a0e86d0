"""Quarantine rows that violate a warehouse table's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import find_orphan_rows
from tallyhouse.operators.merging import find_new_rows
from tallyhouse.sources.tables import BANK_PROFILES, QUARANTINE, Table
from tallyhouse.sources.warehouse import Append, Warehouse


def quarantine_rows(warehouse: Warehouse, table: Table, rejected: DataFrame) -> Append:
    """Build a quarantine append of full rows as JSON with their ``reason``, skipping duplicates."""
    entries = rejected.selectExpr(
        f"'{table.name}' AS target_table",
        "bank_id",
        "reason",
        "to_json(struct(* EXCEPT (reason)), map('timeZone', 'UTC')) AS record",
    )
    return Append(
        QUARANTINE, find_new_rows(entries, warehouse.read(QUARANTINE), QUARANTINE.key)
    )


def quarantine_orphans(warehouse: Warehouse, table: Table, df: DataFrame) -> Append:
    """Build a quarantine append of the rows whose bank has no profile."""
    orphans = find_orphan_rows(df, warehouse.read(BANK_PROFILES))
    return quarantine_rows(
        warehouse, table, orphans.withColumn("reason", F.lit("bank_id: no_profile"))
    )
