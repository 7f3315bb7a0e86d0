"""Streaming jobs over raw transactions, which must arrive in ``ingest_seq`` order."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import union_all
from tallyhouse.functions.calendar import utc_day, utc_now
from tallyhouse.functions.moments import Moments
from tallyhouse.operators import cleaning
from tallyhouse.operators.merging import find_new_rows
from tallyhouse.operators.ordering import with_preceding_sums
from tallyhouse.periods import collect_distinct_dates
from tallyhouse.settings import REQUIRED_COLUMNS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Append, Change, Replace, Warehouse
from tallyhouse.streaming import runner

CLEAN_TRANSACTIONS = Table(
    name="clean_transactions",
    columns="""
        ingest_seq bigint, transaction_id string, bank_id string, customer_id string,
        transaction_type string, amount decimal(15,2), transaction_date timestamp,
        description string, transaction_day date""",
    key=("transaction_day", "bank_id", "customer_id"),
    dated_by="transaction_day",
)
REJECTED_TRANSACTIONS = Table(
    name="rejected_transactions",
    columns=f"{cleaning.RAW_COLUMNS}, reason string",
    key=("ingest_seq",),
)
AMOUNT_HISTORY = Table(
    name="amount_history",
    columns="bank_id string, n bigint, sum_units decimal(38,0), sum_squares decimal(38,0)",
    key=("bank_id",),
)
AMOUNT_ALERTS = Table(
    name="amount_alerts",
    columns="""
        ingest_seq bigint, bank_id string, customer_id string, amount decimal(15,2),
        history_count bigint, history_mean double, history_std double, z_score double""",
    key=("ingest_seq",),
)

TABLES = (CLEAN_TRANSACTIONS, REJECTED_TRANSACTIONS, AMOUNT_HISTORY, AMOUNT_ALERTS)

_AMOUNT_MOMENTS = Moments("amount", sample=True)


def keep_clean_table(
    raw: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated valid rows to the clean table and invalid rows to the rejected table.

    The first occurrence is kept. Duplicates must be detected however late they arrive, so batches
    are checked against the clean table rather than state that a watermark would expire. Duplicates
    share a date, so only the batch's dates are read.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        now = clock()
        batch_dates = collect_distinct_dates(
            cleaning.clean_transactions(batch_df, now), utc_day("transaction_date")
        )
        existing_df = warehouse.read_days(CLEAN_TRANSACTIONS, batch_dates)
        new_df = find_new_rows(
            cleaning.clean_and_deduplicate(batch_df, now),
            existing_df,
            cleaning.DUPLICATE_KEY,
        )
        dated_df = new_df.withColumn("transaction_day", utc_day("transaction_date"))
        return [
            Append(CLEAN_TRANSACTIONS, dated_df),
            Append(REJECTED_TRANSACTIONS, cleaning.get_rejected_rows(batch_df, now)),
        ]

    return runner.start("clean_transactions", raw, warehouse, build_changes, every)


def raise_amount_alerts(
    raw: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
    threshold: float = 3.0,
    min_history: int = 10,
) -> StreamingQuery:
    """Append an alert for each amount that is an outlier against all its bank's earlier amounts.

    Each bank's state is an exact count, sum and sum of squares, so alerts do not depend on batch
    boundaries or restarts.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        # Range partitioning splits a large bank's rows into ordered chunks summed in parallel.
        partitioned_df = batch_df.select(
            "ingest_seq", *REQUIRED_COLUMNS
        ).repartitionByRange("ingest_seq")
        cleaned_df = cleaning.clean_transactions(
            partitioned_df.withColumn("stretch", F.spark_partition_id()), clock()
        )
        incoming_df = materialize(cleaned_df.drop("transaction_id", "transaction_date"))
        history_df = warehouse.read(AMOUNT_HISTORY).withColumn("stretch", F.lit(-1))
        combined_df = union_all([history_df, incoming_df])
        terms = {
            name: F.coalesce(name, term)
            for name, term in _AMOUNT_MOMENTS.terms().items()
        }
        running_sums_df = with_preceding_sums(
            combined_df, ["bank_id"], "ingest_seq", F.col("stretch"), terms
        )
        alerts_df = running_sums_df.filter(
            F.expr(f"n >= {min_history}") & _AMOUNT_MOMENTS.beyond(threshold)
        )
        stat_columns = {
            "history_count": F.col("n"),
            "history_mean": _AMOUNT_MOMENTS.mean(),
            "history_std": _AMOUNT_MOMENTS.deviation(),
            "z_score": _AMOUNT_MOMENTS.z_score(),
        }
        updated_history_df = combined_df.groupBy("bank_id").agg(
            *(F.sum(t).alias(name) for name, t in terms.items())
        )
        return [
            Append(AMOUNT_ALERTS, alerts_df.withColumns(stat_columns)),
            Replace(AMOUNT_HISTORY, updated_history_df),
        ]

    return runner.start("amount_alerts", raw, warehouse, build_changes, every)
