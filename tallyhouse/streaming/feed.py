"""Streaming jobs over the banks' daily files, as provided by ``get_landing_folder(...).watch()``.

A file with an invalid header is logged and recorded in the warehouse's progress markers without
failing the stream.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import union_all
from tallyhouse.functions import unrounded
from tallyhouse.functions.calendar import is_in_dates, utc_now
from tallyhouse.operators import feed
from tallyhouse.operators.feed import BANK_DAY_KEY
from tallyhouse.operators.merging import find_new_rows
from tallyhouse.periods import ALL_TIME, Period, collect_distinct_dates, month_key
from tallyhouse.plans import daily_load
from tallyhouse.sources.csv_files import FEED_SCHEMA, ArrivingFiles, FileBatch
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import (
    Append,
    Change,
    ProgressMarker,
    Replace,
    Warehouse,
)
from tallyhouse.streaming import runner

logger = logging.getLogger(__name__)

_CUSTOMER_DAY_KEY = [*BANK_DAY_KEY, "customer_id"]

LIVE_DAILY_AGGREGATES = Table(
    name="live_bank_days",
    columns=f"""
        bank_id string, transaction_date date, total_volume decimal(25,2), transaction_count bigint,
        avg_transaction_value decimal(15,2), min_transaction_value decimal(15,2),
        max_transaction_value decimal(15,2), unique_customers bigint, last_file_date date,
        {unrounded.PART_COLUMNS}""",
    key=("transaction_date", "bank_id"),
    dated_by="transaction_date",
)
SEEN_CUSTOMERS = Table(
    name="seen_customers",
    columns="bank_id string, transaction_date date, customer_id string",
    key=("transaction_date", "bank_id", "customer_id"),
    dated_by="transaction_date",
)
UNDATED_RECORDS = Table(
    "undated_records", f"{FEED_SCHEMA}, file_date date", key=("file_date",)
)

FINALIZED_DAILY_AGGREGATES = Table(
    name="closed_bank_days",
    columns="""
        bank_id string, transaction_date date, total_volume decimal(25,2), transaction_count bigint,
        unique_customers bigint, late_count bigint""",
    key=("transaction_date", "bank_id"),
    dated_by="transaction_date",
)
OPEN_CUSTOMER_DAYS = Table(
    name="open_customer_days",
    columns=f"""
        bank_id string, transaction_date date, customer_id string, {unrounded.PART_COLUMNS},
        transaction_count bigint, late_count bigint""",
    key=("transaction_date", "bank_id", "customer_id"),
)
TOO_LATE_RECORDS = Table(
    "too_late_records", f"{FEED_SCHEMA}, file_date date", key=("file_date",)
)

HOURLY_QUALITY = Table(
    name="hourly_quality",
    columns="""
        hour_start timestamp, rows_read bigint, rows_kept bigint, quality_score decimal(5,2),
        quality_level string, is_low boolean""",
    key=("hour_start",),
)

TABLES = (
    LIVE_DAILY_AGGREGATES,
    SEEN_CUSTOMERS,
    UNDATED_RECORDS,
    FINALIZED_DAILY_AGGREGATES,
    OPEN_CUSTOMER_DAYS,
    TOO_LATE_RECORDS,
    HOURLY_QUALITY,
)


def load_arriving_files(
    files: ArrivingFiles,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Run the daily load and its post-load check on each incoming file.

    A failed file is quarantined in ``failed_file_records``, with the reason in ``load_history``.
    """

    def load_batch(batch: FileBatch) -> list[Change]:
        is_loaded = is_in_dates(
            "file_date", daily_load.marked_dates(warehouse, "loaded", ALL_TIME)
        )
        pending_batch = FileBatch(batch.records.filter(~is_loaded), batch.refused)
        daily_load.check_dates(
            warehouse, daily_load.load_files(warehouse, pending_batch, clock())
        )
        return []

    return runner.start("daily_load", files, warehouse, load_batch, every)


def keep_live_totals(
    files: ArrivingFiles, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per bank that include every valid record, however late it arrives.

    Sums, minimums and maximums are merged into the stored aggregates. Distinct customer counts
    stay exact because only customers not yet seen for that bank and date are added.
    """

    def build_changes(batch: FileBatch) -> list[Change]:
        valid_df = materialize(feed.parse_feed(batch.records).filter("kept"))
        undated_change = Append(
            UNDATED_RECORDS,
            feed.restore_raw_values(valid_df.filter("transaction_date IS NULL")),
        )
        dated_df = valid_df.filter("transaction_date IS NOT NULL")
        batch_dates = collect_distinct_dates(dated_df)
        months = set(map(month_key, batch_dates))
        seen_customers_df = warehouse.read_days(SEEN_CUSTOMERS, batch_dates)
        new_customers_df = find_new_rows(
            dated_df.select(*_CUSTOMER_DAY_KEY).distinct(),
            seen_customers_df,
            _CUSTOMER_DAY_KEY,
        )
        partial_aggregates = [
            warehouse.read_months(LIVE_DAILY_AGGREGATES, months),
            new_customers_df.selectExpr(*BANK_DAY_KEY, "1L AS unique_customers"),
            unrounded.with_parts(dated_df).selectExpr(
                *BANK_DAY_KEY,
                *unrounded.PARTS,
                "1L AS transaction_count",
                "bround(amount, 2) AS min_transaction_value",
                "bround(amount, 2) AS max_transaction_value",
                "file_date AS last_file_date",
            ),
        ]
        totals_df = (
            union_all(partial_aggregates)
            .groupBy(*BANK_DAY_KEY)
            .agg(
                *_build_agg_exprs(
                    "sum", *unrounded.PARTS, "transaction_count", "unique_customers"
                ),
                *_build_agg_exprs("min", "min_transaction_value"),
                *_build_agg_exprs("max", "max_transaction_value", "last_file_date"),
            )
            .withColumn("total_volume", unrounded.total())
            .withColumn("avg_transaction_value", unrounded.mean("transaction_count"))
        )
        return [
            Replace(LIVE_DAILY_AGGREGATES, totals_df, months),
            Append(SEEN_CUSTOMERS, new_customers_df),
            undated_change,
        ]

    return runner.start("live_totals", files, warehouse, build_changes, every)


def publish_closed_days(
    files: ArrivingFiles,
    warehouse: Warehouse,
    every: str | None = None,
    grace_days: int = 2,
) -> StreamingQuery:
    """Finalize each daily bank aggregate once, when a file at least ``grace_days`` later arrives.

    Lateness is measured against file dates, because a Spark watermark would make it depend on
    micro-batch boundaries. Records for a finalized date are routed to ``too_late_records``.
    """
    sum_columns = (*unrounded.PARTS, "transaction_count", "late_count")

    def build_changes(batch: FileBatch) -> list[Change]:
        parsed_df = materialize(feed.parse_feed(batch.records))
        batch_period = Period.spanned_by(parsed_df, "file_date")
        if batch_period is None:
            return []
        previous_cutoff = date.fromisoformat(
            warehouse.marks.get("closed_through", str(date.min))
        )
        new_cutoff = max(previous_cutoff, batch_period.last - timedelta(grace_days))
        dated_df = parsed_df.filter("kept AND transaction_date IS NOT NULL")
        within_grace_period = F.expr(
            f"datediff(file_date, transaction_date) <= {grace_days}"
            f" AND transaction_date > DATE '{previous_cutoff}'"
        )
        accepted_df = unrounded.with_parts(
            dated_df.filter(within_grace_period)
        ).selectExpr(
            *_CUSTOMER_DAY_KEY,
            *unrounded.PARTS,
            "1L AS transaction_count",
            "bigint(file_date > transaction_date) AS late_count",
        )
        customer_days_df = (
            warehouse.read(OPEN_CUSTOMER_DAYS)
            .unionByName(accepted_df)
            .groupBy(*_CUSTOMER_DAY_KEY)
            .agg(*_build_agg_exprs("sum", *sum_columns))
        )
        should_finalize = Period(last=new_cutoff).contains()
        finalized_df = (
            customer_days_df.filter(should_finalize)
            .groupBy(*BANK_DAY_KEY)
            .agg(
                *_build_agg_exprs("sum", *sum_columns),
                F.expr("count(*) AS unique_customers"),
            )
            .withColumn("total_volume", unrounded.total())
        )
        return [
            Append(FINALIZED_DAILY_AGGREGATES, finalized_df),
            Replace(OPEN_CUSTOMER_DAYS, customer_days_df.filter(~should_finalize)),
            Append(
                TOO_LATE_RECORDS,
                feed.restore_raw_values(dated_df.filter(~within_grace_period)),
            ),
            ProgressMarker("closed_through", str(new_cutoff)),
        ]

    return runner.start("closed_days", files, warehouse, build_changes, every)


def monitor_quality(
    files: ArrivingFiles, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the feed's hourly data quality scores and log a warning for low-scoring hours.

    Late records are always counted. The table is the stream's only state: two counters per hour.
    """

    def build_changes(batch: FileBatch) -> list[Change]:
        batch_counts_df = feed.count_records_by_hour(feed.parse_feed(batch.records))
        combined_df = union_all(
            [
                warehouse.read(HOURLY_QUALITY),
                batch_counts_df.withColumn("is_new", F.lit(True)),
            ]
        )
        hourly_counts_df = combined_df.groupBy("hour_start").agg(
            *_build_agg_exprs("sum", "rows_read", "rows_kept"),
            *_build_agg_exprs("max", "is_new"),
        )
        scores_df = materialize(feed.with_quality_score(hourly_counts_df))
        low_quality_df = scores_df.filter("is_low AND is_new")
        low_hour_count, min_score = low_quality_df.selectExpr(
            "count(*)", "min(quality_score)"
        ).first()
        if low_hour_count:
            logger.warning(
                "feed quality is low in %d hour(s), down to %s",
                low_hour_count,
                min_score,
            )
        return [Replace(HOURLY_QUALITY, scores_df)]

    return runner.start("quality_monitor", files, warehouse, build_changes, every)


def _build_agg_exprs(agg_func: str, *column_names: str) -> list[Column]:
    return [F.expr(f"{agg_func}({name}) AS {name}") for name in column_names]
