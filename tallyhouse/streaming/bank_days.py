"""Streaming jobs over newly loaded daily bank aggregates, which may arrive out of order.

Late-arriving data changes results that are already stored. Each job persists the aggregates it has
processed and recomputes only the dates that a micro-batch can affect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import union_all
from tallyhouse.functions.calendar import is_in_dates
from tallyhouse.operators import reports
from tallyhouse.operators.anomalies import BASELINE_DAYS, detect_volume_anomalies
from tallyhouse.periods import Period, collect_distinct_dates, month_key
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Append, Change, Replace, Warehouse
from tallyhouse.streaming import runner

VOLUME_SCHEMA = "bank_id string, transaction_date date, total_volume decimal(25,2), transaction_count bigint"

_BANK_DAY_TABLE_OPTIONS = {
    "key": ("transaction_date", "bank_id"),
    "dated_by": "transaction_date",
}
TESTED_VOLUMES = Table("tested_volumes", VOLUME_SCHEMA, **_BANK_DAY_TABLE_OPTIONS)
RANKED_VOLUMES = Table("ranked_volumes", VOLUME_SCHEMA, **_BANK_DAY_TABLE_OPTIONS)
VOLUME_ALERTS = Table(
    name="volume_alerts",
    columns="""
        transaction_date date, bank_id string, anomaly_severity string, actual_value decimal(25,2),
        expected_range_min decimal(25,2), expected_range_max decimal(25,2),
        z_score decimal(20,4)""",
    **_BANK_DAY_TABLE_OPTIONS,
)
LEADERBOARD = Table(
    name="leaderboard",
    columns="""
        as_of_date date, place int, bank_id string, total_transaction_volume decimal(25,2),
        total_transactions bigint, active_days bigint""",
    key=("as_of_date", "place"),
    dated_by="as_of_date",
)

TABLES = (TESTED_VOLUMES, VOLUME_ALERTS, RANKED_VOLUMES, LEADERBOARD)


def keep_volume_alerts(
    bank_days: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the alerts table in sync with the anomalies in all daily aggregates received so far.

    An aggregate can insert, update or delete its bank's alerts for that date and the next 30 days.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        batch_dates = collect_distinct_dates(batch_df)
        date_ranges_df = batch_df.groupBy(F.expr("bank_id AS bank")).agg(
            F.expr("min(transaction_date) AS first_day"),
            F.expr(f"date_add(max(transaction_date), {BASELINE_DAYS}) AS last_day"),
        )
        affected_dates = _expand_dates(batch_dates, 0, BASELINE_DAYS)
        in_date_range = F.expr(
            "bank_id = bank AND transaction_date BETWEEN first_day AND last_day"
        )
        # History is read only around the batch's dates, so dates in a gap must not be recomputed.
        is_affected = in_date_range & is_in_dates("transaction_date", affected_dates)
        in_history_range = F.expr(
            f"bank_id = bank AND transaction_date BETWEEN first_day - {BASELINE_DAYS} AND last_day"
        )
        existing_df = warehouse.read_days(
            TESTED_VOLUMES, _expand_dates(batch_dates, BASELINE_DAYS, BASELINE_DAYS)
        )
        history_df = union_all([existing_df, batch_df]).join(
            date_ranges_df, in_history_range, "left_semi"
        )
        recomputed_df = detect_volume_anomalies(history_df).join(
            date_ranges_df, is_affected, "left_semi"
        )
        months = set(map(month_key, affected_dates))
        unaffected_df = warehouse.read_months(VOLUME_ALERTS, months).join(
            date_ranges_df, is_affected, "left_anti"
        )
        alerts_change = Replace(
            VOLUME_ALERTS, union_all([unaffected_df, recomputed_df]), months
        )
        return [Append(TESTED_VOLUMES, batch_df), alerts_change]

    return runner.start("volume_alerts", bank_days, warehouse, build_changes, every)


def keep_leaderboard(
    bank_days: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    days: int = 7,
    places: int = 5,
) -> StreamingQuery:
    """Maintain the top banks for each date seen, over that date and the preceding ``days`` days."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        batch_dates = collect_distinct_dates(batch_df)
        affected_dates = _expand_dates(batch_dates, 0, days)
        volumes_df = union_all(
            [
                warehouse.read_days(
                    RANKED_VOLUMES, _expand_dates(batch_dates, days, days)
                ),
                batch_df,
            ]
        )
        is_affected = is_in_dates("as_of_date", affected_dates)
        as_of_dates_df = (
            volumes_df.selectExpr("transaction_date AS as_of_date")
            .filter(is_affected)
            .distinct()
        )
        recomputed_df = reports.build_daily_leaderboards(
            volumes_df, as_of_dates_df, days, places
        )
        months = set(map(month_key, affected_dates))
        unaffected_df = warehouse.read_months(LEADERBOARD, months).filter(~is_affected)
        leaderboard_change = Replace(
            LEADERBOARD, union_all([unaffected_df, recomputed_df]), months
        )
        return [Append(RANKED_VOLUMES, batch_df), leaderboard_change]

    return runner.start("leaderboard", bank_days, warehouse, build_changes, every)


def _expand_dates(dates: set[date], days_before: int, days_after: int) -> set[date]:
    return {
        window_day
        for day in dates
        for window_day in Period.day(day).widened(days_before, days_after).days()
    }
