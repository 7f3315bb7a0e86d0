"""Tests for the reporting, quarantine and publishing behavior of jobs."""

import json
from datetime import date, timedelta

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallyhouse.operators import dashboard
from tallyhouse.periods import Period
from tallyhouse.plans import closing, maintenance
from tallyhouse.queries import anomalies_sql, dashboard_sql, reports_sql
from tallyhouse.queries.snapshot import THIS_MONTH, Snapshot
from tallyhouse.sources.csv_files import get_export_folder, get_landing_folder
from tallyhouse.sources.tables import (
    DAILY_BANK_AGGREGATES,
    CORE_TABLES,
    MONTHLY_SUMMARY,
    BANK_PROFILES,
    QUARANTINE,
)
from tallyhouse.sources.warehouse import Append, Warehouse
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_same_rows,
    write_landing_file,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
    make_daily_volumes,
)

DAY = date(2025, 10, 1)


@pytest.fixture
def landing(spark, tmp_path):
    return get_landing_folder(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def handover(spark, tmp_path):
    return get_export_folder(spark, str(tmp_path / "handover"))


def test_large_csv_is_split_into_partitions_unless_multiline(landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    next_day = DAY + timedelta(1)
    write_landing_file(
        landing, DAY, *(f'T{n},"B,""1""",C,,5,{DAY},' for n in range(900))
    )
    write_landing_file(
        landing, next_day, *(f'T{n},"B\n1",C,,5,{next_day},' for n in range(900))
    )
    assert (
        len(set(collect_sorted_values(landing.read([DAY]), F.spark_partition_id()))) > 4
    )
    bank_counts_df = landing.read().groupBy("file_date", "bank_id").count()
    assert collect_sorted_rows(bank_counts_df) == [
        (DAY, 'B,"1"', 900),
        (next_day, "B\n1", 900),
    ]


def test_views_reflect_subsequent_commits(spark, warehouse):
    maintenance.bootstrap(warehouse, NOW)
    daily_df = make_daily_volumes(spark, B1=[10, 11] * 5 + [99])
    warehouse.commit(
        Append(DAILY_BANK_AGGREGATES, daily_df),
        Append(BANK_PROFILES, daily_df.limit(1)),
    )
    assert spark.table("vw_daily_volume_summary").count() == 11
    assert collect_sorted_values(
        spark.table("vw_bank_performance_ranking"), "total_active_days"
    ) == [11]
    closing.detect_anomalies(Warehouse(spark, warehouse.root.path), THIS_MONTH, NOW)
    warehouse.refresh()
    assert collect_sorted_values(
        spark.table("vw_recent_anomalies"), "actual_value"
    ) == [99]


def test_bootstrap_creates_empty_tables(spark, warehouse):
    maintenance.bootstrap(warehouse, NOW)
    assert warehouse.table_names() == sorted(table.name for table in CORE_TABLES)
    assert spark.table("vw_bank_performance_ranking").isEmpty()


def test_bootstrap_creates_views(spark, awkward):
    maintenance.bootstrap(Snapshot(spark, awkward).warehouse(), NOW)
    views = {
        "vw_daily_volume_summary": reports_sql.DAILY_VOLUME_SUMMARY,
        "vw_bank_performance_ranking": reports_sql.BANK_PERFORMANCE_RANKING,
        "vw_recent_anomalies": reports_sql.RECENT_ANOMALIES,
    }
    for name, sql in views.items():
        expected = [tuple(row.values()) for row in run_sql(sql, awkward).to_pylist()]
        assert_same_rows(collect_sorted_rows(spark.table(name)), expected)


def test_bootstrap_quarantines_invalid_submissions(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    warehouse = snapshot.warehouse()
    maintenance.bootstrap(warehouse, NOW, snapshot.table("profile_submissions"))
    missing_name_df = warehouse.read(QUARANTINE).filter(
        "contains(reason, 'bank_name: not_null')"
    )
    quarantined_ids = sorted(
        json.loads(text)["submission_id"]
        for text in collect_sorted_values(missing_name_df, "record")
    )
    submissions_df = snapshot.table("profile_submissions").filter("bank_name IS NULL")
    assert (
        quarantined_ids == collect_sorted_values(submissions_df, "submission_id") != []
    )


def test_rows_without_bank_profile_are_quarantined(spark, warehouse):
    warehouse.commit(
        Append(DAILY_BANK_AGGREGATES, make_daily_volumes(spark, B1=[10, 11] * 5 + [99]))
    )
    closing.close_months(warehouse, THIS_MONTH, NOW)
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE), "target_table", "bank_id"
    ) == [
        ("monthly_bank_summary", "B1"),
        ("transaction_anomalies", "B1"),
    ]
    assert warehouse.read(MONTHLY_SUMMARY).isEmpty()


def test_refresh_summary_clears_month_without_daily_aggregates(spark, awkward):
    warehouse = Snapshot(spark, awkward).warehouse()
    unaffected_rows = collect_sorted_rows(
        warehouse.read(MONTHLY_SUMMARY).filter("summary_year != 2024")
    )
    assert len(unaffected_rows) < warehouse.read(MONTHLY_SUMMARY).count()
    closing.refresh_summary(warehouse, Period.month(2024, 8), NOW)
    assert collect_sorted_rows(warehouse.read(MONTHLY_SUMMARY)) == unaffected_rows


def test_anomaly_analysis_extends_daily_transactions_dataset(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    sql = f"""SELECT * FROM ({dashboard_sql.DAILY_TRANSACTIONS})
        JOIN ({anomalies_sql.ROLLING_STATUS}) USING (transaction_date, bank_id, total_volume)"""
    analysis_df = dashboard.build_anomaly_analysis(
        snapshot.bank_days(), snapshot.profiles()
    )
    assert_matches_sql(analysis_df.toArrow(), sql, awkward)
