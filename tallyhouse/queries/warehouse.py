"""Queries for warehouse maintenance and integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.operators import constraints, reports, rollups
from tallyhouse.periods import Period
from tallyhouse.plans import building, closing, maintenance
from tallyhouse.queries.snapshot import (
    DETECTION_TIME,
    LOAD_TIME,
    NOW,
    STORED_DAYS,
    THIS_MONTH,
    TODAY,
    Snapshot,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import (
    ANOMALIES,
    CORE_TABLES,
    MONTHLY_SUMMARY,
    BANK_PROFILES,
    QUALITY_LOG,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

_BANK_TABLES = [table for table in CORE_TABLES if table is not BANK_PROFILES]
_PLANNING_COLUMNS = ("size_multiplier", "volatility")
_SUMMARY_SCHEMA = """
    bank_id string, summary_year int, summary_month int, month_name string,
    total_monthly_volume decimal(25,2), total_monthly_transactions bigint,
    avg_daily_volume decimal(15,2), avg_daily_transactions decimal(15,2),
    unique_monthly_customers bigint, avg_transaction_value decimal(15,2),
    max_daily_volume decimal(15,2), min_daily_volume decimal(15,2),
    volume_volatility decimal(20,4), active_days_in_month bigint,
    avg_data_quality_score decimal(5,2), anomaly_count bigint"""


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the warehouse with each new bank's first valid submission and return all profiles."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    maintenance.bootstrap(warehouse, NOW, snapshot.table("profile_submissions"))
    return warehouse.read(BANK_PROFILES).drop(*_PLANNING_COLUMNS)


def upsert_bank_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each bank's latest valid submission and return all profiles."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    merged = maintenance.update_profiles(
        warehouse, snapshot.table("profile_submissions")
    )
    profiles = _read_with_actions(snapshot, warehouse, BANK_PROFILES, merged)
    return profiles.drop("stored_id", *_PLANNING_COLUMNS)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all column and key constraint violations in the profile submissions."""
    snapshot = Snapshot(spark, folder)
    submissions = snapshot.table("profile_submissions")
    return constraints.list_violations(
        submissions, snapshot.profiles(), BANK_PROFILES, "submission_id"
    )


def stored_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all column and key constraint violations in existing warehouse rows."""
    snapshot = Snapshot(spark, folder)
    return constraints.audit_tables(
        {table: snapshot.table(table.name) for table in _BANK_TABLES}
    )


def stale_monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Find monthly bank summaries that are missing, obsolete or stale."""
    snapshot = Snapshot(spark, folder)
    summary = snapshot.table(MONTHLY_SUMMARY.name)
    return reports.find_stale_summaries(
        summary, snapshot.registered_bank_days(), STORED_DAYS
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in any warehouse table whose ``bank_id`` has no matching profile."""
    snapshot = Snapshot(spark, folder)
    tables = {table.name: snapshot.table(table.name) for table in _BANK_TABLES}
    rows = constraints.union_tables(tables, "id", "bank_id")
    return constraints.find_orphan_rows(rows, snapshot.profiles()).select(*rows.columns)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete closed banks and return the remaining row counts per table and bank."""
    warehouse = Snapshot(spark, folder).warehouse()
    maintenance.remove_closed_banks(warehouse)
    rows = constraints.union_tables(
        {t.name: warehouse.read(t) for t in CORE_TABLES}, "bank_id"
    )
    return rows.groupBy("table_name", "bank_id").agg(F.expr("count(*) AS row_count"))


def quality_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Log all stored daily bank aggregates as a single load and return the updated quality log."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    merged = maintenance.log_load(
        warehouse, snapshot.bank_days(), "snapshot", LOAD_TIME
    )
    return conform_to_schema(
        _read_with_actions(snapshot, warehouse, QUALITY_LOG, merged),
        """stored_id bigint, processing_date date, bank_id string, total_records_processed bigint,
        valid_records bigint, quality_score decimal(5,2), quality_level string, run_status string,
        processed_at timestamp, action string""",
    )


def detect_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run anomaly detection on today's bank aggregates and return the updated anomaly table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    merged = closing.detect_anomalies(warehouse, Period.day(TODAY), DETECTION_TIME)
    return conform_to_schema(
        _read_with_actions(snapshot, warehouse, ANOMALIES, merged),
        """stored_id bigint, transaction_date date, bank_id string, anomaly_type string,
        anomaly_severity string, actual_value decimal(15,2), expected_range_min decimal(25,2),
        expected_range_max decimal(25,2), z_score decimal(20,4), anomaly_description string,
        is_investigated boolean, investigation_notes string, resolved_at timestamp,
        detected_at timestamp, action string""",
    )


def compact_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated detections and return the compacted anomaly table."""
    return conform_to_schema(
        maintenance.compact_anomalies(Snapshot(spark, folder).warehouse()),
        """transaction_date date, bank_id string, anomaly_type string, id bigint,
        anomaly_severity string, actual_value decimal(15,2), z_score decimal(8,4),
        anomaly_description string, detected_at timestamp, is_investigated boolean,
        resolved_at timestamp, detections bigint""",
    )


def refresh_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the current month and return the monthly summary table."""
    warehouse = Snapshot(spark, folder).warehouse()
    closing.refresh_summary(warehouse, THIS_MONTH, NOW)
    return conform_to_schema(warehouse.read(MONTHLY_SUMMARY), _SUMMARY_SCHEMA)


def raw_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from only raw transactions and profiles, and return its monthly summary."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse([BANK_PROFILES])
    building.build_warehouse(
        snapshot.raw(), warehouse, new_scratch_path(spark, "processed"), NOW
    )
    return conform_to_schema(
        warehouse.read(MONTHLY_SUMMARY), f"{_SUMMARY_SCHEMA}, created_at timestamp"
    )


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close all completed months and return their summaries with counts of new anomalies."""
    warehouse = Snapshot(spark, folder).warehouse()
    anomalies = closing.close_months(warehouse, STORED_DAYS, DETECTION_TIME)
    new_anomaly_counts = (
        anomalies.filter("action = 'inserted'")
        .groupBy(
            "bank_id",
            F.expr("year(transaction_date) AS summary_year"),
            F.expr("month(transaction_date) AS summary_month"),
        )
        .agg(F.expr("count(*) AS new_anomalies"))
    )
    summary = warehouse.read(MONTHLY_SUMMARY, STORED_DAYS)
    return conform_to_schema(
        summary.join(new_anomaly_counts, list(MONTHLY_SUMMARY.key), "left").fillna(
            {"new_anomalies": 0}
        ),
        """bank_id string, summary_year int, summary_month int, total_monthly_volume decimal(25,2),
        total_monthly_transactions bigint, active_days_in_month bigint, anomaly_count bigint,
        new_anomalies bigint""",
    )


def per_customer_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Add per-customer ratios to the stored daily aggregates, filling undefined values with zero."""
    daily_aggregates = rollups.with_customer_ratios(Snapshot(spark, folder).bank_days())
    return conform_to_schema(
        rollups.fill_undefined_and_round(daily_aggregates),
        """bank_id string, transaction_date date, total_volume decimal(15,2),
        transaction_count bigint, avg_transaction_value decimal(15,2),
        std_transaction_value decimal(15,2), unique_customers bigint,
        data_quality_score decimal(5,2), avg_transactions_per_customer decimal(15,2),
        avg_value_per_customer decimal(15,2)""",
    )


def _read_with_actions(
    snapshot: Snapshot, warehouse: Warehouse, table: Table, merged: DataFrame
) -> DataFrame:
    """Read a table after an upsert, adding each row's ``action`` and pre-upsert ``stored_id``."""
    id_column = table.schema.names[0]
    existing_ids = snapshot.table(table.name).selectExpr(
        id_column, f"{id_column} AS stored_id"
    )
    updated = merged.filter("action = 'updated'").select(id_column, "action")
    action = F.expr("coalesce(action, IF(stored_id IS NULL, 'inserted', 'kept'))")
    rows = (
        warehouse.read(table)
        .join(existing_ids, id_column, "left")
        .join(updated, id_column, "left")
    )
    return rows.withColumn("action", action)
