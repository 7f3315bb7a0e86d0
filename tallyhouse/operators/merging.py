"""Deduplication and upsert logic for merging new rows into tables. The jobs write the results."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import timestamp_literal
from tallyhouse.functions.grades import quality_level
from tallyhouse.functions.money import HALF_EVEN, divide_rounded
from tallyhouse.sources.tables import (
    ANOMALIES,
    DAILY_BANK_AGGREGATES,
    BANK_PROFILES,
    QUALITY_LOG,
    Table,
)


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` per key, using map-side partial aggregation."""
    return (
        df.groupBy(*key)
        .agg(F.expr(f"min_by(struct(*), {order}) AS row"))
        .select("row.*")
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` per key, using map-side partial aggregation."""
    return (
        df.groupBy(*key)
        .agg(F.expr(f"max_by(struct(*), {order}) AS row"))
        .select("row.*")
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows with new keys. Inserting only these makes a load idempotent."""
    return incoming.join(existing.select(*key), list(key), "left_anti")


def upsert(
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    updates: Mapping[str, str],
    only_if: str = "true",
) -> DataFrame:
    """Update existing rows that match an incoming key, and insert the unmatched incoming rows.

    Incoming keys must be unique; existing keys may have duplicates. ``updates`` and ``only_if`` are
    SQL expressions over the existing row's columns and ``new``, the incoming row. Nulls in inserted
    rows take the table's defaults. ``action`` marks each row as 'updated', 'inserted' or 'kept'.
    """
    key = list(table.key)
    should_update = f"new IS NOT NULL AND ({only_if})"
    update_exprs = {
        name: f"IF({should_update}, {value}, {name})" for name, value in updates.items()
    }
    update_exprs["action"] = f"IF({should_update}, 'updated', 'kept')"
    # Use a left join plus an anti join, because Spark cannot split a hot key in a full outer join.
    updated = (
        existing.join(incoming.selectExpr(*key, "struct(*) AS new"), key, "left")
        .withColumns({name: F.expr(value) for name, value in update_exprs.items()})
        .drop("new")
    )
    inserted = find_new_rows(incoming, existing.select(*key).distinct(), key)
    return updated.unionByName(
        with_defaults(table, inserted).withColumn("action", F.lit("inserted"))
    )


def with_defaults(table: Table, df: DataFrame) -> DataFrame:
    """Conform rows to the table's schema and fill nulls with its defaults, ready for insertion."""
    conformed = table.conform(df)
    return conformed.fillna(dict(table.defaults)) if table.defaults else conformed


def upsert_anomalies(
    existing: DataFrame, detections: DataFrame, now: datetime
) -> DataFrame:
    """Upsert detections. Existing anomalies get the new score but keep severity and review data."""
    update_cols = ("z_score", "anomaly_description", "detected_at")
    incoming = detections.withColumn("detected_at", timestamp_literal(now))
    return upsert(
        ANOMALIES, existing, incoming, {name: f"new.{name}" for name in update_cols}
    )


def log_insertions(
    quality_log: DataFrame, bank_days: DataFrame, now: datetime
) -> DataFrame:
    """Upsert a quality log entry per inserted bank-day, incrementing the counters if it exists."""
    entries = bank_days.select(
        F.expr("transaction_date AS processing_date"),
        "bank_id",
        F.expr("1L AS total_records_processed"),
        F.expr("1L AS valid_records"),
        F.expr("data_quality_score AS quality_score"),
        quality_level("data_quality_score").alias("quality_level"),
        timestamp_literal(now).alias("processed_at"),
    )
    updates = {
        "total_records_processed": "total_records_processed + 1",
        "valid_records": "valid_records + 1",
        "processed_at": "new.processed_at",
    }
    return upsert(QUALITY_LOG, quality_log, entries, updates)


def build_new_profiles(
    existing: DataFrame, submissions: DataFrame, now: datetime
) -> DataFrame:
    """Build a profile from the first submission of each bank that does not have one yet."""
    first_submissions = first_per_key(submissions, BANK_PROFILES.key, "submission_id")
    incoming = first_submissions.withColumns(
        {"created_at": timestamp_literal(now), "updated_at": timestamp_literal(now)}
    )
    return with_defaults(
        BANK_PROFILES, find_new_rows(incoming, existing, BANK_PROFILES.key)
    )


def upsert_profiles(existing: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert each bank's latest submission if newer than its profile. Nulls never overwrite."""
    latest = last_per_key(
        submissions, BANK_PROFILES.key, "struct(submitted_at, submission_id)"
    )
    submitted_at = F.col("submitted_at")
    incoming = latest.withColumns(
        {"created_at": submitted_at, "updated_at": submitted_at}
    )
    update_cols = set(submissions.columns) & set(existing.columns) - {
        *BANK_PROFILES.key,
        "created_at",
    }
    updates = {
        name: f"coalesce(new.{name}, {name})" for name in (*update_cols, "updated_at")
    }
    is_newer = "updated_at IS NULL OR new.updated_at > updated_at"
    return upsert(BANK_PROFILES, existing, incoming, updates, only_if=is_newer)


def compact_anomalies(anomalies: DataFrame) -> DataFrame:
    """Deduplicate anomalies to one row per date, bank and type.

    Each row combines the first detection's details, the latest score and the review data of all
    duplicates. The notes and false positive flag take their latest non-null values.
    ``detections`` counts the rows that were merged.
    """
    first_cols = (
        "id",
        "anomaly_severity",
        "actual_value",
        "expected_range_min",
        "expected_range_max",
    )
    latest_cols = ("z_score", "anomaly_description", "detected_at")
    review_order = "struct(resolved_at, id)"
    merged = anomalies.groupBy(*ANOMALIES.key).agg(
        F.expr(f"min_by(struct({', '.join(first_cols)}), id) AS first"),
        F.expr(
            f"max_by(struct({', '.join(latest_cols)}), struct(detected_at, id)) AS latest"
        ),
        F.expr("bool_or(is_investigated IS TRUE) AS is_investigated"),
        F.expr("max(resolved_at) AS resolved_at"),
        *(
            F.expr(
                f"max_by({name}, {review_order}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in ("investigation_notes", "is_false_positive")
        ),
        F.expr("count(*) AS detections"),
    )
    return merged.select("*", "first.*", "latest.*").drop("first", "latest")


def find_late_rollups(rollups: DataFrame, bank_days: DataFrame) -> DataFrame:
    """Find late-arriving rollups skipped because another source had already loaded the bank-day."""
    key = list(DAILY_BANK_AGGREGATES.key)
    sources = bank_days.selectExpr(*key, "file_date AS loaded_from")
    return (
        rollups.filter("transaction_date < file_date")
        .join(sources, key)
        .filter("file_date IS DISTINCT FROM loaded_from")
        .selectExpr(
            *key,
            "file_date",
            "total_volume AS late_volume",
            "transaction_count AS late_count",
        )
    )


def sum_late_rollups(late_rollups: DataFrame) -> DataFrame:
    """Sum late-arriving volume and count per bank-day, with the latest contributing file date."""
    return late_rollups.groupBy(*DAILY_BANK_AGGREGATES.key).agg(
        F.expr("sum(late_volume) AS late_volume"),
        F.expr("sum(late_count) AS late_count"),
        F.expr("max(file_date) AS last_file_date"),
    )


def add_late_rollups(
    bank_days: DataFrame, late_rollups: DataFrame, now: datetime
) -> DataFrame:
    """Merge late-arriving rollups into each bank-day's volume, count and mean.

    Standard deviation and distinct customer count are left unchanged because they cannot be
    recomputed from rollups.
    """
    volume = "total_volume + late_volume"
    count = "transaction_count + late_count"
    updates = {
        "total_volume": F.expr(volume),
        "transaction_count": F.expr(count),
        "avg_transaction_value": divide_rounded(volume, count, HALF_EVEN),
        "updated_at": timestamp_literal(now),
    }
    has_late_data = F.isnotnull("late_count")
    return (
        bank_days.join(
            sum_late_rollups(late_rollups), list(DAILY_BANK_AGGREGATES.key), "left"
        )
        .withColumns(
            {
                n: F.when(has_late_data, value).otherwise(F.col(n))
                for n, value in updates.items()
            }
        )
        .select(*bank_days.columns)
    )
