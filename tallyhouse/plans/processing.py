"""Batch processing pipeline: validate, clean, deduplicate, remove outliers, score and aggregate."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import as_utc, timestamp_literal
from tallyhouse.operators import cleaning, quality, rollups, uploads
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULT_SETTINGS, ProcessingSettings
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.editions import new_edition
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_scope, write_table

BANK_DAYS_FILE = "daily_bank_aggregates.csv"
REPORT_FILE = "data_quality_report.json"
COUNTS_FILE = "cleaning_counts.json"
OUTLIERS_FILE = "detected_anomalies.csv"

logger = logging.getLogger(__name__)


class InvalidBatchError(ValueError):
    """The batch is empty or lacks a required column."""


@dataclass(frozen=True)
class ProcessedBatch:
    """A batch's published bank-days (read back from storage), quality report and output folder."""

    bank_days: DataFrame
    report: dict[str, Any]
    folder: str


def process_batch(
    raw: DataFrame,
    output_dir: str,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> ProcessedBatch:
    """Process one batch and publish its bank-days, quality report, rule counts and any outliers."""
    spark = raw.sparkSession
    if schema_errors := cleaning.get_schema_errors(raw, settings):
        raise InvalidBatchError("; ".join(schema_errors))
    with scratch_scope(spark), new_edition(spark, output_dir) as edition:
        raw = cleaning.ensure_ingest_seq(raw)
        assessed, quality_report = _assess_quality(raw, now, settings)
        report, daily_stats, _ = run_concurrently(
            spark,
            [
                partial(_write_report, quality_report, edition, now),
                partial(_roll_up, assessed),
                partial(_write_counts, assessed, edition),
            ],
        )
        score = F.lit(report["quality_score"]).cast("decimal(5,2)")
        audit_cols = {
            "processed_at": timestamp_literal(now),
            "data_quality_score": score,
        }
        bank_days = daily_stats.withColumns(audit_cols)

        def write_outliers() -> None:
            if report["anomaly_count"]:
                outliers = quality.get_full_outlier_records(
                    raw, assessed, now, settings
                )
                write_csv(outliers, edition / OUTLIERS_FILE)

        write_bank_days = partial(write_csv, bank_days, edition / BANK_DAYS_FILE)
        run_concurrently(spark, [write_bank_days, write_outliers])
    # Each part file is already sized for one task, so a splittable read would gain nothing.
    published = read_csv(
        spark, edition / BANK_DAYS_FILE, bank_days.schema.toDDL(), multiline=True
    )
    return ProcessedBatch(published, report, edition.path)


def report_quality(
    raw: DataFrame,
    output_dir: str,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> dict[str, Any]:
    """Score a batch without computing daily aggregates, and publish only the quality report."""
    _, report = _assess_quality(raw, now, settings, details=())
    with new_edition(raw.sparkSession, output_dir) as edition:
        return _write_report(report, edition, now)


def quarantine_rejected(
    raw: DataFrame,
    output_dir: str,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish rejected rows with their original values and rejection reasons."""
    with new_edition(raw.sparkSession, output_dir) as edition:
        rejected = quality.find_rejected_rows(raw, now, settings)
        return write_table(rejected, edition / "rejected_transactions")


def combine_uploads(
    upload_files: DataFrame,
    output_dir: str,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the records of all valid uploads as one raw table, and quarantine the rest."""
    with new_edition(upload_files.sparkSession, output_dir) as edition:
        return _unpack_uploads(upload_files, edition, settings)


def process_uploads(
    upload_files: DataFrame,
    output_dir: str,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process each valid upload as a separate batch, all within the same Spark jobs.

    Publishes bank-days, outliers and quality reports, each with its ``upload_id``. Returns the
    reports with the number of bank-days and the valid volume of each upload.
    """
    spark = upload_files.sparkSession
    batch_keys = ["upload_id"]
    with new_edition(spark, output_dir) as edition:
        records = _unpack_uploads(upload_files, edition, settings)
        raw = records.withColumnRenamed("record_no", "ingest_seq")
        assessed, reports = _assess_quality(raw, now, settings, batch_keys)
        reports, daily_stats = run_concurrently(
            spark,
            [
                partial(write_table, reports, edition / "quality_reports"),
                partial(_roll_up, assessed, batch_keys),
            ],
        )
        scores = reports.selectExpr(
            *batch_keys,
            "processing_timestamp AS processed_at",
            "quality_score AS data_quality_score",
        )
        outliers = quality.get_full_outlier_records(raw, assessed, now, settings)
        bank_days, _ = run_concurrently(
            spark,
            [
                partial(
                    write_table,
                    daily_stats.join(scores, batch_keys),
                    edition / "bank_days",
                ),
                partial(write_table, outliers, edition / "outliers"),
            ],
        )
    totals = bank_days.groupBy(*batch_keys).agg(
        F.expr("count(*) AS days"), F.expr("sum(total_volume) AS volume")
    )
    return reports.join(totals, batch_keys, "left").selectExpr(
        "* EXCEPT (days, volume)",
        "coalesce(days, 0) AS bank_days",
        "CAST(coalesce(volume, 0) AS decimal(25,2)) AS valid_volume",
    )


def _assess_quality(
    raw: DataFrame,
    now: datetime,
    settings: ProcessingSettings,
    batch: Sequence[str] = (),
    details: Sequence[str] = ("transaction_id", "transaction_type"),
) -> tuple[quality.QualityAssessment, DataFrame]:
    """Return the quality assessment (without descriptions or other wide columns) and its report."""
    assessed, defect_counts = run_concurrently(
        raw.sparkSession,
        [
            partial(quality.assess, raw, now, settings, batch, details),
            partial(materialize, quality.count_defects(raw, settings, batch)),
        ],
    )
    return assessed, quality.build_quality_report(defect_counts, assessed, now, batch)


def _roll_up(
    assessed: quality.QualityAssessment, batch: Sequence[str] = ()
) -> DataFrame:
    sizes = assessed.counts.selectExpr(
        *batch, "day AS transaction_date", "bank_id", "n AS crowd"
    )
    return rollups.compute_daily_statistics(assessed.valid, batch, sizes=sizes)


def _unpack_uploads(
    upload_files: DataFrame, edition: Folder, settings: ProcessingSettings
) -> DataFrame:
    """Write ``records/part=transactions`` and ``records/part=quarantine`` in one pass."""
    records = uploads.parse_file_records(
        uploads.split_files(upload_files, settings.required_columns)
    )
    tagged = records.selectExpr(
        "*", "IF(problem IS NULL, 'transactions', 'quarantine') AS part"
    )
    published = write_table(tagged, edition / "records", partition_by=["part"])
    return published.filter("part = 'transactions'").drop("part", "problem", "text")


def _write_report(report: DataFrame, edition: Folder, now: datetime) -> dict[str, Any]:
    (row,) = report.collect()
    fields = row.asDict() | {"processing_timestamp": as_utc(now)}
    json_fields = fields | {
        "quality_score": float(row.quality_score),
        "processing_timestamp": as_utc(now).isoformat(),
    }
    edition.write_text(REPORT_FILE, json.dumps(json_fields, indent=2))
    logger.info("%d of %d rows are valid", row.valid_records, row.total_records)
    return fields


def _write_counts(assessed: quality.QualityAssessment, edition: Folder) -> None:
    step_counts = [
        row.asDict() for row in quality.count_rows_by_step(assessed).collect()
    ]
    edition.write_text(COUNTS_FILE, json.dumps(step_counts, indent=2))
    for step in step_counts:
        logger.info("%(rule)s: %(rows_hit)d of %(rows_in)d rows", step)
