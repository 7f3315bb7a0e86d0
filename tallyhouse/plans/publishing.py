"""Publish analyst reports and dashboard datasets."""

import json
from collections.abc import Collection, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.calendar import as_utc
from tallyhouse.operators import dashboard, measures, reports
from tallyhouse.operators.panel import build_measures_panel
from tallyhouse.periods import Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.editions import new_edition
from tallyhouse.sources.scratch import write_table
from tallyhouse.sources.tables import DAILY_BANK_AGGREGATES, BANK_PROFILES
from tallyhouse.sources.warehouse import Warehouse

MANIFEST_FILE = "dataset_metadata.json"
ESTIMATED_BYTES_PER_CELL = 8


def publish_reports(
    bank_days: DataFrame, output_dir: str, today: date, month: Period
) -> DataFrame:
    """Publish each of the seven reports to its own folder, preserving sort order across files.

    A DataFrame's file list is fixed on creation, so all reports read the same warehouse snapshot.
    Returns the row count and bank count of each published report.
    """
    spark = bank_days.sparkSession
    builders = {
        "top_banks_7d": partial(reports.top_banks, today=today),
        "weekly_bank_ranking": partial(reports.weekly_ranking, today=today),
        "monthly_value_per_customer": partial(
            reports.monthly_value_per_customer, period=month
        ),
        "monthly_customer_segments": partial(
            reports.monthly_customer_segments, period=month
        ),
        "system_volume_bands": partial(reports.system_volume_bands, today=today),
        "bank_comparison": partial(reports.bank_comparison, today=today),
        "time_series_extract": partial(reports.time_series_extract, today=today),
    }
    with new_edition(spark, output_dir) as edition:

        def publish(name: str) -> DataFrame:
            df = write_table(builders[name](bank_days), edition / name)
            bank_count = (
                "count(DISTINCT bank_id)" if "bank_id" in df.columns else "bigint(NULL)"
            )
            return df.selectExpr(
                f"'{name}' AS report",
                "count(*) AS row_count",
                f"{bank_count} AS bank_count",
            )

        return union_all(
            run_concurrently(spark, [partial(publish, name) for name in builders])
        )


def get_live_measures(
    warehouse: Warehouse, period: Period, bank_ids: Collection[str] | None = None
) -> DataFrame:
    """Compute a period's dashboard measures at the latest commit, optionally filtered by bank."""
    warehouse.refresh()
    return build_measures_panel(
        warehouse.read(DAILY_BANK_AGGREGATES),
        warehouse.read(BANK_PROFILES),
        period,
        bank_ids,
    )


def build_dashboard_datasets(
    bank_days: DataFrame, profiles: DataFrame, transactions: DataFrame
) -> dict[str, DataFrame]:
    """Build the six dashboard datasets. Retention is computed from the cleaned ``transactions``."""
    return {
        "daily_transactions": dashboard.build_daily_transactions(bank_days, profiles),
        "anomaly_analysis": dashboard.build_anomaly_analysis(bank_days, profiles),
        "customer_analysis": dashboard.build_customer_analysis(
            bank_days, profiles, transactions
        ),
        "bank_summary": dashboard.build_bank_summary(bank_days, profiles),
        "monthly_trends": dashboard.build_monthly_trends(bank_days, profiles),
        "weekly_patterns": dashboard.build_weekly_patterns(bank_days, profiles),
    }


def export_datasets(
    datasets: Mapping[str, DataFrame], output_dir: str, now: datetime
) -> dict[str, Any]:
    """Publish datasets as ``<name>.csv`` together with a manifest, and return the manifest."""
    spark = next(iter(datasets.values())).sparkSession
    with new_edition(spark, output_dir) as edition:
        export_tasks = [
            partial(_export_dataset, df, edition / f"{name}.csv")
            for name, df in datasets.items()
        ]
        entries = run_concurrently(spark, export_tasks)
        manifest = {
            "generated_at": as_utc(now).isoformat(),
            "total_records": sum(entry["records"] for entry in entries),
            "datasets": dict(zip(datasets, entries)),
            "notes": {
                "refresh": "daily",
                "measures": measures.CORE_MEASURES,
                "dimensions": measures.DIMENSIONS,
            },
        }
        edition.write_text(MANIFEST_FILE, json.dumps(manifest, indent=2, default=float))
    return manifest


def _export_dataset(rows: DataFrame, path: str) -> dict[str, Any]:
    """Write one dataset, counting rows during the write, and return its manifest entry."""
    observation = Observation()
    write_csv(rows.observe(observation, F.expr("count(*) AS records")), path)
    row_count = observation.get["records"]
    size_mb = Decimal(row_count * len(rows.columns) * ESTIMATED_BYTES_PER_CELL) / 2**20
    return {
        "records": row_count,
        "columns": rows.columns,
        "file_size_mb": round(size_mb, 2),
    }
