"""Build a warehouse that is ready for reporting from a batch of raw transactions."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.periods import collect_distinct_dates
from tallyhouse.plans import closing, daily_load, maintenance, processing
from tallyhouse.settings import DEFAULT_SETTINGS, ProcessingSettings
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse


def build_warehouse(
    raw: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> processing.ProcessedBatch:
    """Process a batch, load and log its bank-days, raise alerts and refresh the monthly summary.

    The batch's output files are published to ``output_dir``. Every step is idempotent, so an
    interrupted build can be completed by rerunning it.
    """
    processed = processing.process_batch(raw, output_dir, now, settings)
    with scratch_scope(warehouse.spark):
        daily_load.insert_bank_days(warehouse, processed.bank_days, now)
        closing.close_days(warehouse, collect_distinct_dates(processed.bank_days), now)
    maintenance.bootstrap(warehouse, now)
    return processed
