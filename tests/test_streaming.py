"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

import shutil
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.queries import snapshot as snapshots
from tallyhouse.queries import streams
from tallyhouse.sources.csv_files import get_landing_folder
from tallyhouse.sources.tables import DAILY_BANK_AGGREGATES, LOAD_HISTORY
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import bank_days, feed, runner, transactions
from tests.support import (
    NOW,
    write_landing_file,
    write_landing_files_with_one_bad_header,
    make_raw_transactions,
    collect_sorted_rows,
    run_cases_concurrently,
    run_with_commit_failures,
    collect_sorted_values,
    make_daily_volumes,
)

DAY = date(2025, 10, 1)


@pytest.fixture(scope="module")
def disturbed_results(request, spark, awkward):
    original_start = runner.start

    def start_with_failures(name, stream, warehouse, *args):
        def run():
            original_start(name, stream, warehouse, *args).awaitTermination()

        assert run_with_commit_failures(warehouse, run) >= 2
        return original_start(name, stream, warehouse, *args)

    with patch.object(runner, "start", start_with_failures), patch.object(
        snapshots, "WAVES", 3
    ):
        return run_cases_concurrently(
            request, "query", lambda query: query(spark, awkward).toArrow()
        )


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows as Parquet and runs a job on all available input."""

    def run(job, df, **options):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = runner.read_parquet_stream(
            spark, str(tmp_path / "inbox"), df.schema.toDDL()
        )
        job(stream, warehouse, **options).awaitTermination()

    return run


def test_late_daily_aggregate_retracts_alert(spark, warehouse, deliver):
    deliver(
        bank_days.keep_volume_alerts,
        make_daily_volumes(spark, B1=[None, *[10, 11] * 5, 20]),
    )
    assert collect_sorted_values(
        warehouse.read(bank_days.VOLUME_ALERTS), "actual_value"
    ) == [20]
    deliver(bank_days.keep_volume_alerts, make_daily_volumes(spark, B1=[500]))
    assert warehouse.read(bank_days.VOLUME_ALERTS).isEmpty()


def test_alerts_between_widely_spaced_updates_are_preserved(spark, warehouse, deliver):
    gap = [None] * 90
    deliver(
        bank_days.keep_volume_alerts,
        make_daily_volumes(spark, B1=[*gap[:35], *[10, 11] * 5, 20]),
    )
    deliver(
        bank_days.keep_volume_alerts, make_daily_volumes(spark, B1=[500, *gap, 500])
    )
    assert collect_sorted_values(
        warehouse.read(bank_days.VOLUME_ALERTS), "actual_value"
    ) == [20]


def test_invalid_transactions_are_quarantined_and_duplicates_dropped(
    spark, warehouse, deliver
):
    first_batch = make_raw_transactions(spark, {}, {"amount": "12d"})
    duplicate_batch = make_raw_transactions(spark, {"amount": "1e1", "ingest_seq": 9})
    for batch in (first_batch, duplicate_batch):
        deliver(transactions.keep_clean_table, batch, clock=lambda: NOW)
    assert collect_sorted_values(
        warehouse.read(transactions.CLEAN_TRANSACTIONS), "ingest_seq"
    ) == [0]
    rejected = warehouse.read(transactions.REJECTED_TRANSACTIONS)
    assert collect_sorted_rows(rejected, "amount", "reason") == [("12d", "bad_amount")]


def test_late_data_does_not_change_finalized_day(spark, warehouse, tmp_path):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    published = []
    for delay, amount in [(0, 1), (2, 2), (1, 4), (3, 8)]:
        write_landing_file(landing, DAY + timedelta(delay), f"T,B1,C1,,{amount},{DAY},")
        feed.publish_closed_days(landing.watch(), warehouse).awaitTermination()
        finalized = warehouse.read(feed.FINALIZED_DAILY_AGGREGATES)
        published.append(
            collect_sorted_rows(
                finalized, "total_volume", "unique_customers", "late_count"
            )
        )
    assert published == [[], *[[(3, 1, 1)]] * 3]
    assert collect_sorted_values(warehouse.read(feed.TOO_LATE_RECORDS), "amount") == [
        "4",
        "8",
    ]


def test_concurrent_streams_share_warehouse_and_process_new_files(
    spark, warehouse, tmp_path, caplog
):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    jobs = (feed.keep_live_totals, feed.monitor_quality)
    active_queries = [job(landing.watch(), warehouse, every="1 second") for job in jobs]
    try:
        for delay in (0, 1):
            write_landing_file(
                landing,
                DAY + timedelta(delay),
                f"T,B1,C1,,5,{DAY},",
                "T,B1,C1,,5,soon,",
                ",,,,,,",
            )
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    live_totals = warehouse.read(feed.LIVE_DAILY_AGGREGATES)
    assert collect_sorted_rows(live_totals, "total_volume", "unique_customers") == [
        (10, 1)
    ]
    assert (
        collect_sorted_values(warehouse.read(feed.UNDATED_RECORDS), "transaction_date")
        == ["soon"] * 2
    )
    assert collect_sorted_rows(
        warehouse.read(feed.HOURLY_QUALITY), "rows_read", "rows_kept"
    ) == [(6, 4)]
    assert "feed quality is low" in caplog.text


def test_streams_skip_file_with_invalid_header(spark, warehouse, tmp_path):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    first_day, bad_header_day, last_day = write_landing_files_with_one_bad_header(
        landing, DAY
    )
    expected_by_job = {
        feed.load_arriving_files: (
            DAILY_BANK_AGGREGATES,
            "file_date",
            [first_day, last_day],
        ),
        feed.keep_live_totals: (
            feed.LIVE_DAILY_AGGREGATES,
            "transaction_date",
            [first_day, last_day],
        ),
        feed.publish_closed_days: (
            feed.FINALIZED_DAILY_AGGREGATES,
            "transaction_date",
            [first_day],
        ),
        feed.monitor_quality: (feed.HOURLY_QUALITY, "rows_read", [2]),
    }
    for job, (table, column, expected) in expected_by_job.items():
        job(landing.watch(), warehouse).awaitTermination()
        assert collect_sorted_values(warehouse.read(table), column) == expected
    failed_loads = warehouse.read(LOAD_HISTORY).filter(
        "status = 'FAILED' AND reason LIKE '%header%'"
    )
    assert collect_sorted_values(failed_loads, "file_date") == [bad_header_day]
    assert sum(key.startswith("refused/") for key in warehouse.marks) == len(
        expected_by_job
    )


def test_backlog_is_processed_one_full_day_per_batch_oldest_first(
    spark, warehouse, tmp_path
):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    for delay in (1, 0):
        write_landing_file(
            landing, DAY + timedelta(delay), *[f"T,B1,C1,,{delay + 1},{DAY},"] * 3
        )

    def process_backlog():
        feed.keep_live_totals(landing.watch(max_bytes=1), warehouse).awaitTermination()

    with patch.object(warehouse, "read_days", wraps=warehouse.read_days) as read_days:
        assert run_with_commit_failures(warehouse, process_backlog) == 4
    read_days.assert_called_with(feed.SEEN_CUSTOMERS, {DAY})
    assert collect_sorted_values(
        warehouse.read(feed.LIVE_DAILY_AGGREGATES), "total_volume"
    ) == [9]


def test_stream_fails_if_warehouse_is_restored_without_checkpoint(
    spark, warehouse, tmp_path
):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    write_landing_file(landing, DAY, f"T,B1,C1,,5,{DAY},")
    feed.monitor_quality(landing.watch(), warehouse).awaitTermination()
    restored_path = tmp_path / "restored"
    shutil.copytree(
        warehouse.root.path, restored_path, ignore=shutil.ignore_patterns("streams")
    )
    write_landing_file(landing, DAY + timedelta(1), f"T,B1,C1,,5,{DAY},")
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="would be lost or counted twice"
        ):
            feed.monitor_quality(
                landing.watch(), Warehouse(spark, str(restored_path))
            ).awaitTermination()


def test_stream_continues_after_batch_with_only_an_empty_file(
    spark, warehouse, tmp_path
):
    landing = get_landing_folder(spark, str(tmp_path / "landing"))
    landing.folder.write_text(landing.name(DAY), "")
    feed.monitor_quality(landing.watch(), warehouse).awaitTermination()
    write_landing_file(landing, DAY + timedelta(1), f"T,B1,C1,,5,{DAY},")
    feed.monitor_quality(landing.watch(), warehouse).awaitTermination()
    assert collect_sorted_values(warehouse.read(feed.HOURLY_QUALITY), "rows_read") == [
        1
    ]
