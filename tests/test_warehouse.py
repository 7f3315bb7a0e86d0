"""Tests for atomic warehouse commits, versioning, and scratch storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.periods import Period
from tallyhouse.plans import maintenance
from tallyhouse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.sources.tables import DAILY_BANK_AGGREGATES, LATE_ROLLUPS
from tallyhouse.sources.warehouse import (
    Append,
    ConcurrentModificationError,
    ProgressMarker,
    Replace,
)
from tests.support import collect_sorted_rows, collect_sorted_values, make_daily_volumes

LAST_OF_AUGUST = date(2025, 8, 31)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root.path)


def read_volumes(warehouse, period=None):
    return collect_sorted_values(
        reopen_warehouse(warehouse).read(DAILY_BANK_AGGREGATES, period), "total_volume"
    )


@pytest.fixture(params=["written", "adopted"])
def stocked(request, spark, warehouse, tmp_path):
    """Return a warehouse seeded with daily volumes of 1 in August and 2 and 3 in September."""
    volumes_df = make_daily_volumes(spark, LAST_OF_AUGUST, B1=[1, 2, 3])
    if request.param == "written":
        warehouse.commit(Append(DAILY_BANK_AGGREGATES, volumes_df))
    else:
        volumes_df.withColumn("id", F.expr("bigint(total_volume)")).write.parquet(
            str(tmp_path / "old")
        )
        warehouse.adopt({DAILY_BANK_AGGREGATES: str(tmp_path / "old")})
    return warehouse


def test_replacing_month_preserves_other_partitions(spark, stocked):
    stocked.commit(
        Replace(DAILY_BANK_AGGREGATES, make_daily_volumes(spark, B2=[9]), {202509})
    )
    assert read_volumes(stocked) == [1, 9]
    assert read_volumes(stocked, Period.month(2025, 9)) == [9]
    stocked.commit(Replace(DAILY_BANK_AGGREGATES, make_daily_volumes(spark), {202508}))
    assert read_volumes(stocked) == [9]


def test_generated_ids_are_never_reused(spark, stocked):
    seen_ids = collect_sorted_values(stocked.read(DAILY_BANK_AGGREGATES), "id")
    for bank in ("B2", "B3"):
        stocked.commit(
            Replace(
                DAILY_BANK_AGGREGATES,
                make_daily_volumes(spark, **{bank: [5] * 40}).repartition(3),
            )
        )
        seen_ids += collect_sorted_values(stocked.read(DAILY_BANK_AGGREGATES), "id")
    assert len(set(seen_ids) - {None}) == 83


def test_failed_commit_leaves_warehouse_unchanged(spark, stocked):
    volumes_df = make_daily_volumes(spark, B2=[9])
    failing_df = materialize(volumes_df).withColumn(
        "late_count", F.raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        stocked.commit(
            Replace(DAILY_BANK_AGGREGATES, volumes_df),
            Append(LATE_ROLLUPS, failing_df),
            ProgressMarker("done", 1),
        )
    assert read_volumes(stocked) == [1, 2, 3]
    assert reopen_warehouse(stocked).marks == {}


def test_reads_have_snapshot_isolation(spark, stocked):
    snapshot_df = stocked.read(DAILY_BANK_AGGREGATES)
    stocked.commit(Replace(DAILY_BANK_AGGREGATES, make_daily_volumes(spark, B2=[9])))
    assert collect_sorted_values(snapshot_df, "total_volume") == [1, 2, 3]


def test_concurrent_commits_conflict_only_on_same_table(spark, stocked):
    same_table_writer = reopen_warehouse(stocked)
    other_table_writer = reopen_warehouse(stocked)
    volumes_df = make_daily_volumes(spark, B2=[9])
    stocked.commit(Append(DAILY_BANK_AGGREGATES, volumes_df))
    with pytest.raises(ConcurrentModificationError):
        same_table_writer.commit(Append(DAILY_BANK_AGGREGATES, volumes_df))
    other_table_writer.commit(Append(LATE_ROLLUPS, volumes_df))
    assert read_volumes(other_table_writer) == [1, 2, 3, 9]


def test_small_file_compaction_preserves_rows(spark, stocked):
    for bank in ("B2", "B3"):
        stocked.commit(
            Append(DAILY_BANK_AGGREGATES, make_daily_volumes(spark, **{bank: [5, 6]}))
        )
    rows_before = collect_sorted_rows(stocked.read(DAILY_BANK_AGGREGATES))
    maintenance.merge_small_files(stocked, DAILY_BANK_AGGREGATES)
    files = stocked.read(DAILY_BANK_AGGREGATES).inputFiles()
    assert (collect_sorted_rows(stocked.read(DAILY_BANK_AGGREGATES)), len(files)) == (
        rows_before,
        2,
    )
    unused_folders = stocked.unused_folders()
    assert len(unused_folders) >= 2 and not any(
        folder in file for folder in unused_folders for file in files
    )


def test_period_read_prunes_month_partitions(spark, warehouse):
    warehouse.commit(
        Append(
            DAILY_BANK_AGGREGATES, make_daily_volumes(spark, LAST_OF_AUGUST, B1=[1, 2])
        )
    )
    files = warehouse.read(
        DAILY_BANK_AGGREGATES, Period.day(LAST_OF_AUGUST)
    ).inputFiles()
    assert ["month_key=202508" in file for file in files] == [True]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    path = Path(urlparse(file_uri).path)
    assert (
        path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        and not path.exists()
    )
    assert outer_scope_df.count() == 3
