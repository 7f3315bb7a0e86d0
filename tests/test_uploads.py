"""Tests for CSV upload processing, using Python's csv module as the reference."""

import csv
import io
from decimal import Decimal

from tallyhouse.frames import create_literal_df
from tallyhouse.operators import uploads
from tallyhouse.plans.processing import combine_uploads, process_uploads
from tallyhouse.queries import processing, processing_sql
from tallyhouse.queries.snapshot import TABLE_SCHEMAS, Snapshot
from tallyhouse.settings import REQUIRED_COLUMNS
from tests.awkward import write_snapshot
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

HEADER = ",".join(REQUIRED_COLUMNS)


def parse_upload_files(spark, snapshot_dir):
    for upload_id, file_name, csv_text in (
        Snapshot(spark, snapshot_dir).table("upload_files").collect()
    ):
        header, *records = [
            r for r in csv.reader(io.StringIO(csv_text, newline="")) if r
        ] or [[]]
        yield upload_id, file_name, header, records


def build_expected_records(spark, snapshot_dir):
    for upload_id, _, header, records in parse_upload_files(spark, snapshot_dir):
        for row_number, record in enumerate(records, start=1):
            if set(REQUIRED_COLUMNS) <= set(header) and len(record) <= len(header):
                fields = dict(reversed(list(zip(header, record))))
                yield upload_id, row_number, *(
                    fields.get(c) or None for c in uploads.UPLOAD_COLUMNS
                )


def make_upload_files_df(spark, *csv_texts):
    rows = (
        {"upload_id": i, "file_name": "f.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    )
    return create_literal_df(spark, rows, TABLE_SCHEMAS["upload_files"])


def test_schema_validation_matches_csv_module(spark, snapshot):
    expected = []
    for upload_id, file_name, header, records in parse_upload_files(spark, snapshot):
        missing_columns = ",".join(
            column for column in REQUIRED_COLUMNS if column not in header
        )
        malformed_count = sum(len(record) != len(header) for record in records)
        expected.append(
            (
                upload_id,
                file_name,
                missing_columns,
                len(records),
                malformed_count,
                bool(records) and not missing_columns,
            )
        )
    assert_same_rows(
        collect_sorted_rows(processing.validate_upload_schemas(spark, snapshot)),
        expected,
    )


def test_combined_records_match_csv_module(spark, snapshot):
    combined_df = processing.append_upload_batches(spark, snapshot)
    assert_same_rows(
        collect_sorted_rows(combined_df), list(build_expected_records(spark, snapshot))
    )


def test_each_upload_is_processed_independently(spark, awkward, tmp_path):
    rows_by_upload = {}
    for upload_id, *fields in build_expected_records(spark, awkward):
        row = dict(zip(("ingest_seq", *uploads.UPLOAD_COLUMNS), fields))
        rows_by_upload.setdefault(upload_id, []).append(row)
    expected = []
    for upload_id, rows in rows_by_upload.items():
        upload_snapshot = write_snapshot(tmp_path, {"raw_transactions": rows})
        (report,) = run_sql(processing_sql.QUALITY_REPORT, upload_snapshot).to_pylist()
        volumes = run_sql(processing_sql.PROCESSED_BANK_DAYS, upload_snapshot)[
            "total_volume"
        ].to_pylist()
        totals = {"bank_days": len(volumes), "valid_volume": sum(volumes, Decimal(0))}
        expected.append({"upload_id": upload_id} | report | totals)
    result_df = processing.process_upload_batches(spark, awkward)
    assert any(report["anomaly_count"] for report in expected)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [tuple(map(row.get, result_df.columns)) for row in expected],
    )


def test_large_quoted_field_is_not_truncated(spark):
    value = 'a,"\n' * 200_000
    csv_text = f'{HEADER},description\nT,B,C,1,2025-09-01,"{value.replace('"', '""')}"'
    records_df = uploads.parse_file_records(
        uploads.split_files(make_upload_files_df(spark, csv_text))
    )
    assert collect_sorted_rows(records_df, "description") == [(value,)]
