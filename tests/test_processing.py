"""Test cleaning rules, processing settings and batch outputs."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import ProcessingSettings
from tallyhouse.operators import cleaning, outliers, quality, rollups
from tallyhouse.plans import processing
from tallyhouse.queries.snapshot import Snapshot
from tests.support import (
    NOW,
    make_raw_transactions,
    collect_sorted_rows,
    collect_sorted_values,
)

ROWS_WITH_ONE_OUTLIER = [{}] * 10 + [{"amount": "1000"}]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({"amount": None, "transaction_date": "soon"}, "null_critical"),
        ({"amount": "", "bank_id": " "}, "bad_amount"),
        ({"amount": "1000000.001"}, "amount_range"),
        ({"amount": "0", "transaction_date": None}, "amount_range"),
        ({"transaction_date": None}, "bad_date"),
        ({"transaction_date": "2025-10-01", "customer_id": ""}, "future_date"),
        ({"transaction_id": "\t"}, "empty_id"),
        ({"transaction_id": None, "amount": "1000000"}, None),
        ({"amount": "0.004", "transaction_date": "2025-09-30 23:59:59"}, None),
    ]
    validated = cleaning.validate_rows(
        make_raw_transactions(spark, *(overrides for overrides, _ in cases)), NOW
    )
    assert collect_sorted_rows(validated, "ingest_seq", "reason") == list(
        enumerate(rule for _, rule in cases)
    )


def test_cleaning_is_idempotent_on_typed_input(spark, configure):
    configure({"spark.sql.session.timeZone": "Africa/Nairobi"})
    cleaned = cleaning.clean_transactions(
        make_raw_transactions(spark, {"amount": "0.125"}, {"bank_id": " B2"}), NOW
    )
    assert collect_sorted_rows(
        cleaning.clean_transactions(cleaned, NOW)
    ) == collect_sorted_rows(cleaned)


def test_value_exactly_at_threshold_is_not_an_outlier(spark):
    amounts = ["10"] * 17 + ["7", "13"]
    transactions = cleaning.clean_transactions(
        make_raw_transactions(spark, *({"amount": a} for a in amounts)), NOW
    )
    assert outliers.find_outliers(transactions, NOW).isEmpty()
    stricter_settings = ProcessingSettings(outlier_threshold=2.999)
    assert collect_sorted_values(
        outliers.find_outliers(transactions, NOW, stricter_settings), "amount"
    ) == [7, 13]


@pytest.mark.parametrize(
    ("settings", "valid", "volume"),
    [
        ({}, 11, "100.12"),
        ({"remove_duplicates": False}, 12, "110.12"),
        ({"remove_outliers": False}, 12, "1100.12"),
        ({"outlier_threshold": 4}, 12, "1100.12"),
        ({"max_amount": Decimal(5)}, 1, "0.12"),
        ({"min_amount": Decimal(1)}, 10, "100.00"),
        ({"currency_precision": 1}, 11, "100.10"),
        ({"currency_precision": 0}, 11, "100.00"),
        ({"currency_precision": 6}, 11, "100.12"),
    ],
)
def test_process_batch_applies_settings(spark, tmp_path, settings, valid, volume):
    raw = make_raw_transactions(
        spark, *ROWS_WITH_ONE_OUTLIER, {"customer_id": "C0"}, {"amount": "0.125"}
    )
    settings = ProcessingSettings(**settings)
    result = processing.process_batch(raw, str(tmp_path), NOW, settings)
    assert collect_sorted_rows(
        result.bank_days, "transaction_count", "total_volume"
    ) == [(valid, Decimal(volume))]
    assert result.report["valid_records"] == valid
    assert quality.find_rejected_rows(raw, NOW, settings).count() == 13 - valid


def test_invalid_settings_are_rejected():
    for invalid_kwargs in (
        {"max_amount": 10**13},
        {"currency_precision": 7},
        {"outlier_threshold": 0},
    ):
        with pytest.raises(ValueError):
            ProcessingSettings(**invalid_kwargs)


def test_invalid_batch_reports_all_validation_errors(spark, tmp_path):
    with pytest.raises(
        processing.InvalidBatchError, match="columns: amount; .* no rows"
    ):
        processing.process_batch(
            make_raw_transactions(spark).drop("amount"), str(tmp_path), NOW
        )


def test_optional_columns_may_be_absent(spark, tmp_path):
    raw = make_raw_transactions(spark, *ROWS_WITH_ONE_OUTLIER, {"customer_id": "C0"})
    required_only_df = raw.drop("ingest_seq", *cleaning.OPTIONAL_COLUMNS)
    bank_days = processing.process_batch(required_only_df, str(tmp_path), NOW).bank_days
    assert "transaction_type_breakdown" not in bank_days.columns
    assert collect_sorted_values(bank_days, "transaction_count") == [10]
    assert collect_sorted_values(
        quality.find_rejected_rows(required_only_df, NOW), "reason"
    ) == ["duplicate", "outlier"]


def test_extra_columns_are_ignored_regardless_of_name(spark, tmp_path):
    extra_columns = dict.fromkeys(
        ["reason", "copies", "mean", "branch name"], F.lit("x")
    )
    raw = make_raw_transactions(spark, *ROWS_WITH_ONE_OUTLIER).withColumns(
        extra_columns
    )
    assert (
        processing.process_batch(raw, str(tmp_path), NOW).report["valid_records"] == 10
    )


def test_skew_handling_does_not_change_daily_statistics(spark, snapshot):
    transactions = Snapshot(spark, snapshot).distinct()
    result = rollups.compute_daily_statistics(transactions, crowded_from=4)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rollups.compute_daily_statistics(transactions)
    )


def test_null_and_non_finite_values_become_zero(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 0.125]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert collect_sorted_values(rollups.fill_undefined_and_round(df), "x") == [
        0,
        0,
        0,
        0,
        0.12,
    ]
