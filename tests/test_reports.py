"""Test boundary cases of reports, measures and anomaly rules against hand-computed results."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators import anomalies, dashboard, measures, reports
from tallyhouse.periods import Period
from tests.support import collect_sorted_rows, collect_sorted_values, make_daily_volumes

TODAY = date(2025, 9, 8)


def make_bank_profiles(bank_days):
    return bank_days.selectExpr(
        "bank_id", "concat('Bank ', bank_id) AS bank_name"
    ).distinct()


def test_rankings_handle_tie_for_fifth_place(spark):
    bank_days = make_daily_volumes(
        spark, A=[9], B=[8], C=[7], D=[6], F=[5], E=[5], G=[4]
    )
    assert collect_sorted_values(
        reports.top_banks(bank_days, TODAY), "bank_id"
    ) == list("ABCDE")
    assert collect_sorted_values(
        reports.weekly_ranking(bank_days, TODAY), "volume_rank"
    ) == [1, 2, 3, 4, 5, 5]
    flags = measures.flag_top_banks(bank_days, make_bank_profiles(bank_days))
    assert collect_sorted_rows(
        flags.filter("is_top_bank = 0"), "bank_id", "volume_rank"
    ) == [("G", 7)]


def test_consistent_pattern_requires_exactly_seven_of_eight_days_active(spark):
    bank_days = make_daily_volumes(spark, A=[1] * 8, B=[1] * 7, C=[1] * 5, D=[1] * 4)
    patterns = collect_sorted_rows(
        reports.weekly_ranking(bank_days, TODAY), "active_days", "activity_pattern"
    )
    assert patterns == [
        (4, "Irregular"),
        (5, "Regular"),
        (7, "Consistent"),
        (8, "Regular"),
    ]


def test_first_two_dates_are_always_in_normal_band(spark):
    bands = reports.system_volume_bands(
        make_daily_volumes(spark, A=[0.1, 1e9, 0.1, 9e9]), TODAY
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(bands, "transaction_date", "volume_status")
    ]
    assert statuses == ["Normal", "Normal", "Normal", "Above Normal"]


def test_alert_requires_ten_baseline_days_in_last_thirty_and_nonzero_variance(spark):
    baseline = [9, 11] * 5
    bank_days = make_daily_volumes(
        spark,
        enough=[*baseline, 12.5],
        too_few=[*baseline[1:], 99],
        flat=[*[10] * 10, 99],
        on_the_line=[*baseline, 12],
        just_in_reach=[*baseline, *[None] * 20, 0],
        too_old=[*baseline, *[None] * 21, 0],
    )
    columns = (
        "bank_id",
        "anomaly_severity",
        "z_score",
        "expected_range_min",
        "expected_range_max",
    )
    assert collect_sorted_rows(
        anomalies.detect_volume_anomalies(bank_days), *columns
    ) == [
        ("enough", "MEDIUM", Decimal("2.5"), 8, 12),
        ("just_in_reach", "CRITICAL", 10, 8, 12),
    ]


def test_rolling_status(spark):
    bank_days = make_daily_volumes(spark, A=[1, 1, 1, 5])
    scored = anomalies.with_rolling_status(bank_days)
    assert [
        z for _, z in collect_sorted_rows(scored, "transaction_date", "z_score")
    ] == [0, None, None, 1.5]
    assert set(collect_sorted_values(scored, "anomaly_status")) == {"Normal"}
    long_window_df = anomalies.with_rolling_status(
        make_daily_volumes(spark, A=[1] * 13 + [5]), rows=14
    )
    assert "High Anomaly" in collect_sorted_values(long_window_df, "anomaly_status")


def test_customer_tiers_use_decimal_arithmetic(spark):
    bank_days = make_daily_volumes(spark, A=[100]).withColumn(
        "unique_customers", F.lit(180)
    )
    tiers = dashboard.build_customer_tiers(bank_days, make_bank_profiles(bank_days))
    count_columns = (
        "high_value_customers",
        "medium_value_customers",
        "regular_customers",
    )
    assert collect_sorted_rows(tiers, *count_columns) == [(27, 63, 90)]


def test_growth_is_null_after_missing_month(spark):
    bank_days = make_daily_volumes(
        spark, date(2025, 1, 31), A=[2000, *[None] * 58, 2000, 1999]
    )
    growth = measures.month_over_month(bank_days).filter("scope = 'bank'")
    assert collect_sorted_rows(
        growth, "month_start", "volume_delta", "growth", "growth_text"
    ) == [
        (date(2025, 1, 1), 2000, None, "0.0%"),
        (date(2025, 3, 1), 2000, None, "0.0%"),
        (date(2025, 4, 1), -1, -0.0005, "-0.1%"),
    ]


def test_measures_support_custom_grouping_column(spark):
    friday = date(2025, 10, 31)
    bank_days = make_daily_volumes(spark, friday, A=[10, 4], B=[30, 6]).withColumn(
        "town", F.lit("Voi")
    )

    def collect_town_values(measure, column):
        return collect_sorted_values(
            measure(bank_days, by="town").filter("scope = 'town'"), column
        )

    assert collect_town_values(measures.weekend_effect, "weekend_effect") == [-0.75]
    assert collect_town_values(measures.month_over_month, "growth_text") == [
        "-75.0%",
        "0.0%",
    ]
    assert collect_town_values(measures.moving_average, "volume_7day_ma") == [12.5, 20]


def test_drill_down_filters_by_selected_banks_and_period(spark):
    bank_days = make_daily_volumes(spark, A=[50, 1, 1], B=[9, 3, 4], C=[99, 99, 99])
    period = Period.trailing(date(2025, 9, 3), 1)
    series = measures.drill_into_top_banks(
        bank_days, make_bank_profiles(bank_days), period, ["A", "B"], 1
    )
    expected = [("B", 3, 0.75), ("B", 7, 0.8)]
    assert (
        collect_sorted_rows(series, "bank_id", "running_volume", "share_of_day")
        == expected
    )
