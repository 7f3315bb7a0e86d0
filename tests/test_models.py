"""Test exact models against brute-force references and trained models on held-out data."""

import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    behaviour,
    imputation,
    masking,
    seasonality,
    segments,
    triage,
    trimming,
)
from tallyhouse.models.forecast import forecast_volumes
from tallyhouse.operators import cleaning
from tallyhouse.periods import Period
from tallyhouse.queries import models
from tallyhouse.queries.snapshot import TODAY, Snapshot
from tests.support import (
    NOW,
    assert_same_rows,
    get_snapshot_path,
    make_raw_transactions,
    collect_sorted_rows,
    collect_sorted_values,
    make_daily_volumes,
)


@pytest.fixture(scope="module")
def ordinary(spark):
    return Snapshot(spark, get_snapshot_path("sf0.01"))


def group_by_bank(rows):
    groups = defaultdict(list)
    for bank, *values in rows:
        groups[bank].append(values)
    return groups.items()


def trim_by_brute_force(transactions):
    for bank, rows in group_by_bank(
        collect_sorted_rows(transactions, "bank_id", "amount")
    ):
        amounts, iterations = [Fraction(amount) for (amount,) in rows], 0
        while True:
            mean, variance = statistics.mean(amounts), (
                statistics.variance(amounts) if amounts[1:] else 0
            )
            inliers = [
                amount for amount in amounts if (amount - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(amounts):
                break
            amounts, iterations = inliers, iterations + 1
        counts = (iterations, len(amounts), len(rows) - len(amounts))
        yield bank, *counts, sum(amounts), max(amounts), float(mean), float(
            variance
        ) ** 0.5


@pytest.mark.parametrize("amounts_per_task", [50_000, 3])
def test_trimming_matches_brute_force(spark, snapshot, amounts_per_task):
    transactions = Snapshot(spark, snapshot).distinct()
    result = trimming.trim_until_stable(transactions, amounts_per_task=amounts_per_task)
    assert_same_rows(
        collect_sorted_rows(result), list(trim_by_brute_force(transactions))
    )


def test_trimming_handles_lower_and_upper_cutoffs_inside_dense_buckets(spark):
    amounts = 5000 + np.random.default_rng(3).standard_t(3, 20_000).clip(-90, 90) * 50
    rows = [("B1", Decimal(f"{amount:.2f}")) for amount in amounts]
    transactions = spark.createDataFrame(rows, "bank_id string, amount decimal(15,2)")
    result = trimming.trim_until_stable(transactions, amounts_per_task=100)
    assert_same_rows(
        collect_sorted_rows(result), list(trim_by_brute_force(transactions))
    )


def test_masking_matches_brute_force(spark, snapshot):
    bank_days = Snapshot(spark, snapshot).bank_days()
    expected = []
    for bank, days in group_by_bank(
        collect_sorted_rows(bank_days, "bank_id", "transaction_date", "total_volume")
    ):
        normal_days = []
        for day, volume in days:
            baseline = [Fraction(v) for d, v in normal_days if d >= day - timedelta(30)]
            if len(baseline) >= 10 and (variance := statistics.pvariance(baseline)):
                mean = statistics.mean(baseline)
                squared_z = (Fraction(volume) - mean) ** 2 / variance
                if squared_z > 4:
                    stats = (float(mean), variance**0.5, squared_z**0.5)
                    expected.append((bank, day, volume, len(baseline), *stats))
                    continue
            normal_days.append((day, volume))
    assert_same_rows(
        collect_sorted_rows(models.masked_volume_anomalies(spark, snapshot)), expected
    )


def test_large_spike_does_not_mask_smaller_anomaly(spark):
    bank_days = make_daily_volumes(spark, B1=[10, 11] * 5 + [1000, 20])
    assert collect_sorted_values(
        masking.detect_masked_anomalies(bank_days), "total_volume"
    ) == [20, 1000]


def assert_sums_agree(bank_days, factors_df):
    factors = {
        (dimension, level): (factor, days)
        for dimension, level, factor, days in factors_df.collect()
    }
    marginals = defaultdict(lambda: np.zeros(3))
    for bank, day, volume in collect_sorted_rows(
        bank_days, "bank_id", "transaction_date", "total_volume"
    ):
        keys = [
            ("bank", bank),
            ("weekday", str(day.isoweekday())),
            ("month", str(day.month)),
        ]
        for key in keys if volume > 0 else []:
            marginals[key] += (float(volume), np.prod([factors[k][0] for k in keys]), 1)
    assert marginals.keys() == factors.keys()
    for key, (actual, fitted, days) in marginals.items():
        assert (fitted, factors[key][1]) == (pytest.approx(actual, rel=1e-8), days)
    for dimension in ("weekday", "month"):
        assert np.mean(
            [f for (d, _), (f, _) in factors.items() if d == dimension]
        ) == pytest.approx(1)


def test_seasonal_fit_reproduces_marginal_totals(spark, snapshot):
    assert_sums_agree(
        Snapshot(spark, snapshot).bank_days(),
        models.seasonal_factor_fit(spark, snapshot),
    )


def test_seasonal_fit_handles_banks_with_disjoint_dates(spark):
    bank_days = make_daily_volumes(
        spark, B1=[5], B2=[None, 1e6], B3=[None] * 40 + [3, 4]
    )
    assert_sums_agree(bank_days, seasonality.fit_seasonality(bank_days))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, scale):
    forecast = models.volume_forecast(spark, get_snapshot_path(scale))
    error_exprs = [
        f"sum(abs({name}_volume - actual_volume))" for name in ("predicted", "baseline")
    ]
    model_error, baseline_error = forecast.selectExpr(*error_exprs).first()
    assert model_error <= 0.9 * baseline_error


@pytest.mark.parametrize("month", [1, 4, 8])
def test_forecast_outperforms_mean_baseline_in_backtests(ordinary, month):
    period = Period.month(2025, month)
    target_days = ordinary.bank_days().where(period.contains())
    forecast = forecast_volumes(ordinary.bank_days(), target_days, period.first)
    error_exprs = [
        f"sum(abs({name}_volume - total_volume))" for name in ("predicted", "baseline")
    ]
    model_error, baseline_error = forecast.selectExpr(*error_exprs).first()
    assert model_error <= 0.9 * baseline_error


def test_forecast_reproduces_weekly_peaks_and_constant_series(spark):
    history_start = date(2024, 9, 2)
    cutoff = date(2025, 9, 1)
    friday_peaks = [1000 if day % 7 == 4 else 100 for day in range(371)]
    for volumes in (friday_peaks, [100] * 371):
        bank_days = make_daily_volumes(spark, history_start, B1=volumes)
        forecast = forecast_volumes(
            bank_days, bank_days.where(Period(cutoff).contains()), cutoff
        )
        for actual, predicted in collect_sorted_rows(
            forecast, "total_volume", "predicted_volume"
        ):
            assert predicted == pytest.approx(float(actual), rel=0.01)


def test_forecast_is_finite_non_negative_and_ignores_future_data(spark, snapshot):
    bank_days = Snapshot(spark, snapshot).bank_days()
    cutoff = date(2025, 9, 1)
    target_days = bank_days.where(F.col("transaction_date") >= cutoff).select(
        "bank_id", "transaction_date"
    )
    inflated_volume = F.expr(f"total_volume * IF(transaction_date >= '{cutoff}', 9, 1)")
    perturbed_df = bank_days.withColumn("total_volume", inflated_volume).repartition(5)
    forecast = collect_sorted_rows(forecast_volumes(bank_days, target_days, cutoff))
    assert forecast == collect_sorted_rows(
        forecast_volumes(perturbed_df, target_days, cutoff)
    )
    assert forecast and all(0 <= predicted < np.inf for *_, predicted in forecast)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_triage_ranks_false_positives_higher(spark, scale, least_area):
    scored = (
        models.anomaly_triage_model(spark, get_snapshot_path(scale)).dropna().toPandas()
    )
    labels = scored.is_false_positive.to_numpy(bool)
    ranks = scored.false_positive_probability.rank().to_numpy()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= least_area


def test_triage_scores_are_deterministic_and_ignore_review_columns(spark, snapshot):
    tables = Snapshot(spark, snapshot)
    alerts = tables.anomalies()
    profiles = tables.profiles()
    unreviewed = alerts.drop(
        "is_investigated", "investigation_notes", "resolved_at", "is_false_positive"
    )
    reviewed_scores, unreviewed_scores = (
        collect_sorted_rows(
            triage.train_triage(alerts, profiles).score(df, profiles),
            "id",
            "false_positive_probability",
        )
        for df in (alerts, unreviewed)
    )
    assert reviewed_scores == unreviewed_scores
    assert len(reviewed_scores) == alerts.count() and all(
        0 < probability < 1 for _, probability in reviewed_scores
    )


def test_triage_trained_on_single_class_returns_constant_score(ordinary):
    alerts = ordinary.anomalies()
    profiles = ordinary.profiles()
    model = triage.train_triage(alerts.where("is_false_positive"), profiles)
    (probability,) = set(
        collect_sorted_values(
            model.score(alerts, profiles), "false_positive_probability"
        )
    )
    assert 0.9 < probability < 1


def test_types_are_predicted_for_all_rows_outside_training_set(spark, snapshot):
    result = models.transaction_type_imputation(spark, snapshot).toPandas()
    non_training_filter = "transaction_type = 'UNKNOWN' OR transaction_date >= TIMESTAMP '2025-09-16 00:00:00Z'"
    expected = collect_sorted_values(
        Snapshot(spark, snapshot).distinct().where(non_training_filter), "ingest_seq"
    )
    assert sorted(result.ingest_seq) == expected
    assert result.confidence.between(0.25, 1).all()
    assert ((result.role == "impute") == (result.transaction_type == "UNKNOWN")).all()
    held_out = result[result.role == "test"]
    assert (held_out.predicted_type == held_out.transaction_type).mean() >= 0.7


def test_type_predictions_ignore_case_partitioning_and_existing_label(ordinary):
    def train_and_predict(train_df, test_df):
        predicted = imputation.predict_types(
            test_df, imputation.train_type_model(train_df)
        )
        return collect_sorted_rows(
            predicted, "ingest_seq", "predicted_type", "confidence"
        )

    original_df = ordinary.distinct()
    uppercase_df = original_df.withColumn(
        "description", F.upper("description")
    ).repartition(3)
    unlabelled_df = uppercase_df.withColumn("transaction_type", F.lit("UNKNOWN"))
    assert train_and_predict(original_df, original_df) == train_and_predict(
        uppercase_df, unlabelled_df
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_converged_and_labelled_by_volume(spark, scale):
    customers = models.customer_segment_clusters(
        spark, get_snapshot_path(scale)
    ).toPandas()
    volume = customers.total_volume.astype(float)
    count = customers.transaction_count
    features = np.log1p(
        np.column_stack([count, volume / count, customers.recency_days])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.map(segments.SEGMENTS.index).to_numpy()
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 0.62 * (features**2).sum()
    assert (
        volume[labels == 0].mean()
        > volume[labels == 1].mean()
        > volume[labels == 2].mean()
    )


def test_segments_do_not_depend_on_partitioning(spark, snapshot):
    activity = segments.customer_activity(Snapshot(spark, snapshot).distinct(), TODAY)
    first, second = (segments.with_segments(activity.repartition(n)) for n in (1, 7))
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["5", "5"], ["high"] * 2),
        (["5", "5", "900"], ["medium", "medium", "high"]),
        (["5"] * 50 + ["5.01", "900"], ["regular"] * 50 + ["medium", "high"]),
    ],
)
def test_segments_with_few_distinct_customers(spark, amounts, expected):
    transactions = cleaning.clean_transactions(
        make_raw_transactions(spark, *({"amount": a} for a in amounts)), NOW
    )
    result = segments.with_segments(segments.customer_activity(transactions, TODAY))
    assert [
        segment for _, segment in collect_sorted_rows(result, "total_volume", "segment")
    ] == expected


def test_every_transaction_is_scored_and_few_are_flagged(spark, ordinary):
    scored = models.transaction_anomaly_model(spark, ordinary.folder).toPandas()
    assert sorted(scored.ingest_seq) == collect_sorted_values(
        ordinary.distinct(), "ingest_seq"
    )
    assert scored.anomaly_score.between(0, 1000).all()
    assert 0 < scored.is_anomaly.mean() < 0.02


def test_anomaly_flags_agree_with_held_out_review_labels(spark):
    snapshot_path = get_snapshot_path("sf0.1")
    reviews = spark.read.parquet(f"{snapshot_path}/transaction_reviews.parquet")
    labelled_df = models.transaction_anomaly_model(spark, snapshot_path).join(
        reviews, "ingest_seq"
    )
    flag_rates = dict(
        labelled_df.groupBy("is_anomalous")
        .agg(F.expr("avg(int(is_anomaly))"))
        .collect()
    )
    assert flag_rates[False] < 0.02 and flag_rates[True] > 0.5


def test_every_edge_case_transaction_is_scored(spark, awkward):
    scored = models.transaction_anomaly_model(spark, awkward)
    assert scored.count() == scored.dropna().count() > 0


def test_inflated_amounts_at_night_are_flagged(ordinary):
    transactions = ordinary.distinct()
    is_training = F.expr("transaction_date < TIMESTAMP '2025-09-10 00:00:00Z'")
    held_out = transactions.where(~is_training)
    model = behaviour.train_behaviour_model(transactions.where(is_training))
    model = model.calibrated(model.surprises(held_out))
    # Simulate fraud: multiply each customer's real amounts by 50 and set the time to 03:00.
    fraud = held_out.withColumns(
        {
            "amount": F.col("amount") * 50,
            "transaction_date": F.expr("TIMESTAMP '2025-09-20 03:00:00Z'"),
        }
    )
    assert model.score(fraud).selectExpr("avg(int(is_anomaly))").first()[0] > 0.5


def test_detects_single_feature_anomalies_in_amount_hour_and_type(spark):
    # Synthetic data: 400 customers with stable behaviour, and 40 anomalies per feature
    # that deviate in that feature only.
    anomaly_label = (
        "element_at(map(0, 'amount', 1, 'hour', 2, 'type'), int(id % 601)) AS planted"
    )
    df = spark.range(40 * 601).selectExpr(
        "id", "id % 400 AS customer_id", anomaly_label
    )
    hour = "IF(planted = 'hour', 3, 8 + pmod(hash(id), 10))"
    transactions = df.selectExpr(
        "planted",
        "customer_id",
        "customer_id % 5 AS bank_id",
        "(100 + customer_id + pmod(hash(id, 1), 100)) * IF(planted = 'amount', 10, 1) AS amount",
        f"timestamp_seconds(86400 * (id div 400) + 3600 * {hour}) AS transaction_date",
        "IF((id % 2 = 0) = (planted <=> 'type'), 'PAYMENT', 'DEPOSIT') AS transaction_type",
    )
    model = behaviour.train_behaviour_model(transactions)
    feature_scores = model.surprises(transactions, learned=True)
    scored = model.calibrated(feature_scores).flag(feature_scores)
    detection_rate = F.expr(
        "avg(int(is_anomaly AND coalesce(main_reason = planted, true)))"
    )
    recall = dict(scored.groupBy("planted").agg(detection_rate).collect())
    assert recall.pop(None) < 0.02
    assert recall == {"amount": 1, "hour": 1, "type": 1}
