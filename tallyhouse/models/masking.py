"""Detect volume anomalies against a rolling baseline that excludes earlier anomalies.

A spike inflates the standard deviation for the next 30 days and masks later anomalies. Excluding
flagged days makes each result depend on earlier ones, which a window function cannot express. Each
bank's days are therefore processed sequentially; group size is bounded by the number of calendar
days.
"""

import math
import sys
from collections import deque

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.operators.anomalies import (
    ALERT_DEVIATIONS,
    BASELINE_DAYS,
    MIN_BASELINE_ROWS,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ANOMALY_SCHEMA = pa.schema(
    {
        "baseline_days": pa.int64(),
        "baseline_mean": pa.float64(),
        "baseline_std": pa.float64(),
        "z_score": pa.float64(),
    }
)


def detect_masked_anomalies(bank_days: DataFrame) -> DataFrame:
    """Return anomalous bank-days with their z-score and baseline size, mean and standard deviation."""
    days = bank_days.selectExpr(
        "bank_id",
        "unix_date(transaction_date) AS day",
        "bigint(total_volume * 100) AS cents",
    )
    flagged = days.groupBy("bank_id").applyInArrow(
        _detect_bank_anomalies,
        """bank_id string, day int, cents bigint, baseline_days bigint, baseline_mean double,
        baseline_std double, z_score double""",
    )
    volume_type = bank_days.schema["total_volume"].dataType.simpleString()
    return flagged.selectExpr(
        "bank_id",
        "date_from_unix_date(day) AS transaction_date",
        f"CAST(cents * 0.01 AS {volume_type}) AS total_volume",
        *_ANOMALY_SCHEMA.names,
    )


def _detect_bank_anomalies(days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    baseline: deque[tuple[int, int]] = deque()
    total = sum_squares = 0
    anomalies = {}
    series = zip(days["day"].to_numpy().tolist(), days["cents"].to_numpy().tolist())
    for row_index, (day, cents) in enumerate(series):
        while baseline and baseline[0][0] < day - BASELINE_DAYS:
            _, expired = baseline.popleft()
            total = total - expired
            sum_squares = sum_squares - expired * expired
        n = len(baseline)
        scaled_variance = n * sum_squares - total * total
        scaled_deviation = n * cents - total
        if (
            n >= MIN_BASELINE_ROWS
            and 0
            < ALERT_DEVIATIONS**2 * scaled_variance
            < scaled_deviation * scaled_deviation
        ):
            scaled_std = math.sqrt(scaled_variance)
            anomalies[row_index] = (
                n,
                total / (100 * n),
                scaled_std / (100 * n),
                abs(scaled_deviation) / scaled_std,
            )
        else:
            baseline.append((day, cents))
            total = total + cents
            sum_squares = sum_squares + cents * cents
    flagged = days.take(pa.array(list(anomalies), pa.int64()))
    for i, field in enumerate(_ANOMALY_SCHEMA):
        values = pa.array([anomaly[i] for anomaly in anomalies.values()], field.type)
        flagged = flagged.append_column(field, values)
    return flagged
