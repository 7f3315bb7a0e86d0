"""Predict which alerts are false positives, using previously reviewed alerts as training data."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import ANOMALIES, BANK_PROFILES

# L2 regularization strength, expressed as an equivalent number of training rows.
PENALTY_ROWS = 20

# Use only data available when an alert is raised. Missing values are imputed as 0.
FEATURES = {
    "z_score": "IF(z_score IS NULL, 0, 4 * (log1p(abs(z_score)) - log1p(3)))",
    "z_score_missing": "z_score IS NULL",
    "below_range": "actual_value < expected_range_min",
    "friday": "weekday(transaction_date) = 4",
    "weekend": "weekday(transaction_date) >= 5",
    "volatility": "volatility - 0.2",
    **{f"type_{v}": f"anomaly_type = '{v}'" for v in ANOMALIES.allowed["anomaly_type"]},
    **{
        f"severity_{v}": f"anomaly_severity = '{v}'"
        for v in ANOMALIES.allowed["anomaly_severity"]
    },
    **{
        f"risk_{v}": f"risk_rating = '{v}'"
        for v in BANK_PROFILES.allowed["risk_rating"]
    },
}


@dataclass(frozen=True)
class TriageModel:
    """Logistic regression intercept and coefficients for the log-odds of a false positive."""

    intercept: float
    effects: dict[str, float]

    def score(self, alerts: DataFrame, profiles: DataFrame) -> DataFrame:
        """Add ``false_positive_probability`` to alerts."""
        terms = [
            f"{coef!r}D * {_feature_expr(name)}" for name, coef in self.effects.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return _join_bank_profiles(alerts, profiles).selectExpr(
            *alerts.columns,
            f"1 / (1 + exp(-({log_odds}))) AS false_positive_probability",
        )


def train_triage(alerts: DataFrame, profiles: DataFrame) -> TriageModel:
    """Fit the model to the alerts that have an ``is_false_positive`` label."""
    features = F.expr(f"array({', '.join(map(_feature_expr, FEATURES))}) AS features")
    labeled = _join_bank_profiles(
        alerts.filter("is_false_positive IS NOT NULL"), profiles
    )
    train_df = materialize(
        labeled.select(F.expr("double(is_false_positive) AS label"), features)
    )
    row_count, false_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if false_positives in (0, row_count):
        return TriageModel(
            math.log((false_positives + 1) / (row_count - false_positives + 1)), {}
        )
    regression = LogisticRegression(regParam=PENALTY_ROWS / row_count, tol=1e-5)
    model = regression.fit(train_df.withColumn("features", array_to_vector("features")))
    # Round because the last digits depend on the order in which partitions are summed.
    coefficients = model.coefficients.toArray().round(5).tolist()
    return TriageModel(round(model.intercept, 5), dict(zip(FEATURES, coefficients)))


def _feature_expr(name: str) -> str:
    return f"coalesce(double({FEATURES[name]}), 0D)"


def _join_bank_profiles(alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    return alerts.join(
        profiles.select("bank_id", "risk_rating", "volatility"), "bank_id", "left"
    )
