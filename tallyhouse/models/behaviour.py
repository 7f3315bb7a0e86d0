"""Detect anomalous transactions by comparing amount, hour and type with the customer's history.

A transaction's score is its surprisal: its negative log-likelihood (natural log) relative to the
most typical transaction. The score has three components, so an alert can report what was unusual.

* The log amount is modelled as normally distributed around the customer's mean at that bank.
* The hour's likelihood is its frequency across all transactions.
* The type's likelihood is its frequency for that customer.

Estimates for customers with little history are smoothed towards their bank, and those for small
banks towards all banks. Training transactions are scored leave-one-out against their customer's
history, so they are treated like unseen ones. There are no labels, so false positives are limited
by calibration: the total score and each component get a threshold that only a configured fraction
of transactions exceed. Even if all of those were legitimate, the fraction flagged wrongly would be
at most the sum of those fractions.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.grades import ALL_TYPES, UNKNOWN_TYPE
from tallyhouse.operators.lookup import Lookup

# Prior strength: the number of customer or bank rows that carry the same weight as the prior.
PRIOR_ROWS = 8
# Below-average amounts are low risk, so they must deviate this many times as far to score the same.
SHORTFALL_DISCOUNT = 3
# Rows sent without a time are stamped exactly midnight, so their hour carries no information.
MISSING_HOUR = 24
# Maximum fraction of transactions flagged by the total score and by each component on its own.
FLAGGED_SHARES = {"score": 0.009, "amount": 0.003, "hour": 0.003, "type": 0.003}

_MIN_VARIANCE = 0.01
_ACCOUNT_KEY = ["bank_id", "customer_id"]
_SECOND_OF_DAY = "pmod(unix_seconds(transaction_date), 86400)"
_HOUR_OF_DAY = (
    f"int(IF({_SECOND_OF_DAY} = 0, {MISSING_HOUR}, {_SECOND_OF_DAY} div 3600))"
)
# Cast to decimal so that sums don't depend on row order.
_LOG_AMOUNT = "CAST(log1p(amount) AS decimal(8,6))"
_SCORE_COMPONENTS = ("amount", "hour", "type")


@dataclass(frozen=True)
class BehaviourModel:
    """Baseline statistics per account, per bank and overall, plus the anomaly thresholds."""

    accounts: Lookup
    banks: Lookup
    mean_size: float
    size_variance: float
    hour_counts: list[int]
    type_shares: dict[str, float]
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def score(self, transactions: DataFrame, learned: bool = False) -> DataFrame:
        """Add ``anomaly_score``, its largest component as ``main_reason``, and ``is_anomaly``.

        Set ``learned`` if the transactions were part of the training data.
        """
        return self.flag(self.surprises(transactions, learned))

    def surprises(self, transactions: DataFrame, learned: bool = False) -> DataFrame:
        """Add ``surprise``: a struct of the three score components and their sum, ``score``."""
        enriched = self.banks.attach(self.accounts.attach(transactions))
        if learned:
            contributions = {"rows": "1", "sizes": _LOG_AMOUNT}
            contributions |= {
                f"{txn_type}_rows": f"int(transaction_type = '{txn_type}')"
                for txn_type in ALL_TYPES
            }
            enriched = enriched.withColumns(
                {
                    name: F.expr(f"{name} - {contributions[name]}")
                    for name in contributions
                }
            )
        components = (
            self._amount_surprise(),
            self._hour_surprise(),
            self._type_surprise(),
        )
        struct_fields = ", ".join(
            f"round({expr}, 3) AS {name}"
            for name, expr in zip(_SCORE_COMPONENTS, components)
        )
        total = F.round(sum(F.col("surprise")[name] for name in _SCORE_COMPONENTS), 3)
        scored = enriched.selectExpr(
            *transactions.columns, f"struct({struct_fields}) AS surprise"
        )
        return scored.withColumn(
            "surprise", F.col("surprise").withField("score", total)
        )

    def flag(self, scored: DataFrame) -> DataFrame:
        """Apply the thresholds to the output of :meth:`surprises`, giving that of :meth:`score`."""
        components = (
            f"array({', '.join(f'surprise.{name}' for name in _SCORE_COMPONENTS)})"
        )
        conditions = [
            f"surprise.{name} > {threshold!r}D"
            for name, threshold in self.thresholds.items()
        ]
        return scored.selectExpr(
            "* EXCEPT (surprise)",
            "surprise.score AS anomaly_score",
            f"array{_SCORE_COMPONENTS}[array_position({components}, array_max({components})) - 1] AS main_reason",
            f"{' OR '.join(conditions) or 'false'} AS is_anomaly",
        )

    def calibrated(
        self, scored: DataFrame, max_flag_rates: Mapping[str, float] = FLAGGED_SHARES
    ) -> "BehaviourModel":
        """Return a copy with the lowest thresholds that flag at most the given fractions of rows."""
        # Bucket the scores in steps of 0.25%, which gives at most a few thousand buckets.
        bucket_entries = ", ".join(
            f"'{key}', ceil(400 * log1p(surprise.{key}))" for key in max_flag_rates
        )
        counts = (
            scored.selectExpr(f"explode(map({bucket_entries}))")
            .groupBy("key", "value")
            .count()
        )
        bucket_counts = sorted(counts.collect(), reverse=True)
        thresholds = {}
        for name, rate in max_flag_rates.items():
            histogram = [
                (bucket, count) for key, bucket, count in bucket_counts if key == name
            ]
            flag_budget = rate * sum(count for _, count in histogram)
            for bucket, count in histogram:
                flag_budget -= count
                if flag_budget < 0:
                    thresholds[name] = math.expm1(bucket / 400)
                    break
        return replace(self, thresholds=thresholds)

    def _amount_surprise(self) -> str:
        bank_mean = _smoothed_mean("bank_sizes", "bank_rows", f"{self.mean_size!r}D")
        variance = _smoothed_mean(
            "bank_spread", "bank_rows", f"{self.size_variance!r}D"
        )
        deviation = f"({_LOG_AMOUNT} - {_smoothed_mean('sizes', 'rows', bank_mean)})"
        return f"pow(greatest({deviation}, -{deviation} / {SHORTFALL_DISCOUNT}), 2) / (2 * {variance})"

    def _hour_surprise(self) -> str:
        hour_scores = [
            f"{math.log(max(self.hour_counts) / count)!r}D"
            for count in self.hour_counts
        ]
        return f"IF({_HOUR_OF_DAY} = {MISSING_HOUR}, 0D, array({', '.join(hour_scores)})[{_HOUR_OF_DAY}])"

    def _type_surprise(self) -> str:
        type_probs = {
            txn_type: _smoothed_mean(f"{txn_type}_rows", "rows", f"{prior!r}D")
            for txn_type, prior in self.type_shares.items()
        }
        cases = " ".join(
            f"WHEN '{txn_type}' THEN {prob}" for txn_type, prob in type_probs.items()
        )
        surprisal = f"ln(greatest({', '.join(type_probs.values())}) / CASE transaction_type {cases} END)"
        return f"IF(transaction_type = '{UNKNOWN_TYPE}', 0D, {surprisal})"


def train_behaviour_model(transactions: DataFrame) -> BehaviourModel:
    """Fit baseline statistics on clean transactions. The model flags nothing until calibrated."""
    amount_aggs = [
        F.expr("count(*) AS rows"),
        F.expr(f"sum({_LOG_AMOUNT}) AS sizes"),
        F.expr(f"sum({_LOG_AMOUNT} * {_LOG_AMOUNT}) AS squares"),
    ]
    type_aggs = [
        F.expr(f"count_if(transaction_type = '{t}') AS {t}_rows") for t in ALL_TYPES
    ]
    accounts = Lookup(
        transactions.groupBy(*_ACCOUNT_KEY).agg(*amount_aggs, *type_aggs),
        _ACCOUNT_KEY,
        "rows",
    )
    banks = accounts.table.groupBy("bank_id").agg(
        F.expr("sum(rows) AS bank_rows"),
        F.expr("sum(sizes) AS bank_sizes"),
        F.expr("abs(sum(squares) - pow(sum(sizes), 2) / sum(rows)) AS bank_spread"),
    )
    by_hour_and_type = transactions.groupBy(
        F.expr(f"{_HOUR_OF_DAY} AS hour"), "transaction_type"
    )
    group_stats = by_hour_and_type.agg(*amount_aggs).collect()
    # Apply add-one smoothing so that no hour or type has zero probability.
    hour_counts = Counter(range(MISSING_HOUR))
    type_counts = Counter(ALL_TYPES)
    for group in group_stats:
        hour_counts[group.hour] += group.rows
        type_counts[group.transaction_type] += group.rows
    row_count = max(sum(group.rows for group in group_stats), 1)
    mean_log_amount = float(sum(group.sizes for group in group_stats)) / row_count
    mean_square = float(sum(group.squares for group in group_stats)) / row_count
    return BehaviourModel(
        accounts=accounts,
        banks=Lookup(banks, ["bank_id"], weight="bank_rows"),
        mean_size=mean_log_amount,
        size_variance=max(mean_square - mean_log_amount**2, _MIN_VARIANCE),
        hour_counts=[hour_counts[hour] for hour in range(MISSING_HOUR)],
        type_shares={
            txn_type: count / type_counts.total()
            for txn_type, count in type_counts.items()
        },
    )


def _smoothed_mean(total: str, count: str, prior: str) -> str:
    """Build SQL for a mean that is shrunk towards ``prior``, less so as ``count`` grows."""
    return f"((nvl({total}, 0) + {PRIOR_ROWS} * {prior}) / (nvl({count}, 0) + {PRIOR_ROWS}))"
