"""Impute transaction types from the descriptions and amounts of labelled transactions.

The classifier is naive Bayes over the words in the description, the magnitude of the amount and its
number of trailing zeros. The model is a count table with one row per feature, so it has no
vocabulary limit, trains in a single aggregation, and is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.grades import TRANSACTION_TYPES
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import materialize

# Pseudo-counts added to each feature, split by the class priors, so rare features have little effect.
PRIOR_OBSERVATIONS = 4

_WORDS = r"array_distinct(regexp_extract_all(lower(coalesce(description, '')), r'\p{L}++', 0))"
# Every transaction has these three features, and amounts allow fewer than sixty distinct values.
_BIAS_FEATURE = "#any"
_COMMON_FEATURES = (
    f"'{_BIAS_FEATURE}'",
    "concat('#size ', floor(log1p(amount)))",
    "concat('#zeros ', length(regexp_extract(string(bigint(amount * 100)), '0*$', 0)))",
)
# Store log-evidence as integer millionths so that its sum doesn't depend on feature order.
_RESOLUTION = "1e6"


@dataclass(frozen=True)
class TypeModel:
    """Per-type log-evidence for the few common features and for an unbounded word vocabulary."""

    common: dict[str, list[int]]
    words: Lookup


def train_type_model(transactions: DataFrame) -> TypeModel:
    """Fit each feature's log-evidence on the transactions with a known type."""
    labelled = transactions.filter(F.col("transaction_type").isin(*TRANSACTION_TYPES))
    features = f"concat({_WORDS}, array({', '.join(_COMMON_FEATURES)}))"
    feature_counts = materialize(
        labelled.selectExpr("transaction_type", f"explode({features}) AS clue")
        .groupBy("clue")
        .agg(
            *(
                F.expr(f"count_if(transaction_type = '{t}') AS {t}")
                for t in TRANSACTION_TYPES
            )
        )
    )
    bias_rows = (
        feature_counts.filter(f"clue = '{_BIAS_FEATURE}'")
        .select(*TRANSACTION_TYPES)
        .collect()
    )
    class_counts = (
        [count + 1 for count in bias_rows[0]]
        if bias_rows
        else [1] * len(TRANSACTION_TYPES)
    )
    smoothed_total = " + ".join([*TRANSACTION_TYPES, str(PRIOR_OBSERVATIONS)])
    evidence_exprs = []
    for txn_type, count in zip(TRANSACTION_TYPES, class_counts):
        prior = f"{count / sum(class_counts)!r}D"
        lift = f"({txn_type} / {prior} + {PRIOR_OBSERVATIONS}) / ({smoothed_total})"
        log_evidence = f"ln(IF(clue = '{_BIAS_FEATURE}', {prior}, {lift}))"
        evidence_exprs.append(f"bigint({_RESOLUTION} * {log_evidence}) AS {txn_type}")
    feature_weights = feature_counts.selectExpr(
        "clue", f"{smoothed_total} AS sightings", *evidence_exprs
    )
    is_common = F.col("clue").startswith("#")
    return TypeModel(
        common={
            feature: weights
            for feature, _, *weights in feature_weights.filter(is_common).collect()
        },
        words=Lookup(feature_weights.filter(~is_common), ["clue"], weight="sightings"),
    )


def predict_types(transactions: DataFrame, model: TypeModel) -> DataFrame:
    """Return the original type, ``predicted_type`` and ``confidence`` for each ``ingest_seq``."""
    scores = ", ".join(f"sum({txn_type})" for txn_type in TRANSACTION_TYPES)
    softmax_denominator = " + ".join(
        f"exp((scores[{i}] - array_max(scores)) / {_RESOLUTION})"
        for i in range(len(TRANSACTION_TYPES))
    )
    best_position = "int(array_position(scores, array_max(scores)))"
    return (
        compute_feature_evidence(transactions, model)
        .groupBy("ingest_seq", "transaction_type")
        .agg(F.expr(f"array({scores}) AS scores"))
        .selectExpr(
            "ingest_seq",
            "transaction_type",
            f"element_at(array{TRANSACTION_TYPES}, {best_position}) AS predicted_type",
            f"1 / ({softmax_denominator}) AS confidence",
        )
    )


def compute_feature_evidence(transactions: DataFrame, model: TypeModel) -> DataFrame:
    """Return per-type log-evidence: a row per word of a transaction and one for its common features."""
    key_columns = ("ingest_seq", "transaction_type")
    word_evidence = model.words.attach(
        transactions.selectExpr(*key_columns, f"explode({_WORDS}) AS clue")
    )
    sum_exprs = []
    for i, txn_type in enumerate(TRANSACTION_TYPES):
        entries = ", ".join(
            f"'{feature}', {weights[i]}L" for feature, weights in model.common.items()
        )
        terms = (
            f"coalesce(try_element_at(map({entries}), {feature}), 0)"
            for feature in _COMMON_FEATURES
        )
        sum_exprs.append(f"{' + '.join(terms) if entries else '0L'} AS {txn_type}")
    return word_evidence.unionByName(
        transactions.selectExpr(*key_columns, *sum_exprs), allowMissingColumns=True
    )
