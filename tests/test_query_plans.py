"""Test the physical plan properties that queries need to scale on a large cluster."""

import re
from collections import Counter
from contextvars import ContextVar
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.models import behaviour, imputation
from tallyhouse.operators import lookup
from tallyhouse.queries import anomalies, customers, processing, reports
from tallyhouse.sources import scratch
from tests.support import (
    get_snapshot_path,
    run_cases_concurrently,
    collect_sorted_values,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def stored_steps(request, spark):
    """Capture each job's materialized intermediate DataFrames, followed by its result."""
    original_write = scratch.write_table
    captured_dfs = ContextVar("steps")

    def record_write(df, *args):
        captured_dfs.get().append(df)
        return original_write(df, *args)

    def run(query):
        captured_dfs.set([])
        result = query(spark, get_snapshot_path("sf0.001"))
        return [*captured_dfs.get(), result]

    with patch.object(scratch, "write_table", record_write):
        return run_cases_concurrently(request, "job", run)


@pytest.fixture
def plan_of(spark, configure, capsys):
    """Return a function that gets a query's plan with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(query):
        query(spark, get_snapshot_path("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [processing.process_transactions, processing.rejected_transactions]
)
def test_description_column_is_not_materialized_or_shuffled(stored_steps, job, capsys):
    for df in stored_steps[job].result():
        df.explain("formatted")
    assert "description" not in capsys.readouterr().out


def test_reports_push_down_date_filters_and_prune_columns(plan_of):
    plan = plan_of(reports.top_banks_7d)
    assert "GreaterThanOrEqual(transaction_date,2025-09-23)" in plan
    assert "transaction_type_breakdown" not in plan


def test_cleaning_parses_once_and_does_not_shuffle(plan_of):
    plan = plan_of(processing.clean_transactions)
    assert (plan.count("as timestamp_ntz"), steps(plan, "Exchange")) == (1, 0)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(processing.dedupe_transactions)
    assert "partial_min_by" in plan and (
        steps(plan, "Exchange"),
        steps(plan, "Window"),
    ) == (1, 0)


def test_outlier_removal_avoids_windows_and_prunes_description(plan_of):
    plan = plan_of(processing.raw_to_top_banks)
    assert steps(plan, "Window") == 0 and "description" not in plan


def test_hot_key_is_not_shuffled_into_one_partition(spark, configure, monkeypatch):
    configure(NO_AQE_OR_BROADCAST_CONF)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 5)
    df = spark.range(0, 9000, 1, 8).selectExpr("IF(id % 3 = 0, 500, id % 1000) AS bank")
    joined = lookup.Lookup(df.groupBy("bank").count(), ["bank"], weight="count").attach(
        df
    )
    partition_sizes = collect_sorted_values(
        joined.groupBy(F.spark_partition_id()).agg(F.count("count").alias("n")), "n"
    )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500


def test_hot_words_and_accounts_do_not_skew_model_partitions(
    spark, configure, monkeypatch
):
    configure(NO_AQE_OR_BROADCAST_CONF)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 5)
    word = (
        "translate(string(IF(id % 3 = 0, 500, id % 1000)), '0123456789', 'abcdefghij')"
    )
    transactions = spark.range(0, 9000, 1, 8).selectExpr(
        *(
            "id AS ingest_seq",
            f"{word} AS description",
            f"{word} AS customer_id",
            "'B' AS bank_id",
        ),
        *(
            "5.00 AS amount",
            "'PAYMENT' AS transaction_type",
            "timestamp(id) AS transaction_date",
        ),
    )
    for joined in (
        imputation.compute_feature_evidence(
            transactions, imputation.train_type_model(transactions)
        ),
        behaviour.train_behaviour_model(transactions).surprises(transactions),
    ):
        partition_sizes = Counter(
            partition_id
            for *_, partition_id in joined.select("*", F.spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < 1500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 5)
    df = spark.range(100_000)
    candidate_ids = set(
        collect_sorted_values(
            lookup.Lookup(df.filter("id % 50 = 0"), ["id"]).sieve(df), "id"
        )
    )
    assert candidate_ids >= set(range(0, 100_000, 50)) and len(candidate_ids) < 3000
