"""Test job idempotency: failures and reruns leave the same warehouse state as one clean run."""

from datetime import date
from functools import partial

import pytest

from tallyhouse.periods import Period
from tallyhouse.plans import building, closing, maintenance
from tallyhouse.queries.snapshot import NOW, THIS_MONTH, TODAY, Snapshot, all_file_dates
from tallyhouse.sources.tables import CORE_TABLES, LOAD_TABLES
from tests.support import (
    collect_table_rows,
    run_cases_concurrently,
    run_with_commit_failures,
)

TABLES = (*CORE_TABLES, *LOAD_TABLES)


def nightly_run(warehouse, snapshot, landing):
    closing.run_nightly_load(warehouse, landing, all_file_dates(landing), NOW)


def detect(warehouse, snapshot, landing):
    closing.detect_anomalies(warehouse, Period.day(TODAY), NOW)


def close_months(warehouse, snapshot, landing):
    closing.close_months(warehouse, THIS_MONTH.widened(before=1), NOW)


def build_from_raw(warehouse, snapshot, landing):
    building.build_warehouse(
        snapshot.raw(), warehouse, warehouse.root / "published", NOW
    )


def bootstrap(warehouse, snapshot, landing):
    maintenance.bootstrap(warehouse, NOW, snapshot.table("profile_submissions"))


def update_profiles(warehouse, snapshot, landing):
    maintenance.update_profiles(warehouse, snapshot.table("profile_submissions"))


def log_load(warehouse, snapshot, landing):
    maintenance.log_load(warehouse, snapshot.bank_days(), "the load", NOW)


def tidy_up(warehouse, snapshot, landing):
    maintenance.remove_closed_banks(warehouse)
    maintenance.compact_anomalies(warehouse)


@pytest.fixture(scope="module")
def tables(spark, awkward):
    return Snapshot(spark, awkward)


@pytest.fixture(scope="module")
def landing(tables):
    return tables.landing()


@pytest.fixture(scope="module")
def runs(request, tables, landing):
    def run_with_and_without_failures(job):
        baseline_warehouse = tables.warehouse()
        retried_warehouse = tables.warehouse()
        job(baseline_warehouse, tables, landing)
        failure_count = run_with_commit_failures(
            retried_warehouse, partial(job, retried_warehouse, tables, landing)
        )
        return (
            failure_count,
            collect_table_rows(retried_warehouse, TABLES),
            collect_table_rows(baseline_warehouse, TABLES),
        )

    return run_cases_concurrently(request, "job", run_with_and_without_failures)


@pytest.mark.parametrize(
    "job",
    [
        nightly_run,
        detect,
        close_months,
        build_from_raw,
        bootstrap,
        update_profiles,
        log_load,
        tidy_up,
    ],
)
def test_job_is_idempotent_across_failures_and_reruns(runs, job):
    failure_count, actual, expected = runs[job].result()
    assert failure_count >= 2
    assert actual == expected
