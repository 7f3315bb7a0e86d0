"""Tests that amounts with sub-cent precision are rounded once, matching exact Fraction arithmetic."""

import math
import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.operators import cleaning, feed
from tallyhouse.sources.csv_files import get_landing_folder
from tallyhouse.sources.tables import DAILY_BANK_AGGREGATES
from tallyhouse.streaming import feed as feed_streams
from tests.support import (
    NOW,
    write_landing_file,
    make_raw_transactions,
    collect_sorted_rows,
)

DAY = date(2025, 10, 1)
TINY_FRACTION_DIGITS = "0" * 18 + "1"


def banks():
    rng = random.Random(5)
    amount_groups = [
        ["2.6749999999999998"],
        ["10.00500000000001"],
        ["1", "1.00707106"],
        ["1", "1.00707107"],
        ["1", "1.007071067811865475244008"],
        ["1", "1.007071067811865475244009"],
        ["2.665" + "0" * 40 + "1"],
        ["2674" + "9" * 40 + "E-43"],
        ["0.0025", "0.0025"],
        ["0.0025", f"0.0025{TINY_FRACTION_DIGITS}"],
        # Standard deviations exactly at, or just off, the rounding ties of 0.5 and 1.5 cents.
        [
            f"999999.1000{TINY_FRACTION_DIGITS}",
            f"999999.1050{TINY_FRACTION_DIGITS}",
            f"999999.1100{TINY_FRACTION_DIGITS}",
        ],
        ["999999.1000", "999999.1050", f"999999.1100{TINY_FRACTION_DIGITS}"],
        [
            f"7.0000{TINY_FRACTION_DIGITS}",
            f"7.0150{TINY_FRACTION_DIGITS}",
            f"7.0300{TINY_FRACTION_DIGITS}",
        ],
        [f"7.0000{TINY_FRACTION_DIGITS}", "7.0150", "7.0300"],
        *(
            [repr(rng.uniform(0, 10**size)) for _ in range(size * 9)]
            for size in range(1, 7)
        ),
    ]
    return {f"B{i:02}": amounts for i, amounts in enumerate(amount_groups)}


def round_to_cents(value):
    return Decimal(round(100 * value)).scaleb(-2)


def deviation(values):
    if len(values) == 1:
        return None
    scaled_variance = statistics.variance(values) * 10**120
    floor_sqrt = math.isqrt(math.floor(scaled_variance))
    return round_to_cents(
        Fraction(
            2 * floor_sqrt + (floor_sqrt * floor_sqrt != scaled_variance), 2 * 10**60
        )
    )


def compute_expected_rows(*measures):
    exact_amounts = {
        bank_id: [*map(Fraction, amounts)] for bank_id, amounts in banks().items()
    }
    return [
        (bank_id, *(measure(values) for measure in measures))
        for bank_id, values in exact_amounts.items()
    ]


def rounded(measure):
    return lambda values: round_to_cents(measure(values))


@pytest.fixture
def landing(spark, tmp_path):
    folder = get_landing_folder(spark, str(tmp_path / "landing"))
    write_landing_file(
        folder,
        DAY,
        *(
            f"T,{bank_id},C,,{x},{DAY},"
            for bank_id, amounts in banks().items()
            for x in amounts
        ),
    )
    return folder


def test_reconciliation_volumes_match_exact_totals(spark, warehouse, landing):
    bank_file_date_expr = "date_add(file_date, int(substring(bank_id, 2))) AS file_date"
    records_df = feed.parse_feed(
        landing.read().selectExpr("* EXCEPT (file_date)", bank_file_date_expr)
    )
    volumes = collect_sorted_rows(
        feed.reconcile(records_df, warehouse.read(DAILY_BANK_AGGREGATES)),
        "file_date",
        "volume",
    )
    assert [volume for _, volume in volumes] == [
        total for _, total in compute_expected_rows(rounded(sum))
    ]


def test_streaming_aggregates_preserve_precision_across_runs(warehouse, landing):
    for job in (feed_streams.keep_live_totals, feed_streams.publish_closed_days):
        job(landing.watch(), warehouse).awaitTermination()
    write_landing_file(
        landing, DAY + timedelta(2), f"T,B08,C,,0.0000{TINY_FRACTION_DIGITS},{DAY},"
    )
    live_df = warehouse.read(feed_streams.LIVE_DAILY_AGGREGATES)
    columns = [f"{measure}_transaction_value" for measure in ("avg", "min", "max")]
    expected = compute_expected_rows(*map(rounded, (sum, statistics.mean, min, max)))
    assert collect_sorted_rows(live_df, "bank_id", "total_volume", *columns) == expected
    expected_with_late_row = sorted(
        (dict(compute_expected_rows(rounded(sum))) | {"B08": Decimal("0.01")}).items()
    )
    for job, table in (
        (feed_streams.keep_live_totals, feed_streams.LIVE_DAILY_AGGREGATES),
        (feed_streams.publish_closed_days, feed_streams.FINALIZED_DAILY_AGGREGATES),
    ):
        job(landing.watch(), warehouse).awaitTermination()
        assert (
            collect_sorted_rows(warehouse.read(table), "bank_id", "total_volume")
            == expected_with_late_row
        )


def test_cleaning_rounds_and_validates_at_full_precision(spark):
    amounts = [
        "2.665" + "0" * 40 + "1",
        "2674" + "9" * 40 + "E-43",
        "1000000." + "0" * 40 + "1",
    ]
    cleaned_df = cleaning.clean_transactions(
        make_raw_transactions(spark, *({"amount": amount} for amount in amounts)), NOW
    )
    assert collect_sorted_rows(cleaned_df, "amount") == [(Decimal("2.67"),)] * 2
