"""Tests for parsing, rounding and statistics, using Python's exact arithmetic as a reference."""

import random
import statistics
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, grades, parsing
from tallyhouse.functions.moments import Moments
from tallyhouse.functions.money import HALF_EVEN, HALF_UP, format_money, divide_rounded
from tallyhouse.periods import ALL_TIME, Period
from tests.support import collect_sorted_rows

ROUNDING_MODES = {HALF_EVEN: ROUND_HALF_EVEN, HALF_UP: ROUND_HALF_UP}


def evaluate_column(spark, column, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    return [value for _, value in collect_sorted_rows(df.select("position", column))]


def reference_round(value, rounding, scale=2, root=False):
    with localcontext(prec=80):
        unrounded = Decimal(value.numerator) / value.denominator
        return (unrounded.sqrt() if root else unrounded).quantize(
            Decimal(10) ** -scale, ROUNDING_MODES[rounding]
        )


def test_whitespace_matches_unicode_definition():
    separators = {
        chr(c) for c in range(sys.maxunicode) if unicodedata.category(chr(c))[0] == "Z"
    }
    assert set(parsing.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_trim_whitespace(spark):
    texts = ["", "a", " a b ", "~", "é", "\x1fa\x00", parsing.WHITE_SPACE]
    texts += [
        text for space in parsing.WHITE_SPACE for text in (f"{space}a", f"a{space}")
    ]
    expected = [text.strip(parsing.WHITE_SPACE) for text in texts]
    assert evaluate_column(spark, parsing.trim_whitespace("x"), [*texts, None]) == [
        *expected,
        None,
    ]


def test_parse_amount(spark):
    valid = [
        "1.50",
        "+7",
        "7.",
        ".5",
        "-0.001",
        "1.25e3",
        "125E-2",
        "0" * 60 + "3",
        "0e999",
    ]
    invalid = [
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "inf",
        "12d",
        "1,000",
        "0x10",
        "1.50\n",
        "1 000",
        None,
    ]
    parsed = evaluate_column(spark, parsing.parse_amount("x"), valid + invalid)
    assert parsed == [*map(Decimal, valid), *[None] * len(invalid)]


def test_parse_amount_clamps_extreme_values(spark):
    texts = ["1e99999999999", "-1e400", "9" * 500, "1e-99999999", "-1e-99999999"]
    ceiling = parsing.AMOUNT_CEILING
    expected = [ceiling, -ceiling, ceiling, Decimal("1e-24"), 0]
    assert evaluate_column(spark, parsing.parse_amount("x"), texts) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid = [
        "2024-02-29",
        "2025-03-09 02:30:00",
        "2025-11-02T01:30:00",
        "1969-12-31 23:59:59",
    ]
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-9-1",
        "2025-09-01 23:59:60",
        "2025-09-01 12:00",
        "",
    ]
    timestamps = [datetime.fromisoformat(text).replace(tzinfo=UTC) for text in valid]
    parsed = evaluate_column(spark, parsing.parse_timestamp("x"), valid + invalid)
    assert parsed == timestamps + [None] * len(invalid)
    days = evaluate_column(spark, calendar.utc_day("x"), timestamps, "timestamp")
    assert days == [timestamp.date() for timestamp in timestamps]


def test_calendar_attributes_match_python(spark):
    period = Period(date(2020, 12, 20), date(2029, 1, 10))
    attributes = calendar.calendar_attributes("day") | {
        "week": calendar.sunday_week_of_year("day")
    }
    calendar_df = period.calendar(spark, "day").withColumns(attributes)
    columns = ("day", "day_of_week", "day_name", "month_name", "week_number", "week")
    assert collect_sorted_rows(calendar_df, *columns) == [
        (
            day,
            day.isoweekday(),
            f"{day:%A}",
            f"{day:%B}",
            day.isocalendar().week,
            int(f"{day:%U}"),
        )
        for day in period.days()
    ]


def test_period_arithmetic_and_validation():
    assert Period.month(2025, 9).a_month_earlier() == Period.month(2025, 8)
    previous_period = Period.parse("2025-03-30", "2025-05-11").a_month_earlier()
    assert previous_period == Period.parse("2025-02-28", "2025-04-11")
    assert len(Period.trailing(date(2025, 9, 30), 7).days()) == 8
    assert Period.month(2024, 2).last == date(2024, 2, 29)
    assert Period.parse("2024-11-30", "2025-01-01").month_keys() == {
        202411,
        202412,
        202501,
    }
    assert ALL_TIME.widened(30, 30) == ALL_TIME
    with pytest.raises(ValueError):
        Period.parse("2025-01-02", "2025-01-01")


@pytest.mark.parametrize("rounding", ROUNDING_MODES)
def test_quotients_are_rounded_only_once(spark, rounding):
    count = 1_000_000_000_000
    totals = [
        Decimal(midpoint) * count + delta
        for midpoint in ("0.125", "0.135", "-0.125")
        for delta in (-1, 0, 1)
    ]
    expected = [reference_round(Fraction(total) / count, rounding) for total in totals]
    assert (
        evaluate_column(
            spark, divide_rounded("x", f"{count}L", rounding), totals, "decimal(35,2)"
        )
        == expected
    )


def test_format_money(spark):
    amounts = [Decimal("1234567.50"), Decimal("-0.01"), Decimal(0), None]
    expected = ["1,234,567.50", "-0.01", "0.00", None]
    assert (
        evaluate_column(spark, format_money("x"), amounts, "decimal(25,2)") == expected
    )


def test_quality_levels(spark):
    scores = [*map(Decimal, ["95", "94.99", "85", "75", "74.99"]), None]
    levels = ["EXCELLENT", "GOOD", "GOOD", "ACCEPTABLE", "POOR", "POOR"]
    assert (
        evaluate_column(spark, grades.quality_level("x"), scores, "decimal(5,2)")
        == levels
    )


@pytest.mark.parametrize("sample", [True, False])
@pytest.mark.parametrize("rounding", ROUNDING_MODES)
def test_moments_are_exact_for_groups_with_many_ties(spark, sample, rounding):
    rng = random.Random(5)
    groups = [
        [Decimal(base + rng.randrange(6)) / 100 for _ in range(rng.randint(2, 5))]
        for base in (0, -300, 10**14)
        for _ in range(150)
    ]
    rows = [(group_id, x) for group_id, group in enumerate(groups) for x in group]
    moments = Moments("x", sample)
    df = spark.createDataFrame(rows, "number int, x decimal(15,2)")
    result_df = df.withColumns(moments.over(Window.partitionBy("number"))).select(
        "number",
        "x",
        moments.rounded_mean(rounding),
        moments.rounded_deviation(rounding),
        moments.rounded_z_score(rounding, 1),
        F.array(*map(moments.beyond, (1, 1.5, 2))),
    )
    for group_id, x, *actual_stats in result_df.collect():
        values = list(map(Fraction, groups[group_id]))
        mean = statistics.mean(values)
        variance = (statistics.variance if sample else statistics.pvariance)(values)
        squared_deviation = (Fraction(x) - mean) ** 2
        assert actual_stats == [
            reference_round(mean, rounding),
            reference_round(variance, rounding, root=True),
            (
                reference_round(squared_deviation / variance, rounding, 1, root=True)
                if variance
                else None
            ),
            [squared_deviation > Fraction(k) ** 2 * variance for k in (1, 1.5, 2)],
        ]


def test_moments_of_a_trillion_rows_do_not_overflow(spark):
    n, mean, stddev = 10**12, 50_000_000, 10_000_000
    sums = (n, Decimal(n * mean), Decimal(n * (mean**2 + stddev**2)))
    rows = [(Decimal(x), *sums) for x in (799_999, 800_001)]
    schema = (
        "x decimal(15,2), n long, sum_units decimal(35,0), sum_squares decimal(38,0)"
    )
    moments = Moments("x", sample=True)
    result_df = spark.createDataFrame(rows, schema).select(
        moments.beyond(3).alias("beyond"),
        moments.rounded_deviation(HALF_EVEN).alias("deviation"),
    )
    assert collect_sorted_rows(result_df) == [(False, 100_000), (True, 100_000)]
