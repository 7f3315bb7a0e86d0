"""Date ranges used to filter rows in reports and jobs."""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. An omitted end is unbounded."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def parse(cls, first: str, last: str) -> Self:
        """Parse a period from two ``yyyy-MM-dd`` date strings."""
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def day(cls, day: date) -> Self:
        """Return the period covering a single day."""
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Self:
        """Return the period covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def of_months(cls, keys: Collection[int]) -> Self:
        """Return the period from the earliest to the latest of the given ``yyyyMM`` month keys."""
        first_month, last_month = (
            cls.month(*divmod(key, 100)) for key in (min(keys), max(keys))
        )
        return cls(first_month.first, last_month.last)

    @classmethod
    def trailing(cls, today: date, days: int) -> Self:
        """Return today and the preceding ``days`` days, so the "last 7 days" span eight dates."""
        return cls(today - timedelta(days), today)

    @classmethod
    def since(cls, today: date, days: int) -> Self:
        """Return the period starting ``days`` days before today, including future dates."""
        return cls(today - timedelta(days))

    @classmethod
    def spanned_by(cls, df: DataFrame, day: str = "transaction_date") -> Self | None:
        """Return the period from the min to the max date in ``df``, or None if it has no dates."""
        first, last = df.selectExpr(f"min({day})", f"max({day})").first()
        return cls(first, last) if first else None

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def widened(self, before: int = 0, after: int = 0) -> "Period":
        """Return this period extended by the given number of days at each end."""
        first = max(self.first.toordinal() - before, date.min.toordinal())
        last = min(self.last.toordinal() + after, date.max.toordinal())
        return Period(date.fromordinal(first), date.fromordinal(last))

    def a_month_earlier(self) -> "Period":
        """Return this period shifted back a calendar month, preserving a month-end end date."""
        first, last = (
            day.replace(day=1) - timedelta(1) for day in (self.first, self.last)
        )
        if self.last != self.whole_months().last:
            last = last.replace(day=min(self.last.day, last.day))
        return Period(first.replace(day=min(self.first.day, first.day)), last)

    def whole_months(self) -> "Period":
        """Return this period expanded to calendar month boundaries."""
        return Period(
            self.first.replace(day=1),
            Period.month(self.last.year, self.last.month).last,
        )

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def month_keys(self) -> set[int]:
        """Return the ``yyyyMM`` keys of the months that overlap the period."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return {month // 12 * 100 + month % 12 + 1 for month in range(first, last + 1)}

    def contains(self, day: str = "transaction_date") -> Column:
        """Build a range predicate on a date column, which Spark pushes down to the scan."""
        predicates = [f"{day} >= DATE '{self.first}'"] if self.first > date.min else []
        predicates += [f"{day} <= DATE '{self.last}'"] if self.last < date.max else []
        return F.expr(" AND ".join(predicates) or "true")

    def calendar(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Build a date spine with one row per day, for finding dates with no activity."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.selectExpr(
            f"date_add(DATE '{self.first}', int(id)) AS {date_col}"
        )


ALL_TIME = Period()


def month_key(day: date) -> int:
    """Return a date's month as a ``yyyyMM`` integer, such as 202509."""
    return day.year * 100 + day.month


def collect_distinct_dates(
    df: DataFrame, day: Column | str = "transaction_date"
) -> set[date]:
    """Collect the distinct non-null dates. The date range, not the row count, bounds the result."""
    return {value for (value,) in df.select(day).distinct().collect() if value}
