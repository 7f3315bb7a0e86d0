"""Calendar expressions. Dates and hours are in UTC, regardless of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time. For entry points only; other code takes it as an argument."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal."""
    return F.expr(f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Build an ``IN`` predicate on a date column that can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"{date_col} IN ({date_literals})" if dates else "false")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def day_name(date_col: str) -> Column:
    """Return the full English weekday name."""
    return F.date_format(date_col, "EEEE")


def month_name(date_col: str) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def iso_weekday(date_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({date_col}) + 1")


def is_weekend(date_col: str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.expr(f"weekday({date_col}) >= 5")


def sunday_week_of_year(date_col: str) -> Column:
    """Return the week of the year (0 to 53), with week 1 starting on the first Sunday."""
    return F.expr(f"int((dayofyear({date_col}) + 7 - dayofweek({date_col})) div 7)")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension columns used by dashboards, as a mapping for ``withColumns``."""
    return {
        "day_of_week": iso_weekday(date_col),
        "day_name": day_name(date_col),
        "month": F.month(date_col),
        "month_name": month_name(date_col),
        "quarter": F.expr(f"concat('Q', quarter({date_col}))"),
        "year": F.year(date_col),
        "week_number": F.weekofyear(date_col),
        "is_weekend": is_weekend(date_col),
    }
