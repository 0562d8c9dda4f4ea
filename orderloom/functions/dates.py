"""Helpers for reporting months, durations and load timestamps, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from orderloom.functions.rows import any_of
from orderloom.schemas import DAYS

# Group by this and format afterwards: dates are cheaper grouping keys than strings.
ORDER_MONTH = "trunc(order_created_date, 'month')"
COMPLETION_DAYS = "datediff(order_completion_date, order_created_date)"
# Sentinel value that sources use for an unknown birthday.
UNKNOWN_BIRTHDAY = "DATE '1900-01-01'"
# Placeholder period for orders with a null creation date.
UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_SECONDS_PER_DAY = 86_400


def period_of(date_expr: str) -> str:
    return f"date_format({date_expr}, 'yyyy-MM')"


def period_start(period: str) -> date:
    """Return the first day of a month given in yyyy-MM format."""
    return datetime.strptime(period, "%Y-%m").date()


def order_in_periods(periods: Iterable[str]) -> str:
    """Build a predicate for orders in the given months, using date ranges to allow Parquet predicate pushdown."""
    date_conditions = (
        (
            "IS NULL"
            if period == UNDATED
            else f"BETWEEN DATE '{period}-01' AND last_day(DATE '{period}-01')"
        )
        for period in periods
    )
    return any_of(
        ["false", *(f"order_created_date {condition}" for condition in date_conditions)]
    )


def median_days(days_expr: str) -> str:
    """Build an aggregate for the exact, interpolated median of integer day counts, ignoring nulls.

    Spark keeps one counter per distinct value and merges them map-side, so each group's aggregation
    state is bounded by the number of distinct day counts, regardless of the number of orders.
    """
    return f"CAST(percentile({days_expr}, 0.5) AS {DAYS.simpleString()})"


def utc_date(timestamp_expr: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / {_SECONDS_PER_DAY}) AS int))"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal with microsecond precision."""
    return f"TIMESTAMP '{as_utc(timestamp).isoformat(sep=' ')}'"


def date_literal(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime. Collecting a timestamp would return local time."""
    return _EPOCH + timedelta(microseconds=micros)
