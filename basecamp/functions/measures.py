"""Reusable ``Column`` builders.

They compile to ordinary Catalyst expressions, so they stay inside whole-stage
codegen and fold into the surrounding aggregate or projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from basecamp.schemas import MONEY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end`` (end minus start), as bigint."""
    return F.datediff(_col(end), _col(start)).cast("long")


def count_where(condition: Column) -> Column:
    """Rows for which ``condition`` is true; NULL conditions do not count. Never NULL."""
    return F.count(F.when(condition, F.lit(1)))


def money(c: ColumnOrName) -> Column:
    """Cast to the money type used by every total, ``decimal(38,2)``."""
    return _col(c).cast(MONEY)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of a money column, typed ``decimal(38,2)``; NULL when every input is NULL."""
    return F.sum(_col(c)).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Fractional division that gives NULL instead of failing when the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def weighted_mean(value_times_weight_sum: ColumnOrName, weight_sum: ColumnOrName) -> Column:
    """``sum(v * w) / sum(w)`` from the two sums, NULL when the weight sum is NULL or 0."""
    return ratio(value_times_weight_sum, weight_sum)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def as_date(value: dt.date | str | None) -> Column:
    """A run date as a literal, or today's date when none is given."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
