"""Staging: one typed projection per raw input.

Staging keeps the business columns of every raw row and fixes their types.
It never trims, changes case, fills, filters or removes duplicates: cleaning
decisions belong to the checks and reports, which see the data as delivered.
``loaded_at`` is dropped.  Casting an already typed column is removed by the
optimizer, so on typed Parquet these are pure column projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basecamp.schemas import RAW_SCHEMAS, STAGED_COLUMNS


def _stage(raw: DataFrame, name: str) -> DataFrame:
    types = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    return raw.select(*[raw[c].cast(types[c]).alias(c) for c in STAGED_COLUMNS[name]])


def stg_customers(raw: DataFrame) -> DataFrame:
    """Six customer columns; ``signup_date`` as a date."""
    return _stage(raw, "customers")


def stg_adventures(raw: DataFrame) -> DataFrame:
    """Eight catalogue columns; price as decimal(10,2), duration as int, ``is_active`` as boolean."""
    return _stage(raw, "adventures")


def stg_bookings(raw: DataFrame) -> DataFrame:
    """Seven booking columns; two dates and an integer party size."""
    return _stage(raw, "bookings")


def stg_payments(raw: DataFrame) -> DataFrame:
    """Six payment columns; amount as decimal(10,2), one date."""
    return _stage(raw, "payments")


def stg_reviews(raw: DataFrame) -> DataFrame:
    """Five review columns; rating as int, one date."""
    return _stage(raw, "reviews")


STAGING = {
    "customers": stg_customers,
    "adventures": stg_adventures,
    "bookings": stg_bookings,
    "payments": stg_payments,
    "reviews": stg_reviews,
}
