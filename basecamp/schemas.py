"""Declared schemas of the five raw inputs and the enumerations checked on them.

Raw tables are read with these schemas instead of inferring them, which pins
column types and saves a pass over the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_ADVENTURES = T.StructType(
    [
        T.StructField("adventure_id", T.LongType()),
        T.StructField("adventure_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("price_usd", T.DecimalType(10, 2)),
        T.StructField("duration_days", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

RAW_BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("adventure_id", T.LongType()),
        T.StructField("booking_date", T.DateType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("num_travelers", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(10, 2)),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Declared raw inputs, by the short name callers use (customers, ...).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": RAW_CUSTOMERS,
    "adventures": RAW_ADVENTURES,
    "bookings": RAW_BOOKINGS,
    "payments": RAW_PAYMENTS,
    "reviews": RAW_REVIEWS,
}

RAW_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Business columns kept by staging, in output order (loaded_at is dropped).
STAGED_COLUMNS: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if f.name != "loaded_at"] for name, schema in RAW_SCHEMAS.items()
}

# Key column of each raw input (its first column).
KEY_COLUMNS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Accepted values of the enumerated columns; comparison is exact.
BOOKING_STATUSES = ("completed", "confirmed", "cancelled")
PAYMENT_STATUSES = ("paid", "refunded")
RATINGS = (1, 2, 3, 4, 5)

MONEY = T.DecimalType(38, 2)
