"""Small hand-made inputs for the edge cases of the models (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.schemas import RAW_SCHEMAS
from basecamp.sources.raw import RawInputs

D = dt.date
LOADED = dt.datetime(2025, 1, 2, 3, 4, 5)


def edge_inputs(spark: SparkSession) -> RawInputs:
    """Two payments and two reviews on one booking, a NULL rating, a revenue tie, an unbooked adventure."""
    customers = [
        (1, "Ana", "Lopez", "ana@example.com", D(2024, 1, 1), "Spain", LOADED),
        (2, "Ben", "Okoro", "ben@example.com", D(2024, 12, 31), "Nigeria", LOADED),
        (3, "Cy", "Park", "cy@example.com", D(2025, 1, 11), "Korea", LOADED),
    ]
    adventures = [
        (10, "Ridge Walk", "Hiking", "Easy", Decimal("100.00"), 3, "Chile", True),
        (20, "River Run", "Rafting", "Hard", Decimal("150.00"), 2, "Peru", True),
        (30, "Old Trail", "Hiking", "Medium", Decimal("10.50"), 1, "Chile", False),
        (40, "Sea Paddle", "Kayaking", "Easy", Decimal("80.00"), 2, "Fiji", True),
    ]
    bookings = [
        (100, 1, 10, D(2024, 3, 1), D(2024, 4, 1), "completed", 2, LOADED),
        (101, 1, 10, D(2024, 5, 1), D(2024, 6, 1), "completed", 1, LOADED),
        (102, 2, 20, D(2024, 6, 1), D(2024, 7, 1), "cancelled", 1, LOADED),
        (103, 2, 30, D(2024, 7, 1), D(2024, 8, 1), "completed", 1, LOADED),
        (104, 2, 30, D(2024, 8, 1), D(2025, 9, 1), "confirmed", 3, LOADED),
    ]
    payments = [
        (1, 100, "paypal", Decimal("30.00"), D(2024, 3, 2), "paid", LOADED),
        (2, 100, "paypal", Decimal("70.00"), D(2024, 3, 20), "paid", LOADED),
        (3, 101, "credit_card", Decimal("50.00"), D(2024, 5, 2), "paid", LOADED),
        (4, 102, "bank_transfer", Decimal("150.00"), D(2024, 6, 2), "refunded", LOADED),
        (5, 103, "paypal", Decimal("10.50"), D(2024, 7, 2), "paid", LOADED),
    ]
    reviews = [
        (1, 100, 5, "Great", D(2024, 4, 5), LOADED),
        (2, 100, 4, "Good", D(2024, 4, 6), LOADED),
        (3, 101, 1, "Bad", D(2024, 6, 3), LOADED),
        (4, 103, 4, "Fine", D(2024, 8, 3), LOADED),
        (5, 104, None, "Pending trip", D(2025, 9, 3), LOADED),
    ]
    tables = [customers, adventures, bookings, payments, reviews]
    names = ["customers", "adventures", "bookings", "payments", "reviews"]
    return RawInputs(*[spark.createDataFrame(rows, RAW_SCHEMAS[n]) for rows, n in zip(tables, names)])


def land(tables: dict[str, DataFrame], folder: str) -> str:
    """Write tables as a landing folder of ``raw_<name>.parquet`` data sets."""
    for name, df in tables.items():
        schema = RAW_SCHEMAS[name]
        if "loaded_at" in schema.fieldNames() and "loaded_at" not in df.columns:
            df = df.withColumn("loaded_at", F.lit(LOADED).cast("timestamp"))
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(os.path.join(folder, f"raw_{name}.parquet"))
    return folder
