"""Core marts: the two dimensions, the per-booking rollups and the booking fact.

Payments and reviews are collapsed to one row per ``booking_id`` *before*
they meet the bookings, so a booking with two payments and two reviews still
yields exactly one fact row (no fan-out).  Both rollups are partial/final hash
aggregates, so a hot booking key (or the NULL key of orphaned rows) is
combined map-side before the shuffle.  The rollups come out hash-partitioned
on ``booking_id``, which the two left joins of the fact reuse: only the
bookings side needs an exchange of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.functions.measures import as_date, days_between, money, money_sum

FACT_COLUMNS = [
    "booking_id",
    "customer_id",
    "adventure_id",
    "booking_date",
    "trip_date",
    "status",
    "num_travelers",
    "total_paid_usd",
    "payment_count",
    "last_payment_date",
    "has_refund",
    "avg_rating",
    "review_count",
    "latest_review_date",
]

BOOKING_COLUMNS = FACT_COLUMNS[:7]


def dim_customers(stg_customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every staged customer row plus ``customer_tenure_days``: signed days from signup to ``as_of``.

    ``as_of`` defaults to the current date, resolved once per query.  A signup
    after ``as_of`` gives a negative tenure; nothing is clamped.
    """
    return stg_customers.withColumn("customer_tenure_days", days_between("signup_date", as_date(as_of)))


def dim_adventures(stg_adventures: DataFrame) -> DataFrame:
    """The staged catalogue unchanged, inactive adventures included."""
    return stg_adventures.select(
        "adventure_id",
        "adventure_name",
        "category",
        "difficulty",
        "price_usd",
        "duration_days",
        "location",
        "is_active",
    )


def payment_agg(stg_payments: DataFrame) -> DataFrame:
    """Per booking key: total paid, number of payment rows, last payment date, any refund.

    Every row counts whatever its status: refunded and failed attempts and
    re-delivered copies add to the total, as the published revenue does.
    ``has_refund`` compares the status exactly ('REFUNDED' is not a refund).
    """
    return stg_payments.groupBy("booking_id").agg(
        money_sum("amount_usd").alias("total_paid_usd"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_date").alias("last_payment_date"),
        F.bool_or(F.col("payment_status") == F.lit("refunded")).alias("has_refund"),
    )


def int_reviews_agg(stg_reviews: DataFrame) -> DataFrame:
    """Per booking key: mean of the non-NULL ratings, number of review rows, latest review date.

    ``review_count`` counts rows, so a review with a NULL rating still carries
    weight in the review-weighted ratings of the reports.
    """
    return stg_reviews.groupBy("booking_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.max("review_date").alias("latest_review_date"),
    )


def int_bookings_with_payments(stg_bookings: DataFrame, payments_by_booking: DataFrame) -> DataFrame:
    """Each staged booking row with its booking's payment totals; unpaid bookings get 0.00, 0, NULL, false."""
    totals = payments_by_booking.where(F.col("booking_id").isNotNull())
    joined = stg_bookings.join(totals, "booking_id", "left")
    return joined.select(
        *BOOKING_COLUMNS,
        F.coalesce(F.col("total_paid_usd"), money(F.lit(0))).alias("total_paid_usd"),
        F.coalesce(F.col("payment_count"), F.lit(0).cast("long")).alias("payment_count"),
        F.col("last_payment_date"),
        F.coalesce(F.col("has_refund"), F.lit(False)).alias("has_refund"),
    )


def fct_bookings(bookings_with_payments: DataFrame, reviews_by_booking: DataFrame) -> DataFrame:
    """The booking fact: payment totals plus the review summary, one row per staged booking row.

    Unreviewed bookings keep ``avg_rating``, ``review_count`` and
    ``latest_review_date`` NULL (``review_count`` is not defaulted to 0).
    """
    reviews = reviews_by_booking.where(F.col("booking_id").isNotNull())
    return bookings_with_payments.join(reviews, "booking_id", "left").select(*FACT_COLUMNS)


def build_fact(stg_bookings: DataFrame, stg_payments: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Staged bookings, payments and reviews to the booking fact."""
    return fct_bookings(
        int_bookings_with_payments(stg_bookings, payment_agg(stg_payments)),
        int_reviews_agg(stg_reviews),
    )
