"""Synthetic raw data with the business's rules, at any size.

Each generator starts from ``spark.range`` ids and derives every value from
keyed hash draws (``basecamp.functions.draws``), so the same parameters give
the same rows whatever the partitioning, and generation scales out by id
range.  Values are invented: the word lists and trip templates below are
this project's own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.functions.draws import choice, date_between, uniform, uniform_int, weighted_choice
from basecamp.functions.ranking import dense_rank_desc

# Invented given names and family names for generated customers.
FIRST_NAMES = [
    "Aria", "Bastian", "Camila", "Dario", "Elif", "Felix", "Greta", "Hugo", "Ines", "Jonas",
    "Kira", "Lars", "Maya", "Nico", "Olga", "Pablo", "Quinn", "Rosa", "Sami", "Tara",
]
LAST_NAMES = [
    "Ashford", "Brennan", "Castell", "Duarte", "Eklund", "Fairbairn", "Galloway", "Hartmann",
    "Iversen", "Jovanovic", "Kowal", "Lindqvist", "Moreau", "Nakamura", "Okafor", "Pereira",
]
# Home countries of generated customers.
COUNTRIES = [
    "United States", "Canada", "Mexico", "Germany", "France", "Spain", "Italy",
    "Netherlands", "Japan", "Australia", "Brazil", "India",
]
# Trip templates: name, category, difficulty, price per traveller, days, location.
ADVENTURE_TEMPLATES = [
    ("Fjord Ridge Trek", "Hiking", "Hard", "2150.00", 8, "Norway"),
    ("Lagoon Paddle Week", "Kayaking", "Easy", "720.00", 4, "Croatia"),
    ("Granite Wall Camp", "Climbing", "Hard", "1890.00", 6, "United States"),
    ("Vineyard Valley Ride", "Cycling", "Medium", "1180.00", 5, "France"),
    ("Coral Reef Discovery", "Diving", "Medium", "1640.00", 6, "Egypt"),
    ("Canyon Whitewater Run", "Rafting", "Hard", "980.00", 3, "Peru"),
    ("Powder Bowl Tour", "Skiing", "Medium", "2380.00", 7, "Canada"),
    ("Savanna Tracking Safari", "Wildlife", "Easy", "2940.00", 9, "Tanzania"),
    ("Highland Loop Hike", "Hiking", "Medium", "860.00", 5, "Scotland"),
    ("Island Hopping Paddle", "Kayaking", "Medium", "1320.00", 6, "Greece"),
    ("Volcano Rim Ascent", "Climbing", "Medium", "1450.00", 4, "Ecuador"),
    ("Coastal Road Cycle", "Cycling", "Easy", "640.00", 3, "Portugal"),
]
BOOKING_STATUS_MIX = [("completed", 55), ("confirmed", 25), ("cancelled", 20)]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer"]
RATING_WEIGHTS = [(5, 45), (4, 30), (3, 15), (2, 7), (1, 3)]
# Review sentence per star rating, from 1 to 5 stars.
REVIEW_TEXTS = [
    "Disappointing trip, we would not book again.",
    "Some good moments, but the organisation let us down.",
    "A decent trip with a few rough edges.",
    "Great guides and well run, we enjoyed it.",
    "Outstanding from start to finish, the trip of a lifetime.",
]

SIGNUP_START, SIGNUP_END = dt.date(2022, 1, 1), dt.date(2025, 6, 30)
BOOKING_START, BOOKING_END = dt.date(2023, 1, 1), dt.date(2025, 6, 1)


def gen_customers(spark: SparkSession, n: int = 25, seed: int = 42) -> DataFrame:
    """``n`` customers with ids 1..n, names, ``first.last<id>@example.com`` e-mails, signups and countries."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    cid = F.col("customer_id")
    named = ids.select(
        "customer_id",
        choice(seed, "first_name", cid, FIRST_NAMES).alias("first_name"),
        choice(seed, "last_name", cid, LAST_NAMES).alias("last_name"),
        date_between(seed, "signup_date", cid, SIGNUP_START, SIGNUP_END).alias("signup_date"),
        choice(seed, "country", cid, COUNTRIES).alias("country"),
    )
    email = F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), cid.cast("string"), F.lit("@example.com"))
    return named.select("customer_id", "first_name", "last_name", email.alias("email"), "signup_date", "country")


def gen_adventures(spark: SparkSession, n: int = 12) -> DataFrame:
    """``n`` catalogue rows cycling the templates; only the last adventure is inactive."""
    templates = F.array(
        *[
            F.struct(
                F.lit(name).alias("adventure_name"),
                F.lit(category).alias("category"),
                F.lit(difficulty).alias("difficulty"),
                F.lit(price).cast("decimal(10,2)").alias("price_usd"),
                F.lit(days).cast("int").alias("duration_days"),
                F.lit(location).alias("location"),
            )
            for name, category, difficulty, price, days, location in ADVENTURE_TEMPLATES
        ]
    )
    ids = spark.range(1, n + 1).select(F.col("id").alias("adventure_id"))
    picked = ids.select(
        "adventure_id",
        F.element_at(templates, (F.pmod(F.col("adventure_id") - 1, F.lit(len(ADVENTURE_TEMPLATES))) + 1).cast("int")).alias("t"),
    )
    return picked.select(
        "adventure_id",
        "t.adventure_name",
        "t.category",
        "t.difficulty",
        "t.price_usd",
        "t.duration_days",
        "t.location",
        (F.col("adventure_id") != F.lit(n)).alias("is_active"),
    )


def gen_bookings(spark: SparkSession, n_customers: int, adventures: DataFrame, n: int = 90, seed: int = 42) -> DataFrame:
    """``n`` bookings over customers 1..n_customers and the given adventures, with the status mix.

    Adventures are numbered by id (a distributed dense rank, so the
    catalogue is never sorted in one task) and each booking draws a
    position; the join to the catalogue brings the price, a helper column
    for payments.
    """
    catalogue = dense_rank_desc(adventures.select("adventure_id", "price_usd"), "adventure_id", "_slot")
    n_adventures = adventures.select("adventure_id").distinct().count()
    bid = F.col("booking_id")
    drawn = spark.range(1, n + 1).select(F.col("id").alias("booking_id")).select(
        "booking_id",
        uniform_int(seed, "customer_id", bid, 1, n_customers).cast("long").alias("customer_id"),
        uniform_int(seed, "adventure", bid, 1, n_adventures).alias("_slot"),
        date_between(seed, "booking_date", bid, BOOKING_START, BOOKING_END).alias("booking_date"),
        weighted_choice(seed, "status", bid, BOOKING_STATUS_MIX).alias("status"),
        uniform_int(seed, "num_travelers", bid, 1, 4).alias("num_travelers"),
        uniform_int(seed, "lead_days", bid, 14, 120).alias("_lead"),
    )
    return drawn.join(catalogue, "_slot").select(
        "booking_id",
        "customer_id",
        "adventure_id",
        "booking_date",
        F.date_add("booking_date", F.col("_lead")).alias("trip_date"),
        "status",
        "num_travelers",
        "price_usd",
    )


def gen_payments(bookings: DataFrame, seed: int = 42) -> DataFrame:
    """0 to 2 payments per generated booking, by the deposit, balance and refund rules."""
    bid = F.col("booking_id")
    due = (F.col("price_usd") * F.col("num_travelers")).cast("decimal(12,2)")
    deposit = F.round(due * F.lit(0.3).cast("decimal(2,1)"), 2)
    refund = F.round(due * F.lit(0.25).cast("decimal(3,2)"), 2)

    def payment(amount, days, status):
        return F.struct(
            amount.cast("decimal(10,2)").alias("amount_usd"),
            F.date_add("booking_date", days).alias("payment_date"),
            F.lit(status).alias("payment_status"),
        )

    cancelled = F.col("status") == "cancelled"
    plan = (
        F.when(cancelled & (uniform(seed, "refund", bid) < 0.5), F.array())
        .when(cancelled, F.array(payment(refund, uniform_int(seed, "refund_days", bid, 1, 5), "refunded")))
        .when(
            uniform(seed, "deposit", bid) < 0.3,
            F.array(
                payment(deposit, F.lit(1), "paid"),
                payment(due - deposit, uniform_int(seed, "balance_days", bid, 10, 30), "paid"),
            ),
        )
        .otherwise(F.array(payment(due, uniform_int(seed, "full_days", bid, 1, 10), "paid")))
    )
    expanded = bookings.select("booking_id", F.posexplode(plan).alias("pos", "p"))
    payment_id = F.col("booking_id") * 2 + F.col("pos")
    return expanded.select(
        payment_id.alias("payment_id"),
        "booking_id",
        choice(seed, "payment_method", payment_id, PAYMENT_METHODS).alias("payment_method"),
        F.col("p.amount_usd").alias("amount_usd"),
        F.col("p.payment_date").alias("payment_date"),
        F.col("p.payment_status").alias("payment_status"),
    )


def gen_reviews(bookings: DataFrame, seed: int = 42) -> DataFrame:
    """One review for about 65% of completed bookings: weighted rating, matching text, 1..14 days after the trip."""
    bid = F.col("booking_id")
    reviewed = bookings.where((F.col("status") == "completed") & (uniform(seed, "reviewed", bid) < 0.65))
    rating = weighted_choice(seed, "rating", bid, RATING_WEIGHTS).cast("int")
    rated = reviewed.select("booking_id", "trip_date", rating.alias("rating"))
    return rated.select(
        F.col("booking_id").alias("review_id"),
        "booking_id",
        "rating",
        F.element_at(F.array(*[F.lit(t) for t in REVIEW_TEXTS]), F.col("rating")).alias("review_text"),
        F.date_add("trip_date", uniform_int(seed, "review_days", bid, 1, 14)).alias("review_date"),
    )


def generate_dataset(
    spark: SparkSession, n_customers: int, n_adventures: int, n_bookings: int, seed: int = 42
) -> dict[str, DataFrame]:
    """All five generated tables, keyed by raw input name; bookings without their helper column."""
    customers = gen_customers(spark, n_customers, seed)
    adventures = gen_adventures(spark, n_adventures)
    bookings = gen_bookings(spark, n_customers, adventures, n_bookings, seed)
    return {
        "customers": customers,
        "adventures": adventures,
        "bookings": bookings.drop("price_usd"),
        "payments": gen_payments(bookings, seed),
        "reviews": gen_reviews(bookings, seed),
    }
