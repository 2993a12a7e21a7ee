"""Generated data follows the business rules, is exact in size and independent of partitioning."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basecamp.operators import generate
from tests.compare import normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_same_rows_whatever_the_partitioning(spark):
    base = generate.generate_dataset(spark, 50, 12, 300, seed=3)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = generate.generate_dataset(spark, 50, 12, 300, seed=3)
        for name in base:
            assert _rows(base[name]) == _rows(other[name].repartition(5)), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert _rows(generate.gen_customers(spark, 50, seed=4)) != _rows(base["customers"])


def test_customers(spark):
    rows = generate.gen_customers(spark, 500, seed=42).collect()
    assert sorted(r["customer_id"] for r in rows) == list(range(1, 501))
    for r in rows:
        assert r["email"] == f"{r['first_name'].lower()}.{r['last_name'].lower()}{r['customer_id']}@example.com"
        assert dt.date(2022, 1, 1) <= r["signup_date"] <= dt.date(2025, 6, 30)
        assert r["first_name"] in generate.FIRST_NAMES and r["country"] in generate.COUNTRIES


def test_adventures_cycle_templates(spark):
    rows = sorted(generate.gen_adventures(spark, 30).collect(), key=lambda r: r["adventure_id"])
    assert [r["adventure_id"] for r in rows] == list(range(1, 31))
    assert [r["is_active"] for r in rows] == [True] * 29 + [False]
    assert rows[12]["adventure_name"] == rows[0]["adventure_name"] == generate.ADVENTURE_TEMPLATES[0][0]


def test_bookings_status_mix_and_dates(spark):
    adventures = generate.gen_adventures(spark, 20)
    bookings = generate.gen_bookings(spark, 1000, adventures, 120_000, seed=42)
    stats = bookings.agg(
        F.count("*"),
        F.countDistinct("booking_id"),
        F.avg((F.col("status") == "completed").cast("double")),
        F.avg((F.col("status") == "confirmed").cast("double")),
        F.avg((F.col("status") == "cancelled").cast("double")),
        F.min(F.datediff("trip_date", "booking_date")),
        F.max(F.datediff("trip_date", "booking_date")),
        F.min("num_travelers"),
        F.max("num_travelers"),
        F.min("booking_date"),
        F.max("booking_date"),
        F.max("customer_id"),
    ).first()
    assert stats[0] == stats[1] == 120_000
    assert abs(stats[2] - 0.55) <= 0.01 and abs(stats[3] - 0.25) <= 0.01 and abs(stats[4] - 0.20) <= 0.01
    assert (stats[5], stats[6], stats[7], stats[8]) == (14, 120, 1, 4)
    assert stats[9] >= dt.date(2023, 1, 1) and stats[10] <= dt.date(2025, 6, 1) and stats[11] <= 1000


def test_payments_follow_the_rules(spark):
    adventures = generate.gen_adventures(spark, 12)
    bookings = generate.gen_bookings(spark, 100, adventures, 3000, seed=42)
    payments = generate.gen_payments(bookings, seed=42)
    assert payments.select("payment_id").distinct().count() == payments.count()
    per_booking = payments.groupBy("booking_id").agg(
        F.sum("amount_usd").alias("paid"), F.count("*").alias("n"), F.collect_set("payment_status").alias("s")
    )
    joined = bookings.join(per_booking, "booking_id", "left").collect()
    for r in joined:
        due = r["price_usd"] * r["num_travelers"]
        if r["status"] == "cancelled":
            assert r["n"] is None or (r["n"] == 1 and r["s"] == ["refunded"] and r["paid"] == (due * Decimal("0.25")).quantize(Decimal("0.01")))
        else:
            assert r["n"] in (1, 2) and r["s"] == ["paid"] and r["paid"] == due


def test_reviews_only_for_completed(spark):
    adventures = generate.gen_adventures(spark, 12)
    bookings = generate.gen_bookings(spark, 100, adventures, 5000, seed=42)
    reviews = generate.gen_reviews(bookings, seed=42)
    joined = reviews.join(bookings, "booking_id")
    assert joined.where(F.col("status") != "completed").count() == 0
    assert joined.where(F.col("review_id") != F.col("booking_id")).count() == 0
    assert joined.where(~F.datediff("review_date", "trip_date").between(1, 14)).count() == 0
    share = reviews.count() / bookings.where(F.col("status") == "completed").count()
    assert 0.6 < share < 0.7
    texts = reviews.groupBy("rating").agg(F.countDistinct("review_text").alias("n")).collect()
    assert all(r["n"] == 1 for r in texts)
