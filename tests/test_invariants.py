"""Invariants: results do not depend on partitioning, and money reconciles on clean data."""

import datetime as dt
from decimal import Decimal

import pytest

from basecamp import jobs
from basecamp.operators import generate
from tests.compare import normalise
from tests.fixtures import land

CORE = ["fct_bookings", "customer_metrics", "adventure_reporting", "quality_report", "booking_cohort_retention"]


@pytest.mark.parametrize("name", CORE)
def test_same_result_for_any_partition_count(spark, odd_dir, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalise(tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_money_reconciles_on_clean_data(spark, tmp_path):
    landing = land(generate.generate_dataset(spark, 80, 12, 600, seed=5), str(tmp_path))
    totals = {r["measure"]: (r["total_usd"], r["delta_usd"]) for r in jobs.revenue_reconciliation(spark, landing).collect()}
    assert totals["staged_payments"][0] > 0
    assert all(delta == Decimal("0.00") for _, delta in totals.values()), totals
    assert jobs.fct_bookings(spark, landing).count() == jobs.stg_bookings(spark, landing).count() == 600
    checks = jobs.quality_report(spark, landing, as_of=dt.date(2025, 1, 1)).collect()
    assert all(r["passed"] for r in checks)
