"""Physical plans stay JVM-side, never pair rows blindly, and shuffle no more than the query needs."""

import re

import pytest

from basecamp import jobs
from basecamp.functions import joins
from basecamp.operators import quality

PLAN_JOBS = [
    "fct_bookings",
    "customer_bookings",
    "adventure_bookings",
    "customer_metrics",
    "adventure_reporting",
    "top_customers_by_spend",
    "category_revenue_ranking",
    "quality_report",
    "orphaned_rows_report",
    "revenue_reconciliation",
    "duplicate_delivery_report",
    "date_sanity_report",
    "late_arrival_report",
    "monthly_booking_revenue",
    "cancellation_rate_by_category",
    "repeat_customer_rate_by_country",
    "payment_method_mix",
    "refund_rate_by_adventure",
    "rating_distribution_by_adventure",
    "booking_cohort_retention",
    "lead_time_by_difficulty",
    "inactive_adventure_bookings",
    "status_transition_report",
    "approx_distinct_customers_per_adventure",
    "approx_payment_quantiles",
    "frequent_adventures",
    "payment_shortfall_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_cartesian_and_no_python_rows(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, (name, forbidden)


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_fact_shuffles_each_input_once(spark, sf_small, no_auto_broadcast):
    plan = _plan(jobs.fct_bookings(spark, sf_small))
    assert _hash_exchanges(plan) == 3
    assert plan.count("SortMergeJoin") == 2


def test_reports_aggregate_before_joining(spark, sf_small, no_auto_broadcast):
    plan = _plan(jobs.adventure_metrics(spark, sf_small))
    assert _hash_exchanges(plan) <= 5
    plan = _plan(jobs.customer_metrics(spark, sf_small))
    assert _hash_exchanges(plan) <= 5
    # The per-customer rollup is partial-aggregated before its shuffle.
    assert "partial_count(booking_id" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.monthly_booking_revenue(spark, sf_small))
    booking_scan = [line for line in plan.splitlines() if "raw_bookings.parquet" in line][0]
    assert "customer_id" not in booking_scan.split("ReadSchema")[1]


def test_incremental_step_pushes_the_load_window_into_the_scan(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    from basecamp.operators import staging
    from basecamp.sources.raw import RawInputs

    raw = RawInputs.from_folder(spark, sf_small)
    window = raw.payments.where((F.col("loaded_at") > F.lit("2024-01-01")) & (F.col("loaded_at") <= F.lit("2024-06-01")))
    plan = _plan(staging.stg_payments(window))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_customer_partition_is_split(spark):
    from pyspark.sql import functions as F

    from basecamp.operators import reporting
    from basecamp.operators.marts import FACT_COLUMNS

    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        # Made-up fact rows: customer 1 holds a third of all bookings.
        day = F.lit("2024-05-01").cast("date")
        fact = spark.range(30_000).select(
            F.col("id").alias("booking_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("customer_id"),
            F.lit(5).cast("long").alias("adventure_id"),
            day.alias("booking_date"),
            day.alias("trip_date"),
            F.lit("completed").alias("status"),
            F.lit(2).alias("num_travelers"),
            F.lit(10).cast("decimal(38,2)").alias("total_paid_usd"),
            F.lit(1).cast("long").alias("payment_count"),
            day.alias("last_payment_date"),
            F.lit(False).alias("has_refund"),
            F.lit(4.0).alias("avg_rating"),
            F.lit(1).cast("long").alias("review_count"),
            day.alias("latest_review_date"),
        ).select(*FACT_COLUMNS)
        dims = spark.range(1, 1200).select(
            F.col("id").alias("customer_id"),
            F.lit("A").alias("first_name"),
            F.lit("B").alias("last_name"),
            F.lit("a@example.com").alias("email"),
            day.alias("signup_date"),
            F.lit("Chile").alias("country"),
            F.lit(1).cast("long").alias("customer_tenure_days"),
        )
        pairs = reporting.customer_bookings(dims, fact)
        rows = pairs.collect()
        assert len(rows) == 30_000 + (1199 - 998)
        assert "SortMergeJoin(skew=true)" in _plan(pairs)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_checks_share_one_exchange_of_keys(spark, odd_dir):
    """All 35 checks over stored tables read each table once and exchange keys once."""
    models = jobs.models(spark, odd_dir, "2025-01-01")
    names = {c.model for c in quality.DECLARED_CHECKS}
    stored = {name: spark.createDataFrame([], models.model(name).schema) for name in names}
    plan = _plan(quality.check_failures(stored, quality.DECLARED_CHECKS))
    assert _hash_exchanges(plan) == 1 and len(re.findall(r"Exchange SinglePartition", plan)) <= 1
    assert "Join" not in plan and len(re.findall(r"Scan|LocalTable", plan)) <= len(names)


@pytest.mark.parametrize("job", [jobs.booking_cohort_retention, jobs.customer_value_by_cohort])
def test_cohorts_use_more_partitions_for_larger_tables(spark, sf_small, monkeypatch, job):
    monkeypatch.setattr(joins, "PARTITION_BYTES", 200)
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    by_customer = [int(n) for n in re.findall(r"hashpartitioning\(customer_id[^()]*, (\d+)\)", plan)]
    assert by_customer and min(by_customer) > int(spark.conf.get("spark.sql.shuffle.partitions"))

