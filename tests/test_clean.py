"""Cleaned marts pass every check, and are replaced all together or not at all."""

import pytest
from pyspark.sql import functions as F

from basecamp.operators.quality import DECLARED_CHECKS, Check
from basecamp.plans.clean import ChecksFailed, attach_release, clean_refresh
from basecamp.schemas import RAW_SCHEMAS
from tests.fixtures import LOADED, edge_inputs, land


def test_rejected_bookings_take_their_payments_and_reviews(spark, scratch_dir):
    """Made-up rows: booking 100 loses its customer, booking 103 has an unknown status, 102 odd spelling."""
    tables = edge_inputs(spark).as_dict()
    customer = F.when(F.col("booking_id") == 100, 999).otherwise(F.col("customer_id"))
    status = F.when(F.col("booking_id") == 103, "lost").when(F.col("booking_id") == 102, " Cancelled ").otherwise(F.col("status"))
    tables["bookings"] = tables["bookings"].withColumns({"customer_id": customer.cast("long"), "status": status})
    older = spark.createDataFrame([(101, 1, 10, None, None, "confirmed", 9, LOADED.replace(year=2020))], RAW_SCHEMAS["bookings"])
    tables["bookings"] = tables["bookings"].unionByName(older)
    fact = clean_refresh(spark, land(tables, f"{scratch_dir}/landed"), f"{scratch_dir}/out", "2025-01-01")
    assert {(r.booking_id, r.status, r.num_travelers) for r in fact.collect()} == {(101, "completed", 1), (102, "cancelled", 1), (104, "confirmed", 3)}
    rejected = {(r[0], *r.broken_checks) for t in ("bookings", "payments", "reviews") for r in spark.table(f"cleaned.rejected_{t}").collect()}
    lost = "booking_id relationships"
    assert rejected == {(100, "customer_id relationships"), (103, "status accepted_values"), (1, lost), (2, lost), (5, lost), (4, lost)}


def test_a_failing_check_replaces_no_mart(spark, odd_dir, sf_small, scratch_dir):
    clean_refresh(spark, odd_dir, scratch_dir, "2025-01-01")
    names = ("dim_customers", "dim_adventures", "fct_bookings", "customer_metrics", "adventure_reporting")
    before = {n: spark.table(f"marts.{n}").count() for n in names}
    # Bookings without a review have no rating, so this added check fails.
    strict = (*DECLARED_CHECKS, Check("core", "fct_bookings", "avg_rating", "not_null"))
    with pytest.raises(ChecksFailed, match="fct_bookings.avg_rating not_null"):
        clean_refresh(spark, sf_small, scratch_dir, "2025-01-01", strict)
    assert {n: spark.table(f"marts.{n}").count() for n in names} == before
    spark.sql("DROP TABLE marts.fct_bookings")
    assert set(attach_release(spark, scratch_dir)) == set(names)
    assert {n: spark.table(f"marts.{n}").count() for n in names} == before
