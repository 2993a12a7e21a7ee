"""Data checks find what they must, and the 35-check report agrees with the individual checks."""

import datetime as dt

from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.operators import quality
from basecamp.plans.models import ModelSet
from basecamp.sources.raw import RawInputs


def test_report_has_the_declared_checks(spark, odd_dir):
    rows = jobs.quality_report(spark, odd_dir, as_of=dt.date(2025, 1, 1)).collect()
    assert len(rows) == 35 == len(quality.DECLARED_CHECKS)
    assert {r["check_name"] for r in rows} == {"unique", "not_null", "relationships", "accepted_values"}
    assert len({(r["model"], r["column_name"], r["check_name"]) for r in rows}) == 35


def test_report_matches_individual_checks(spark, odd_dir):
    m = ModelSet(RawInputs.from_folder(spark, odd_dir), dt.date(2025, 1, 1))
    report = {
        (r["model"], r["column_name"], r["check_name"]): (r["failures"], r["passed"])
        for r in jobs.quality_report(spark, odd_dir, as_of=dt.date(2025, 1, 1)).collect()
    }
    for check in quality.DECLARED_CHECKS:
        table = m.model(check.model)
        if check.kind == "unique":
            expected = quality.check_unique(table, check.column).count()
        elif check.kind == "not_null":
            expected = quality.check_not_null(table, check.column).count()
        elif check.kind == "accepted_values":
            expected = quality.check_accepted_values(table, check.column, check.values).count()
        else:
            expected = quality.check_relationships(table, check.column, m.model(check.parent), check.parent_column).count()
        assert report[(check.model, check.column, check.kind)] == (expected, expected == 0), check


def test_corrupted_bookings_are_caught(spark, sf_small):
    raw = RawInputs.from_folder(spark, sf_small)
    bookings = raw.bookings
    # Made-up corruptions of the generated bookings, one per check kind.
    repeated = bookings.unionByName(bookings.where(F.col("booking_id") % 97 == 0))
    assert quality.check_unique(repeated, "booking_id").count() > 0
    nulled = bookings.withColumn(
        "customer_id", F.when(F.col("booking_id") % 89 == 0, F.lit(None)).otherwise(F.col("customer_id"))
    )
    assert quality.check_not_null(nulled, "customer_id").where(F.col("booking_id") % 89 == 0).count() > 0
    assert quality.check_relationships(nulled.where(F.col("booking_id") % 89 == 0), "customer_id", raw.customers, "customer_id").count() == 0
    bad_status = bookings.withColumn(
        "status", F.when(F.col("booking_id") % 83 == 0, F.lit("Completed")).otherwise(F.col("status"))
    )
    values = {r["value"] for r in quality.check_accepted_values(bad_status, "status", ("completed", "confirmed", "cancelled")).collect()}
    assert "Completed" in values
    kept = bookings.where(F.col("booking_id") % 73 != 0)
    dropped_ids = {r[0] for r in bookings.where(F.col("booking_id") % 73 == 0).select("booking_id").collect()}
    orphans = quality.check_relationships(raw.payments, "booking_id", kept, "booking_id")
    assert dropped_ids & {r[0] for r in orphans.select("booking_id").collect()}


def test_null_status_passes_accepted_values(spark):
    # Made-up rows: a NULL status passes, a padded one fails.
    df = spark.createDataFrame([(1, None), (2, "completed "), (3, "cancelled")], "booking_id long, status string")
    rows = quality.check_accepted_values(df, "status", ("completed", "confirmed", "cancelled")).collect()
    assert [(r["value"], r["n_records"]) for r in rows] == [("completed ", 1)]
