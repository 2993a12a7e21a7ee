"""The command line runs any job and writes its result."""

import os

import pytest

from basecamp import __main__ as cli
from basecamp import jobs
from tests.compare import normalise


def test_every_registered_style_job_is_available():
    names = cli.available_jobs()
    assert {"fct_bookings", "adventure_reporting", "full_refresh", "streaming_current_fact"} <= set(names)
    assert "models" not in names


def test_writes_a_job_result(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    assert cli.main(["monthly_booking_revenue", sf_small, "--output", out]) == 0
    written = normalise(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == normalise(tuple(r) for r in jobs.monthly_booking_revenue(spark, sf_small).collect())


def test_run_date_only_for_jobs_that_take_one(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "dims")
    assert cli.main(["dim_customers", sf_small, "--as-of", "2025-01-01", "--output", out]) == 0
    with pytest.raises(SystemExit):
        cli.main(["fct_bookings", sf_small, "--as-of", "2025-01-01"])
