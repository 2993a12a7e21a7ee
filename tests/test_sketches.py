"""Approximate answers stay within their stated error of the exact, brute-force answers."""

import os

import pytest
from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.operators import generate
from basecamp.sources import csv_files


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_customers_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = {r["adventure_id"]: (r["approx_customers"], r["bookings"]) for r in jobs.approx_distinct_customers_per_adventure(spark, data_dir).collect()}
    exact = {
        r["adventure_id"]: (r["n"], r["rows"])
        for r in jobs.stg_bookings(spark, data_dir)
        .where(F.col("adventure_id").isNotNull())
        .groupBy("adventure_id")
        .agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("rows"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for key, (n, rows) in exact.items():
        estimate, bookings = approx[key]
        assert bookings == rows
        assert abs(estimate - n) <= (2 if n < 40 else 0.05 * n), (key, estimate, n)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_payment_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payments = jobs.stg_payments(spark, data_dir).where(F.col("amount_usd").isNotNull())
    amounts = {}
    for r in payments.select("payment_status", F.col("amount_usd").cast("double").alias("a")).collect():
        amounts.setdefault(r["payment_status"], []).append(r["a"])
    for r in jobs.approx_payment_quantiles(spark, data_dir).collect():
        values = sorted(amounts[r["payment_status"]])
        n = len(values)
        assert r["n"] == n
        for q, reported in ((0.5, r["p50_usd"]), (0.9, r["p90_usd"]), (0.99, r["p99_usd"])):
            rank = sum(1 for v in values if v <= reported)
            assert abs(rank - q * n) <= 0.01 * n + 1, (r["payment_status"], q, rank, n)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_frequent_adventures_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bookings = jobs.stg_bookings(spark, data_dir)
    total = bookings.count()
    exact = {r["adventure_id"]: r["count"] for r in bookings.where(F.col("adventure_id").isNotNull()).groupBy("adventure_id").count().collect()}
    found = {r["adventure_id"]: r["approx_bookings"] for r in jobs.frequent_adventures(spark, data_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= found.keys()
    assert all(exact[k] >= 0.005 * total for k in found)
    assert all(abs(found[k] - exact[k]) <= 0.001 * total for k in found)
    assert 7 in found


def test_seed_dataset_round_trip(spark, scratch_dir):
    tables = generate.generate_dataset(spark, 40, 12, 500, seed=11)
    for name, df in tables.items():
        path = os.path.join(scratch_dir, f"raw_{name}")
        csv_files.write_csv(df, path, df.columns)
        back = csv_files.load_csv(spark, path, df.schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name
