"""Exact lower percentiles read off per-value counts follow their definitions at the boundaries."""

import datetime as dt

from basecamp.operators import analytics
from basecamp.schemas import RAW_SCHEMAS


def _payments(spark, lags):
    # Made-up payments: one row per lag, loaded at noon UTC that many days after the payment date.
    base = dt.date(2024, 1, 1)
    rows = [
        (i, 1, "paypal", None, base, "paid", dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=lag))
        for i, lag in enumerate(lags)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["payments"])


def test_p99_is_smallest_lag_covering_99_percent(spark):
    # 99 rows with lag 0 and one with lag 50: 99% of rows do not exceed 0.
    report = analytics.late_arrival_report({"payments": _payments(spark, [0] * 99 + [50])}).first()
    assert (report["rows"], report["late_rows"], report["max_lag_days"], report["p99_lag_days"]) == (100, 1, 50, 0)
    # 98 rows with lag 0: 99% is reached only at lag 7.
    report = analytics.late_arrival_report({"payments": _payments(spark, [0] * 98 + [7, 50])}).first()
    assert report["p99_lag_days"] == 7


def test_lower_median_takes_the_smaller_middle_value(spark):
    counts = spark.createDataFrame([("Easy", 1, 2), ("Easy", 5, 2), ("Hard", 3, 1), ("Hard", 9, 2)], "g string, v int, _n long")
    out = {
        r["g"]: r["m"]
        for r in analytics.cumulative_counts(counts, ["g"], "v", "_n").groupBy("g").agg(analytics.lower_percentile("v", 1, 2).alias("m")).collect()
    }
    assert out == {"Easy": 1, "Hard": 9}
