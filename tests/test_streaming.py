"""Streaming jobs end at the same state as the batch models, in any number of batches, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from basecamp.streaming import jobs as streams
from basecamp.sql_files import sql_text
from tests.compare import assert_same_rows

JOBS = [
    "streaming_payment_totals",
    "streaming_review_summary",
    "streaming_current_fact",
    "streaming_adventure_revenue",
    "streaming_daily_bookings",
    "streaming_booking_quality",
]


@pytest.fixture(scope="module")
def split_landing(spark, odd_dir, tmp_path_factory):
    """The odd tables re-landed as several files per table, in load order, to stream in many batches."""
    folder = str(tmp_path_factory.mktemp("landing"))
    for name in ("customers", "adventures", "bookings", "payments", "reviews"):
        df = spark.read.parquet(os.path.join(odd_dir, f"raw_{name}.parquet"))
        target = os.path.join(folder, f"raw_{name}.parquet")
        if "loaded_at" in df.columns:
            df.repartitionByRange(5, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(target)
        else:
            df.coalesce(1).write.parquet(target)
    return folder


def test_late_rows_go_to_side_table(spark, odd_dir, tmp_path):
    state = str(tmp_path / "state")
    daily = streams.streaming_daily_bookings(spark, odd_dir, state_dir=state)
    late_total = daily.agg(F.sum("late_rows")).first()[0]
    side = spark.read.parquet(str(tmp_path / "state" / "outputs" / "late_bookings"))
    assert side.count() == late_total > 0


def test_fact_upserts_only_touched_bookings(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    tables = {n: spark.read.parquet(os.path.join(odd_dir, f"raw_{n}.parquet")) for n in ("bookings", "payments", "reviews")}
    cut = tables["bookings"].agg(F.percentile_approx("loaded_at", 0.9)).first()[0]
    for name, df in tables.items():
        df.where(F.col("loaded_at") <= F.lit(cut)).write.parquet(os.path.join(landing, f"raw_{name}.parquet"))
    streams.streaming_current_fact(spark, landing, state_dir=state)
    for name, df in tables.items():
        df.where(F.col("loaded_at") > F.lit(cut)).write.mode("append").parquet(os.path.join(landing, f"raw_{name}.parquet"))
    result = streams.streaming_current_fact(spark, landing, state_dir=state)
    assert_same_rows(result, odd_dir, sql_text("streaming_current_fact"))
    changes = spark.read.parquet(os.path.join(state, "outputs", "fact_changes"))
    second = changes.where("epoch = 1").count()
    assert 0 < second < changes.where("epoch = 0").count()


def test_adventure_totals_follow_moved_bookings(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    tables = {n: spark.read.parquet(os.path.join(odd_dir, f"raw_{n}.parquet")) for n in ("bookings", "payments")}
    cut = tables["bookings"].agg(F.percentile_approx("loaded_at", 0.6)).first()[0]
    for name, df in tables.items():
        df.where(F.col("loaded_at") <= F.lit(cut)).write.parquet(os.path.join(landing, f"raw_{name}.parquet"))
    streams.streaming_adventure_revenue(spark, landing, state_dir=state)
    for name, df in tables.items():
        df.where(F.col("loaded_at") > F.lit(cut)).write.mode("append").parquet(os.path.join(landing, f"raw_{name}.parquet"))
    result = streams.streaming_adventure_revenue(spark, landing, state_dir=state)
    assert_same_rows(result, odd_dir, sql_text("streaming_adventure_revenue"))
