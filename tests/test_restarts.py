"""Jobs that stop half-way end as if they had never stopped; settings do not change results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.functions.ranking import dense_rank_desc
from basecamp.operators import generate, identity
from basecamp.plans import build
from basecamp.sources import csv_files
from basecamp.sql_files import sql_text
from basecamp.streaming import jobs as streams
from basecamp.streaming import sinks
from tests.compare import assert_same_rows
from tests.fixtures import land


@pytest.mark.parametrize("stop", ["booking_contributions", "revenue_progress"])
def test_adventure_revenue_restarts_between_its_writes(spark, odd_dir, tmp_path, monkeypatch, stop):
    state = str(tmp_path / "state")

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop == "revenue_progress":
            patch.setattr(streams, "append_record", fail)
        else:
            write = sinks.EpochTable.write
            patch.setattr(sinks.EpochTable, "write", lambda self, *a: fail() if self.location.endswith(stop) else write(self, *a))
        with pytest.raises(RuntimeError, match="stopped"):
            streams.streaming_adventure_revenue(spark, odd_dir, state_dir=state)
    result = streams.streaming_adventure_revenue(spark, odd_dir, state_dir=state)
    assert_same_rows(result, odd_dir, sql_text("streaming_adventure_revenue"))


def test_superseded_refresh_is_not_resumed(spark, tmp_path):
    root = str(tmp_path / "root")
    old = land(generate.generate_dataset(spark, 20, 5, 40, seed=1), str(tmp_path / "old"))
    new = land(generate.generate_dataset(spark, 20, 5, 80, seed=2), str(tmp_path / "new"))
    with pytest.raises(build.RefreshStopped):
        build.full_refresh(spark, old, root, dt.date(2025, 1, 1), stop_after=4)
    build.full_refresh(spark, new, root, dt.date(2025, 1, 2))
    assert build.unfinished_run(spark, root) is None
    build.resume_refresh(spark, new, root)
    assert spark.table("marts.fct_bookings").count() == 80


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_rank_does_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(1_000_000).select(F.xxhash64("id").alias("v"))
        ranked = dense_rank_desc(values, "v", "place")
        total = ranked.agg(F.sum("place"), F.max("place"), F.count_distinct("place")).first()
        order = ranked.orderBy(F.desc("v")).limit(3).select("place").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(total) == (500_000_500_000, 1_000_000, 1_000_000)
    assert [r.place for r in order] == [1, 2, 3]


def test_long_chain_of_accounts_is_one_group(spark):
    # Each account shares one invented address with the one before and one with the one after it.
    rows = [(i, f"{j}@example.com") for i in range(1000) for j in (i, i + 1)]
    groups = identity.email_components(spark.createDataFrame(rows, "customer_id long, email string"))
    assert groups.select("cluster_id", "cluster_size").distinct().collect() == [(0, 1000)]


@pytest.mark.parametrize("row", ["1,2024-02-30,1.00", "1,2024-02-01,abc", "x,2024-02-01,1.00"])
def test_malformed_csv_fails_whatever_is_read(spark, tmp_path, row):
    (tmp_path / "rows.csv").write_text(f"id,day,amount\n2,2024-01-01,5.00\n{row}\n")
    schema = spark.createDataFrame([], "id long, day date, amount decimal(10,2)").schema
    df = csv_files.load_csv(spark, str(tmp_path / "rows.csv"), schema)
    for query in (df.select("id"), df.select("day"), df.groupBy().count()):
        with pytest.raises(Exception):
            query.collect()


def test_one_large_month_is_written_by_several_tasks(spark, tmp_path):
    # Made-up bookings, all of one month.
    tables = generate.generate_dataset(spark, 50, 10, 20_000, seed=3)
    tables["bookings"] = tables["bookings"].withColumn("booking_date", F.lit("2024-05-05").cast("date"))
    data = land(tables, str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        jobs.publish_fact_by_month(spark, data, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [f for _, _, names in os.walk(tmp_path / "out") for f in names if f.endswith(".parquet")]
    assert len(files) > 1
