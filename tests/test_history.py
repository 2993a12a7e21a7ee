"""Stored history and key-range tables: batches, repeats and small updates."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.operators.history import CUSTOMER_VALUES, merge_history
from basecamp.schemas import RAW_SCHEMAS
from basecamp.sources.key_ranges import KeyRangeTable
from basecamp.sources.raw import read_raw


def _merge(stored, rows):
    return merge_history(stored, rows, "customer_id", CUSTOMER_VALUES)


def test_any_batches_give_the_same_history(spark, odd_dir, scratch_dir):
    landed = read_raw(spark, odd_dir, "customers")
    whole = Counter(map(tuple, jobs.customer_history(spark, odd_dir).collect()))
    table = KeyRangeTable(spark, f"{scratch_dir}/history", "customer_id", span=500)
    at = F.unix_micros("loaded_at")
    marks = landed.select(F.percentile(at, F.array(F.lit(0.3), F.lit(0.9)))).first()[0]
    batches = [landed.where(at <= marks[0]), landed.where((at > marks[0]) & (at <= marks[1])), landed.where(at > marks[1])]
    for batch in (batches[0], batches[1], batches[1], batches[2], batches[0]):
        table.update(batch, _merge)
    assert Counter(map(tuple, table.current().collect())) == whole


def test_versions_of_one_customer(spark):
    """Made-up deliveries: a repeated row, a NULL, a return to earlier values."""
    day = [dt.datetime(2025, 1, d) for d in range(1, 7)]
    emails = ["a@example.com", "a@example.com", None, None, "a@example.com", "A@example.com"]
    rows = [(1, "Ana", "Lee", e, None, "Fiji", t) for e, t in zip(emails, day)]
    landed = spark.createDataFrame(rows + rows[:1], RAW_SCHEMAS["customers"])
    got = sorted((r.valid_from, r.valid_to, r.email, r.is_current) for r in _merge(None, landed).collect())
    assert got == [
        (day[0], day[2], "a@example.com", False), (day[2], day[4], None, False),
        (day[4], day[5], "a@example.com", False), (day[5], None, "A@example.com", True),
    ]


def test_a_small_batch_rewrites_only_its_ranges(spark, scratch_dir):
    def latest(stored, rows):
        return rows if stored is None else stored.join(rows, "id", "left_anti").unionByName(rows)

    table = KeyRangeTable(spark, f"{scratch_dir}/numbers", "id", span=100)
    assert table.current() is None
    table.update(spark.range(1000).withColumn("v", F.lit(0)), latest)
    before = table.folders()
    table.update(spark.createDataFrame([(950, 1), (1003, 1), (-1, 1), (None, 1)], "id long, v int"), latest)
    after = table.folders()
    assert {at for at in after if after[at] != before.get(at)} == {9, 10, -1} and len(before) == 10
    rows = {r.id: r.v for r in table.current().collect()}
    assert len(rows) == 1002 and {i for i, v in rows.items() if v == 1} == {950, 1003, -1}
    assert table.current().columns == ["id", "v"]
