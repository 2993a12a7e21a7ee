"""Stored tables of which an update rewrites only the key ranges it touches.

The table is split by ranges of an integer key, so that it has more parts as it
grows while each stays as large as before.  New records have neighbouring
keys, and changes mostly concern recent ones, so a batch touches few ranges.

An update writes the touched ranges into a new folder and then adds one small record
that names the folder and the ranges.  The latest record of a range says
where it lies.  An update that stops before its record is written has
changed nothing and is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.sources.storage import append_record, new_version, read_records

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyRangeTable:
    """A table at ``location`` in ranges of ``span`` keys; one writer at a time."""

    LOG_SCHEMA = "version string, ranges array<long>"

    def __init__(self, spark: SparkSession, location: str, key: str, span: int = 1_000_000):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = key
        self.span = span

    def _range(self) -> Column:
        return F.floor(F.col(self.key) / self.span).cast("long")

    def folders(self) -> dict[int, str]:
        """The folder that holds each range now."""
        log = read_records(self.spark, f"{self.location}/_log", self.LOG_SCHEMA)
        if log is None:
            return {}
        latest = log.select("version", F.explode("ranges").alias("at")).groupBy("at").agg(F.max("version").alias("version"))
        return {r["at"]: f"{self.location}/v-{r['version']}/key_range={r['at']}" for r in latest.collect()}

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*folders) if folders else None

    def current(self) -> DataFrame | None:
        """All rows, or None before the first update."""
        return self._read(sorted(self.folders().values()))

    def update(self, batch: DataFrame, merge: Merge) -> DataFrame | None:
        """Replace the rows of the touched ranges by ``merge(stored rows, batch)``; return the table.

        ``merge`` keeps every key it is given.  Rows without a key are left out.
        """
        batch = batch.where(F.col(self.key).isNotNull())
        touched = sorted(r["at"] for r in batch.select(self._range().alias("at")).distinct().collect())
        if touched:
            held = self.folders()
            merged = merge(self._read([held[at] for at in touched if at in held]), batch)
            version = new_version()
            ranged = merged.withColumn("key_range", self._range()).hint("rebalance", "key_range")
            ranged.write.partitionBy("key_range").parquet(f"{self.location}/v-{version}")
            append_record(self.spark, f"{self.location}/_log", {"version": version, "ranges": touched})
        return self.current()
