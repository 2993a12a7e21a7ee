"""Latest-version tables from repeated deliveries.

Raw deliveries of a key arrive over time; the current table keeps, per key,
the row with the greatest ``loaded_at``.  The pick is an aggregate of
``max(struct(loaded_at, ...))``, which Spark sorts for but combines map-side,
so no key ever has to be gathered whole.  Merging is idempotent and order-free:
merging a batch twice, or the same rows split into any batches, gives the
same table as one pass over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` value, all columns kept."""
    others = [c for c in rows.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in rows.columns])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """Upsert ``batch`` into ``current`` by ``key``, keeping each key's latest row."""
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_versions(rows, key, order)
