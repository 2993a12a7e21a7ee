"""Versions of a record with the period in which each was valid.

A version starts with the first row that differs from the one before it and
lasts until the next version starts.  The start of each version is all that later batches
need: stored versions and newly landed rows are read as one
sequence, from which the versions follow anew.  Rows that are already
part of the history therefore change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CUSTOMER_VALUES = ("first_name", "last_name", "email", "signup_date", "country")


def merge_history(stored: DataFrame | None, rows: DataFrame, key: str, values: Sequence[str], order: str = "loaded_at") -> DataFrame:
    """``stored`` history brought up to date with ``rows``: ``key``, ``values``, ``valid_from``, ``valid_to``, ``is_current``.

    Rows of a key that agree in all ``values`` (NULL with NULL, texts exactly)
    and follow each other are one version; a return to earlier values is a new
    one.  Batches come in the order of their rows' ``order``; applying any of them
    again changes nothing.  Rows without a key or a time are left out.
    """
    landed = rows.select(key, *values, F.col(order).alias("valid_from")).where(F.col(key).isNotNull() & F.col(order).isNotNull())
    if stored is not None:
        landed = stored.select(*landed.columns).unionByName(landed)
    by_key = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*values)
    starts = landed.withColumn("_starts", ~F.lag(state).over(by_key).eqNullSafe(state)).where("_starts").drop("_starts")
    ended = starts.withColumn("valid_to", F.lead("valid_from").over(by_key))
    return ended.withColumn("is_current", F.col("valid_to").isNull())
