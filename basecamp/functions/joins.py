"""Join helpers: hot NULL keys stay out of the shuffle, and partitions grow in number, not in size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_non_null(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """``left LEFT JOIN right USING (keys)``, with rows whose key is NULL kept aside.

    A NULL key never matches, yet in an outer join every such row is hashed to
    the same partition; when many rows lack the key, that one task would hold
    them all.  Those rows skip the join and get NULL right-hand columns.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    joined = left.where(has_keys).join(right, keys, "left")
    types = dict(right.dtypes)
    missing = [F.lit(None).cast(types[c]).alias(c) for c in right.columns if c not in keys]
    aside = left.where(~has_keys).select(*left.columns, *missing)
    return joined.unionByName(aside)


#: Bytes per partition, as Spark estimates them from the files and the columns read.
PARTITION_BYTES = 4 << 20


def partitions_for(df: DataFrame) -> int:
    """How many partitions to deal ``df`` into: the session's number, or more if they would exceed PARTITION_BYTES."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # Spark gives rows that come from no file an enormous size.
    known = size if size < 1 << 50 else 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), known // PARTITION_BYTES)
