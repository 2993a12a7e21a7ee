"""Exact global dense ranks without gathering the data into one partition.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in a single
task.  Here the distinct values are range-partitioned in rank order and
sorted within each partition; a row's position inside its partition comes
from ``monotonically_increasing_id``, whose documented layout puts the
partition id in the upper 31 bits and the row number within the partition
in the lower 33 (so it is consecutive within a partition), and
the number of values in all earlier partitions from a table with one row per
partition.  Both read the placed values from one checkpoint, because range
boundaries are sampled anew whenever a plan is evaluated again.  Only that table, whose size is the partition count, is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basecamp.sources.storage import checkpoint_dir

_ROW_BITS = 33


def dense_rank_desc(df: DataFrame, value: str, rank_name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank_name``: 1 + number of distinct non-NULL ``value`` values greater than this row's.

    Equal values share a rank and leave no gap; NULL values rank after all
    others, as ``dense_rank() OVER (ORDER BY value DESC)`` would place them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last()
    distinct = df.select(value).distinct()
    placed = (
        distinct.repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .select(
            value,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint()
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranks = placed.join(F.broadcast(offsets), "_part").select(
        F.col(value).alias("_value"), (F.col("_before") + F.col("_pos") + 1).cast("long").alias(rank_name)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "inner").drop("_value")
