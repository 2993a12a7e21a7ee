"""Session settings sized to the data a run reads.

The fact and report jobs shuffle roughly their raw input once or twice, so
the shuffle partition count is derived from the input volume and a target
partition size that fits comfortably in executor memory; adaptive execution
then coalesces small partitions and splits skewed ones at run time.  Keyed
streaming state (one entry per booking) is kept in RocksDB so it can exceed
executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from basecamp.schemas import RAW_NAMES
from basecamp.sources.raw import raw_path

TARGET_PARTITION_BYTES = 256 << 20
MIN_SHUFFLE_PARTITIONS = 200
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def input_bytes(spark: SparkSession, data_dir: str) -> int:
    """Bytes of the five raw inputs in a landing folder, from the file system's summaries."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in RAW_NAMES:
        path = jvm.org.apache.hadoop.fs.Path(raw_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def scale_settings(total_input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a run over ``total_input_bytes`` of raw Parquet.

    Parquet expands several-fold once decoded, so shuffle partitions are sized
    for about three times the input, at ``target_partition_bytes`` each.
    """
    partitions = max(MIN_SHUFFLE_PARTITIONS, math.ceil(3 * total_input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }


def tune_session(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Apply ``scale_settings`` for the inputs in ``data_dir`` to the session; return what was set."""
    settings = scale_settings(input_bytes(spark, data_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
