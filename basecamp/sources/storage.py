"""Where outputs and checkpoints live.

Outputs default to a ``basecamp`` folder under the session's warehouse
directory, the shared location Spark already uses for managed tables.
Lineage checkpoints go to the folder the session names for checkpoints; only
when none is set is one placed under the warehouse directory.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder published outputs go to: ``root`` if given, else ``<warehouse>/basecamp``."""
    return (root or f"{warehouse_dir(spark)}/basecamp").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse directory only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return (spark.sparkContext.getCheckpointDir() or target).rstrip("/")


def new_version() -> str:
    """A sortable, unique version label for one write."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def append_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Add one small JSON record as its own file in ``folder``, visible only once complete.

    Used for run journals and version logs: a handful of bytes per event,
    written with the cluster's file system client rather than a Spark job.
    The record is written under a hidden name and renamed into place, so a
    reader never sees a partial record.
    """
    name = f"{new_version()}.json"
    jvm, final, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    temporary = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_{name}.tmp")
    stream = fs.create(temporary, False)
    try:
        stream.write(bytearray((json.dumps(record, default=str) + "\n").encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temporary, final):
        raise OSError(f"could not publish record {final}")


def read_records(spark: SparkSession, folder: str, schema: str):
    """All records appended to ``folder`` as a DataFrame with ``schema`` (None when there are none)."""
    if not hadoop_path_exists(spark, folder):
        return None
    return spark.read.schema(schema).json(f"{folder.rstrip('/')}/*.json")


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist), from one listing call."""
    _, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
