"""Streaming plumbing: file sources, exactly-once sinks and runners.

Sinks are written from ``foreachBatch`` into one folder per micro-batch
(``epoch=<id>``) in overwrite mode.  If a batch is replayed after a failure,
it rewrites its own folder instead of appending twice, and the checkpoint
records which batches are done, so a stopped query that is started again
neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basecamp.sources.storage import append_record, hadoop_path_exists, list_folder_names, read_records


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-name glob."""
    if path.endswith(".parquet") and "/" in path:
        folder, name = path.rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that had arrived when it started."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class EpochTable:
    """Rows written per micro-batch into ``<location>/epoch=<id>``; replays overwrite their own folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.location}/epoch={epoch_id}")

    def exists(self) -> bool:
        return hadoop_path_exists(self.spark, self.location)

    def epochs(self) -> list[int]:
        """Batch numbers written so far, read from the folder listing (no Spark job)."""
        names = list_folder_names(self.spark, self.location)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("epoch="))

    def read(self, schema: T.StructType) -> DataFrame:
        """All rows written so far, with their ``epoch``."""
        if not self.exists():
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("epoch", T.LongType())]))
        rows = self.spark.read.parquet(self.location)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col("epoch").cast("long"))


class KeyedChangelog(EpochTable):
    """Changed rows of a keyed aggregate, one folder per micro-batch; the current value is the latest.

    Reading the current state would scan every batch ever written, so the
    state is compacted now and then into a snapshot (``<location>_snapshots``)
    recorded in a small log; reads take the latest snapshot plus the batches
    after it, and ``epoch`` partition pruning skips the older folders.
    """

    SNAPSHOT_LOG_SCHEMA = "upto long"

    def __init__(self, spark: SparkSession, location: str, key: str):
        super().__init__(spark, location)
        self.key = key
        self.snapshots = f"{self.location}_snapshots"

    def _latest_snapshot(self) -> int | None:
        log = read_records(self.spark, f"{self.snapshots}/_log", self.SNAPSHOT_LOG_SCHEMA)
        if log is None:
            return None
        return log.agg(F.max("upto")).first()[0]

    def current(self, schema: T.StructType, last: int | None = None) -> DataFrame:
        """Latest row per key (NULL keys form one group), without the epoch; with ``last``, as of that batch."""
        upto = self._latest_snapshot()
        rows = self.read(schema)
        if last is not None:
            rows = rows.where(F.col("epoch") <= F.lit(last))
        if upto is not None:
            base = self.spark.read.parquet(f"{self.snapshots}/upto={upto}").select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields], F.lit(upto).cast("long").alias("epoch")
            )
            rows = base.unionByName(rows.where(F.col("epoch") > F.lit(upto)))
        others = [f.name for f in schema.fields if f.name != self.key]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col("epoch")).alias("_v"))
        return latest.select(self.key, *[F.col(f"_v.{c}").alias(c) for c in others])

    def compact(self, schema: T.StructType, every: int = 20) -> None:
        """Snapshot the current state once ``every`` batches have arrived since the last snapshot."""
        written = self.epochs()
        if not written:
            return
        newest = written[-1]
        last = self._latest_snapshot()
        if newest is None or (last is not None and newest - last < every) or (last is None and newest + 1 < every):
            return
        state = self.current(schema)
        state.write.mode("overwrite").parquet(f"{self.snapshots}/upto={newest}")
        append_record(self.spark, f"{self.snapshots}/_log", {"upto": int(newest)})


def start_batches(
    df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> StreamingQuery:
    """Start an available-now query that hands every micro-batch to ``handler``."""
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )
