"""Shared steps of the corpus operators: reading tables, folds, and groups that travel together.

Operators that must ask "where else does this occur?" deal the documents into
groups small enough for one task.  A group sends every distinct key it holds
once, however often the key occurs in it, to the key's owner; the owner
answers each group.  A key that is common to a third of the corpus therefore
costs one entry per group, never one per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of estimated input per group; a group is held by one task at a time.
GROUP_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column | str, modulus: int) -> Column:
    """The document's fold: CRC-32 of its id written as text, modulo ``modulus`` (NULL ids count as empty text)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % modulus


def group_count(df: DataFrame) -> int:
    """How many groups to deal ``df`` into: two per shuffle partition, more if they would exceed GROUP_BYTES."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    known = size if size < 1 << 60 else 0
    return max(2 * partitions, known // GROUP_BYTES)


def unused_name(columns: list[str], wish: str) -> str:
    """``wish``, with underscores in front until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with more columns at the end."""
    more = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return StructType([*df.schema.fields, *more.fields])


def texts_of(table: pa.Table | pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes; NULL counts as empty."""
    column = table.column(name)
    return [t or b"" for t in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]


def split_all(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts, one after the other, and the number of words of each text.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    words: list[bytes] = []
    counts = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.split()
        counts[i] = len(own)
        words += own
    return words, counts


def packed(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of numbers as one binary value each."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values, one after the other, and how many each value held."""
    values = column.to_pylist()
    sizes = np.array([len(v) for v in values], np.int64) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(values), dtype), sizes


def looked_up(words: list[list], known: dict, learn: Callable[[list], None]) -> list[list]:
    """What ``known`` holds for each word of each list; ``learn`` first adds the words it lacks."""
    found = [list(map(known.get, own)) for own in words]
    partly = [i for i, values in enumerate(found) if not all(values)]
    fresh = {w for i in partly for w, value in zip(words[i], found[i]) if value is None}
    if fresh:
        learn(list(fresh))
        for i in partly:
            found[i] = list(map(known.get, words[i]))
    return found


def joined(words: pa.Array, bounds: np.ndarray, values_of: Callable[[list], list[bytes]]) -> list[bytes]:
    """For each stretch of ``words`` between two ``bounds``, the values of its words, one after the other.

    ``values_of`` gets all distinct words at once, so a repeated word costs no look-up of its own.
    """
    numbered = words.dictionary_encode()
    values = pa.array(values_of(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(numbered.indices)
    starts = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)
    data = memoryview(values.buffers()[2] or b"")
    ends = starts[bounds].tolist()
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
