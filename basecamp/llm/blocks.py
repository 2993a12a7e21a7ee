"""Comparing all members of a bucket without gathering large buckets in one task.

A bucket of up to BLOCK members is one block.  A larger one is split into
blocks of about that size, and every two of its blocks meet in a task of their
own.  Tasks compare on arrays and give back counts and spanning links, never
all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def in_blocks(members: DataFrame, bucket: str, member: str, size: str) -> DataFrame:
    """``members`` with ``own``, ``low`` and ``high``: one row for each task that a member takes part in.

    ``size`` names the column with the number of members of the bucket.  Rows
    of one ``bucket``, ``low`` and ``high`` are compared; where the two differ,
    only members whose ``own`` block differs meet for the first time.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("long")
    placed = members.withColumn("own", F.pmod(F.xxhash64(member), blocks)).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return placed.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_other")


def spanning_links(adjacent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever ``adjacent`` (a symmetric boolean matrix) connects, one per member but the first of each group."""
    root = np.full(len(adjacent), -1)
    for start in range(len(adjacent)):
        if root[start] >= 0:
            continue
        root[start] = start
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(adjacent[front].any(axis=0) & (root < 0))
            root[front] = start
    linked = np.flatnonzero(root != np.arange(len(root)))
    return root[linked], linked
