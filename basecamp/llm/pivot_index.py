"""Near-duplicate embeddings through a permutation index over pivots.

A vector is described by the pivots nearest to it, in order of distance.
Vectors that are almost parallel see the pivots in almost the same order, so
they share several of their nearest ones.  The inverted lists are kept per
label and pair of pivots: a list holds the vectors that have both pivots among
their nearest, which is to say all that share at least two.  Only members of a
list are compared, exactly, and each pair counts in the first list it shares.

Pivots are a bounded sample of the vectors, kept apart from each other: in a
large group of near copies most pivots would otherwise be members, and their
order around each vector mere noise.  Every vector is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.functions.components import connected_components
from basecamp.llm.blocks import in_blocks, spanning_links
from basecamp.llm.tables import group_count
from basecamp.sources.storage import checkpoint_dir

COSINE = 0.98
#: Pivots a vector is described by.
NEAREST = 8
#: Pivots at most; below that their number follows twice the square root of the number of vectors.
PIVOTS = 4096
#: Cosine that two pivots stay below.
APART = 0.9
_PAIRS = np.array(list(combinations(range(NEAREST), 2)))


def _usable(column: pa.Array) -> list[np.ndarray | None]:
    """Each embedding as an array; None if it is NULL or zero or holds a NULL or an infinite or undefined number."""
    out = []
    for value in column.to_pylist():
        vector = np.array(value, np.float64) if value and None not in value else np.zeros(1)
        out.append(vector if np.isfinite(vector).all() and vector.any() else None)
    return out


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes, with a digest that copies under one label share."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        held = [v.tobytes() if v is not None and l is not None else None for v, l in zip(_usable(batch.column("embedding")), labels)]
        copies = [xxhash.xxh3_128_digest(repr(l).encode() + v) if v is not None else None for v, l in zip(held, labels)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(held, pa.binary()), pa.array(copies, pa.binary())],
            ["vec_id", "label", "vector", "copy"],
        )


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    near = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ pivots.T
    some = np.argpartition(-near, min(NEAREST, near.shape[1]) - 1, axis=1)[:, :NEAREST]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, axis=1), axis=1), axis=1)


def spread_out(vectors: np.ndarray, number: int) -> np.ndarray:
    """The first ``number`` of some unit vectors that are not close to one taken before."""
    taken = np.empty((min(number, len(vectors)), vectors.shape[1]))
    count = 0
    for vector in vectors:
        if count == len(taken):
            break
        if not count or (taken[:count] @ vector).max() < APART:
            taken[count] = vector
            count += 1
    return taken[:count]


def _compared(table: pa.Table) -> pa.Table:
    """Links of each member of some inverted lists, and links that span their groups."""
    numbers = {c: np.asarray(table.column(c)) for c in ("id", "copies", "own", "list", "second", "low", "high")}
    vectors, pivots = table.column("vector").to_pylist(), np.array(table.column("pivots").to_pylist())
    order = np.lexsort((numbers["high"], numbers["low"], numbers["list"]))
    of = np.stack([numbers[c][order] for c in ("list", "low", "high")])
    starts = np.flatnonzero(np.r_[True, (of[:, 1:] != of[:, :-1]).any(axis=0)])
    parts = []
    for rows in np.split(order, starts[1:]):
        held = np.stack([np.frombuffer(vectors[i]) for i in rows])
        norms = np.linalg.norm(held, axis=1)
        linked = held @ held.T >= COSINE * np.outer(norms, norms)
        np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        ids, own, first = numbers["id"][rows], numbers["own"][rows], rows[0]
        a, b = spanning_links(linked)
        # The pair belongs to this list if it shares only the list's first pivot before the second.
        before = np.where(pivots[rows] < numbers["second"][first], pivots[rows], -1)
        known, place = np.unique(before, return_inverse=True)
        seen = np.zeros((len(rows), len(known)), np.float32)
        np.put_along_axis(seen, place.reshape(before.shape), 1, axis=1)
        seen[:, known < 0] = 0
        new = linked & (seen @ seen.T == 1)
        if numbers["low"][first] != numbers["high"][first]:
            new &= own[:, None] != own
        parts.append((ids, new @ numbers["copies"][rows], np.full(len(ids), -1)))
        parts.append((ids[a], np.zeros(len(a), np.int64), ids[b]))
    ids, links, other = (np.concatenate([p[k] for p in parts] or [np.empty(0, np.int64)]) for k in range(3))
    spans = np.concatenate([np.full(len(p[0]), k % 2 == 1) for k, p in enumerate(parts)] or [np.empty(0, bool)])
    return pa.table({"id": ids, "links": links, "other": pa.array(other, mask=~spans)})


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every distinct row of ``embeddings``.

    Vectors link if their labels are equal and their cosine is 0.98 or more;
    vectors of different length never do.  A NULL label, a NULL or zero vector
    and one with a NULL, infinite or undefined component link with nothing and
    stay alone.  Rows that repeat id, label and vector count once.  A NULL
    vec_id has a NULL component.  Other columns are not looked at.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    kind = rows.schema["label"].dataType.simpleString()
    rows = rows.mapInArrow(_described, f"vec_id long, label {kind}, vector binary, copy binary").distinct().checkpoint()
    known = rows.where("vec_id is not null and copy is not null")
    distinct = known.groupBy("copy", "label", F.length("vector").alias("width")).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by("vector", "vec_id").alias("vector")
    )
    amounts = distinct.groupBy("width").count().orderBy(F.desc("count"), "width").limit(1).first()
    if amounts is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    number = min(PIVOTS, max(2 * NEAREST, int(2 * math.sqrt(amounts["count"]))))
    sample = distinct.where(F.col("width") == amounts["width"]).orderBy(F.xxhash64("id"), "id").select("vector").limit(2 * number)
    drawn = np.stack([np.frombuffer(r.vector) for r in sample.collect()])
    drawn = spread_out(drawn / np.linalg.norm(drawn, axis=1, keepdims=True), number)
    pivots = np.random.default_rng(7).normal(size=(2 * NEAREST, amounts["width"] // 8))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    pivots = np.concatenate([drawn, pivots])[: max(len(drawn), 2 * NEAREST)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for value in batch.column("vector").to_pylist():
                vector = np.frombuffer(value)
                # Vectors of another width are described by what they have in common with the pivots.
                width = min(len(vector), pivots.shape[1])
                near.append(np.sort(nearest_pivots(vector[None, :width] + 1e-300, pivots[:, :width])[0]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n.tolist() for n in near], pa.list_(pa.int64()))], [*batch.schema.names, "pivots"])

    described = distinct.select("id", "label", "width", "copies", "vector").mapInArrow(
        describe, f"id long, label {kind}, width int, copies long, vector binary, pivots array<long>"
    ).checkpoint()
    pairs = F.array(*[F.struct(F.col("pivots")[int(i)].alias("first"), F.col("pivots")[int(j)].alias("second")) for i, j in _PAIRS])
    lists = described.select("id", "label", "width", F.explode(pairs).alias("pair")).select("id", "label", "width", "pair.*")
    keys = ["label", "width", "first", "second"]
    sizes = lists.groupBy(keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = in_blocks(lists.join(sizes, keys), "first", "id", "n").join(described.select("id", "copies", "vector", "pivots"), "id")
    dealt = members.withColumn("list", F.xxhash64(*keys)).withColumn("part", F.pmod(F.xxhash64("list", "low", "high"), F.lit(group_count(embeddings))))
    found = dealt.groupBy("part").applyInArrow(_compared, "id long, links long, other long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "id", "other")
    classes = distinct.select("copy", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    classes = classes.select(
        "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    result = rows.join(classes, "copy", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
