"""Near-duplicate documents through DartMinHash signatures.

A document is a weighted set: its runs of five consecutive words, weighted by
how often they occur.  Every unit of weight of an element is a region into
which hashed darts fall, in order of their rank; a dart belongs to one
coordinate of the signature, and the earliest dart of each coordinate is kept.
Two documents agree in a coordinate with the probability of their weighted
Jaccard similarity, and only the few darts that can be earliest are thrown,
whatever the size of the document.

Bands of the signature bring candidates together.  Buckets with the same
members, as several bands give them, are looked at once.  The members of a
bucket are compared on all their elements, never on estimates, and the task
gives back only the links that hold its groups together, so a bucket of n near
copies gives n - 1 rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.functions.components import connected_components
from basecamp.llm.blocks import in_blocks, spanning_links
from basecamp.llm.hashing import mix, run_codes, word_codes
from basecamp.llm.tables import split_all, texts_of, unpacked
from basecamp.sources.storage import checkpoint_dir

RUN = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def elements(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of weight of all documents' elements, and how many each document has.

    The n-th occurrence of a run in a document is a unit of its own.  A
    document of one to four words has one element, all its words.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    runs = run_codes(codes, RUN)
    whole = np.arange(len(runs)) + RUN <= ends[: len(runs)]
    runs, owner = runs[whole], owner[: len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < RUN))
    starts = np.cumsum(counts) - counts
    few = np.array([mix(np.array([xxhash.xxh3_64_intdigest(codes[starts[i] : starts[i] + counts[i]].tobytes())], np.uint64))[0] for i in short], np.uint64)
    runs, owner = np.r_[runs, few], np.r_[owner, short]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])] if len(runs) else np.empty(0, bool)
    first = np.flatnonzero(new)
    repeat = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    return mix(runs + repeat.astype(np.uint64) * _GOLDEN), np.bincount(owner, minlength=len(counts))


def signatures(units: np.ndarray, weights: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """One row per document: the identity of the earliest dart in each coordinate (0 for a document without elements)."""
    out = np.zeros((len(weights), size), np.uint64)
    owner = np.repeat(np.arange(len(weights)), weights)
    pending = np.flatnonzero(weights)
    # Rank up to which each document's darts are thrown: all coordinates are hit with high probability.
    limit = np.zeros(len(weights))
    limit[pending] = (math.log(size) + 3) / weights[pending]
    while len(pending):
        active = np.zeros(len(weights), bool)
        active[pending] = True
        alive = np.flatnonzero(active[owner])
        rank, state = np.zeros(len(alive)), units[alive]
        ranks, darts, docs = [], [], []
        while len(alive):
            state = mix(state + _GOLDEN)
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / size
            inside = rank <= limit[owner[alive]]
            alive, rank, state = alive[inside], rank[inside], state[inside]
            ranks.append(rank)
            darts.append(mix(state))
            docs.append(owner[alive])
        rank, dart, doc = np.concatenate(ranks), np.concatenate(darts), np.concatenate(docs)
        place = doc * size + (dart % np.uint64(size)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")
        out.reshape(-1)[place[order]] = dart[order] | np.uint64(1)
        pending = pending[(out[pending] == 0).any(axis=1)]
        out[pending] = 0
        limit[pending] *= 2
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            words, counts = split_all(texts_of(some))
            own = word_codes(words)
            ends = np.cumsum(counts)
            copies = [xxhash.xxh3_128_digest(own[e - n : e].tobytes()) for e, n in zip(ends, counts)]
            signed = signatures(*elements(own, counts)).reshape(-1, BANDS, ROWS)
            bands = np.arange(BANDS, dtype=np.uint64) * _GOLDEN
            for row in range(ROWS):
                bands = mix(bands + signed[:, :, row])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(copies, pa.binary()), pa.array(counts), lists], ["doc_id", "copy", "words", "bands"]
            )


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each document as sorted 32-bit numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            words, counts = split_all(texts_of(some))
            units, weights = elements(word_codes(words), counts)
            held = [np.sort(u.astype(np.uint32)).tobytes() for u in np.split(units, np.cumsum(weights)[:-1])]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(held, pa.binary())], ["id", "units"])


def _shared_weight(units: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Units of weight that each two documents have in common."""
    owner = np.repeat(np.arange(len(weights)), weights)
    order = np.argsort(units, kind="stable")
    units, owner = units[order], owner[order]
    number = np.cumsum(np.r_[False, units[1:] != units[:-1]])
    common = np.bincount(number) > 1
    number, owner = (np.cumsum(common) - 1)[number[common[number]]], owner[common[number]]
    shared = np.zeros((len(weights), len(weights)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(number, (first, first + 4096))
        held = np.zeros((len(weights), 4096), np.float32)
        held[owner[a:b], number[a:b] - first] = 1
        some = np.unique(owner[a:b])
        shared[np.ix_(some, some)] += held[some] @ held[some].T
    return shared


def _links(table: pa.Table) -> pa.Table:
    """Links that span the groups of similar documents in one block of a bucket."""
    units, weights = unpacked(table.column("units"), np.uint32)
    shared = _shared_weight(units, weights)
    a, b = spanning_links(shared >= SIMILARITY * (weights[:, None] + weights - shared))
    ids = np.asarray(table.column("id"))
    return pa.table({"a": ids[a], "b": ids[b]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id``, ``group_size`` and ``kept`` for every row with an id.

    Documents belong to one group if a chain of pairs connects them whose
    weighted Jaccard similarity over runs of five words is 0.8 or more;
    ``group_id`` is the smallest doc_id of the group, which is the one kept.
    Texts without words resemble nothing and stay alone, as do rows with a
    NULL doc_id, which come back with a NULL group and are kept.  Rows that
    repeat an id belong to one document.  Other columns are not looked at.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signed, "doc_id long, copy binary, words long, bands array<long>").checkpoint()
    worded = signed.where("doc_id is not null and words > 0")
    texts = worded.groupBy("copy").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = texts.select("id", F.explode("bands").alias("band"))
    marks = [F.bit_xor(F.xxhash64("id")).alias("mark"), F.sum(F.xxhash64("id", F.lit(1)) % (1 << 32)).alias("total")]
    sets = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n"), *marks).where("n > 1")
    sets = sets.groupBy("n", "mark", "total").agg(F.min("band").alias("band"))
    members = buckets.join(sets.select("band", "n"), "band").checkpoint()

    involved = members.select("id").distinct()
    weighed = docs.join(involved, docs["doc_id"] == involved["id"], "left_semi").mapInArrow(_weighed, "id long, units binary")
    compared = in_blocks(members, "band", "id", "n").join(weighed.dropDuplicates(["id"]), "id")
    links = compared.groupBy("band", "low", "high").applyInArrow(_links, "a long, b long")

    same_text = worded.join(texts.select("copy", "id"), "copy").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.unionByName(same_text), "a", "b")
    ids = signed.select("doc_id").distinct()
    labelled = ids.join(groups, ids["doc_id"] == groups["node"], "left").select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))
    sizes = labelled.groupBy(F.col("group_id").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    return labelled.join(sizes, labelled["group_id"] == sizes["group"], "left").select(
        "doc_id", "group_id", F.coalesce("n", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")
    )
