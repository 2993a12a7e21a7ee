"""Removal of passages that an earlier document already holds.

A window is a run of ``SPAN`` words inside one document.  Every word covered
by a window whose word sequence also starts in a document with a smaller
doc_id is removed.

Hashing every window and shuffling it would move the corpus several times
over.  Instead, short anchors are hashed only at places whose word position
modulo ``PERIOD`` lies in a difference cover: for any two positions there is
one shift below PERIOD that brings both into the cover, so two equal windows
always share an anchor at the same distance from their starts.  The work then
goes in three looks at the documents:

1. every group of documents names its anchors; their owners answer which of
   them other documents hold too;
2. shared anchors are extended to all windows around them, and the owners of
   those windows answer with the smallest doc_id that holds each;
3. the covered words are removed.

Anchors only decide where to look: windows are compared by 128-bit codes.
A group names each anchor and window once, so a passage in a third of all
documents costs one entry per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.llm.hashing import run_codes, word_codes
from basecamp.llm.tables import group_count, packed, split_all, texts_of, unpacked, unused_name, with_fields

SPAN = 13
PERIOD = 7
#: Every difference modulo 7 is a difference of two members.
COVER = (1, 2, 4)
ANCHOR = SPAN - PERIOD + 1


class _Group:
    """The words of one group of documents as arrays."""

    def __init__(self, table: pa.Table):
        self.words, self.counts = split_all(texts_of(table))
        self.codes = word_codes(self.words)
        self.ends = np.cumsum(self.counts)
        ids = table.column("doc_id")
        self.known = np.repeat(~np.asarray(ids.is_null()), self.counts)
        self.docs = np.repeat(np.asarray(ids.fill_null(0)).astype(np.int64), self.counts)
        self.places = np.arange(len(self.words)) - np.repeat(self.ends - self.counts, self.counts)
        self.left = np.repeat(self.ends, self.counts) - np.arange(len(self.words))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and code of every anchor."""
        inside = self.known & (self.places + self.left >= SPAN) & (self.left >= ANCHOR)
        starts = np.flatnonzero(inside & np.isin(self.places % PERIOD, COVER))
        return starts, run_codes(self.codes, ANCHOR)[starts] if len(starts) else np.empty(0, np.uint64)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in sorted ``keys``."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)


def _owners(keys: np.ndarray, owners: int) -> np.ndarray:
    """Owner of each key; grows with the key, so sorted keys stay sorted by owner."""
    return ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _per_owner(keys: np.ndarray, owners: int) -> Iterator[tuple[int, slice]]:
    """Each owner and its share of the sorted keys."""
    held = _owners(keys, owners)
    bounds = np.r_[_runs(held), len(held)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(held[a]), slice(a, b)


def _flat(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


_NAMED = pa.schema([("owner", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("several", pa.binary())])
_SHARED = pa.schema([("part", pa.int64()), ("owner", pa.int64()), ("keys", pa.binary())])
_WINDOWS = pa.schema([("owner", pa.int64()), ("part", pa.int64()), *((n, pa.binary()) for n in ("first", "second", "least", "several"))])
_EARLIEST = pa.schema([("part", pa.int64()), ("first", pa.binary()), ("second", pa.binary()), ("least", pa.binary())])


def _spark_type(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def passages_removed(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` joins the kept words by one space.  A NULL or empty text has
    no words.  Rows with a NULL doc_id come neither before nor after any other
    document, so they keep all words and remove none elsewhere; repeated rows
    of one doc_id never remove each other's words.  Input columns named like a
    result column are replaced; an empty table gives an empty result.
    """
    results = {"kept_text": "string", "n_words": "long", "n_removed": "long"}
    docs = docs.drop(*results)
    columns = docs.columns
    part = unused_name(docs.columns, "part")
    groups = group_count(docs)
    dealt = docs.withColumn(part, F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def name_anchors(table: pa.Table) -> pa.Table:
        group = _Group(table)
        starts, keys = group.anchors()
        order = np.argsort(keys, kind="stable")
        keys, owned = keys[order], group.docs[starts[order]]
        first = _runs(keys)
        several = np.minimum.reduceat(owned, first) != np.maximum.reduceat(owned, first) if len(first) else np.empty(0, bool)
        keys, own = keys[first], table.column(part)[0].as_py()
        return _flat(
            [(owner, own, keys[s].astype(np.uint32).tobytes(), several[s].tobytes()) for owner, s in _per_owner(keys, groups)], _NAMED
        )

    def find_shared(table: pa.Table) -> pa.Table:
        keys, sizes = unpacked(table.column("keys"), np.uint32)
        several, _ = unpacked(table.column("several"), np.bool_)
        parts = np.repeat(np.asarray(table.column("part")), sizes)
        order = np.argsort(keys, kind="stable")
        keys, several, parts = keys[order], several[order], parts[order]
        first = _runs(keys)
        lengths = np.diff(np.r_[first, len(keys)])
        shared = np.repeat((lengths > 1) | (np.maximum.reduceat(several, first) if len(first) else several), lengths)
        keys, parts = keys[shared], parts[shared]
        order = np.argsort(parts, kind="stable")
        keys, parts, owner = keys[order], parts[order], table.column("owner")[0].as_py()
        bounds = np.r_[_runs(parts), len(parts)]
        return _flat([(int(parts[a]), owner, keys[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], _SHARED)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _flat([], _WINDOWS)
        group = _Group(table)
        starts, keys = group.anchors()
        low, sizes = unpacked(answers.column("keys"), np.uint32)
        wanted = np.repeat(np.asarray(answers.column("owner")), sizes) << 32 | low.astype(np.int64)
        hits = starts[np.isin(_owners(keys, groups) << 32 | keys.astype(np.uint32).astype(np.int64), wanted)]
        near = np.zeros(len(group.words) + 1, bool)
        for shift in range(PERIOD):
            near[hits[group.places[hits] >= shift] - shift] = True
        windows = np.flatnonzero(near[:-1] & (group.left >= SPAN))
        if not len(windows):
            return _flat([], _WINDOWS)
        first, second = (run_codes(group.codes, SPAN, which)[windows] for which in (0, 1))
        ids = group.docs[windows]
        order = np.lexsort((second, first))
        first, second, ids = first[order], second[order], ids[order]
        begin = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        least = np.minimum.reduceat(ids, begin)
        several = np.maximum.reduceat(ids, begin) > least
        first, second, own = first[begin], second[begin], table.column(part)[0].as_py()
        return _flat(
            [(owner, own, first[s].tobytes(), second[s].tobytes(), least[s].tobytes(), several[s].tobytes()) for owner, s in _per_owner(first, groups)],
            _WINDOWS,
        )

    def find_earliest(table: pa.Table) -> pa.Table:
        first, sizes = unpacked(table.column("first"), np.uint64)
        second, _ = unpacked(table.column("second"), np.uint64)
        least, _ = unpacked(table.column("least"), np.int64)
        several, _ = unpacked(table.column("several"), np.bool_)
        parts = np.repeat(np.asarray(table.column("part")), sizes)
        order = np.lexsort((second, first))
        first, second, least, several, parts = (x[order] for x in (first, second, least, several, parts))
        begin = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        earliest = np.repeat(np.minimum.reduceat(least, begin), np.diff(np.r_[begin, len(first)]))
        late = several | (least > earliest)
        first, second, earliest, parts = (x[late] for x in (first, second, earliest, parts))
        order = np.argsort(parts, kind="stable")
        first, second, earliest, parts = (x[order] for x in (first, second, earliest, parts))
        bounds = np.r_[_runs(parts), len(parts)]
        return _flat(
            [(int(parts[a]), first[a:b].tobytes(), second[a:b].tobytes(), earliest[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])],
            _EARLIEST,
        )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table) if table.num_rows else None
        kept = np.ones(len(group.words) if group else 0, bool)
        if group and answers.num_rows and len(group.words) >= SPAN:
            first, _ = unpacked(answers.column("first"), np.uint64)
            second, _ = unpacked(answers.column("second"), np.uint64)
            earliest, _ = unpacked(answers.column("least"), np.int64)
            order = np.lexsort((second, first))
            first, second, earliest = first[order], second[order], earliest[order]
            codes = run_codes(group.codes, SPAN)
            found = np.flatnonzero(np.isin(codes, first) & (group.left[: len(codes)] >= SPAN) & group.known[: len(codes)])
            checks = run_codes(group.codes, SPAN, 1)[found]
            at = np.searchsorted(first, codes[found])
            # Windows whose first codes collide lie next to each other.
            while len(found):
                fits = (at < len(first)) & (first[np.minimum(at, len(first) - 1)] == codes[found])
                found, checks, at = found[fits], checks[fits], at[fits]
                late = (second[at] == checks) & (earliest[at] < group.docs[found])
                for k in range(SPAN):
                    kept[found[late] + k] = False
                at = at + 1
        texts, removed, end = [], [], 0
        for n in group.counts if group else ():
            own, begin = kept[end : end + n], end
            end += n
            gone = int(n - np.count_nonzero(own))
            words = group.words[begin:end]
            texts.append(b" ".join(w for w, k in zip(words, own) if k) if gone else b" ".join(words))
            removed.append(gone)
        out = table.select(columns)
        out = out.append_column("kept_text", pa.array(texts, pa.binary()).cast(pa.string()))
        out = out.append_column("n_words", pa.array(group.counts if group else [], pa.int64()))
        return out.append_column("n_removed", pa.array(removed, pa.int64()))

    anchors = dealt.groupBy(part).applyInArrow(name_anchors, _spark_type(_NAMED))
    shared = anchors.groupBy("owner").applyInArrow(find_shared, _spark_type(_SHARED))
    windows = dealt.groupBy(part).cogroup(shared.groupBy("part")).applyInArrow(extend, _spark_type(_WINDOWS))
    earliest = windows.groupBy("owner").applyInArrow(find_earliest, _spark_type(_EARLIEST))
    return dealt.groupBy(part).cogroup(earliest.groupBy("part")).applyInArrow(remove, with_fields(docs, **results))
