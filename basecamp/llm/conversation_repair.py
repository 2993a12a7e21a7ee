"""Repair of conversations whose turns are blank, repeated, out of turn or missing.

A sound conversation may open with a system turn, after which user and
assistant take turns, the assistant last.  Turns are kept (K), given another
role (R) or deleted (D), and empty ones inserted (I), at the least cost.  Of
all cheapest ways the one whose audit, the string of these letters, comes first
in ASCII order is taken.

A first pass from the end finds the least cost from every turn and state.  What
remains are edits that lie on some cheapest way.  Their nodes are ranked by the
first letter of the least audit that starts there, then by the first two, four
and so on: a node's rank for twice the length follows from its own rank and the
rank of the node that its pointer reaches, and the pointers double with it.
The ranks decide between edits, and the doubled pointers mark the way.  All
conversations of a batch are worked on together, on arrays.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.sources.storage import checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_FAR = 1 << 40

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where a turn with initial s, u, a or another one leads from each state; -1 where it can't stand.
_FOLLOWS = np.array([[_SYSTEM, _USER, -1, -1], [-1, _USER, -1, -1], [-1, -1, _ASSISTANT, -1], [-1, _USER, -1, -1]])
#: Where a turn leads that gets whatever role fits there, and what a whole conversation still costs from each state.
_FITS = np.array([_USER, _USER, _ASSISTANT, _USER])
_CLOSING = np.array([0, 2 * INSERT, INSERT, 0])

SOUND, BLANK, DUPLICATE, CUT = range(4)


@dataclass
class Plan:
    """The edits of several conversations, one after the other; ``size`` counts each one's edits."""

    cost: np.ndarray
    size: np.ndarray
    letters: np.ndarray
    turn: np.ndarray  # of all turns, which one the edit is at
    role: np.ndarray  # state that the edit leads to


def _costs_to_end(initials: np.ndarray, faults: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least cost to the end from each place and state, and cost and next state of keeping, changing or deleting each turn."""
    must_go = (faults == BLANK) | (faults == DUPLICATE)
    extra = np.where(faults == CUT, TRUNCATED, 0)[:, None]
    kept = _FOLLOWS[:, initials].T
    price = np.stack([
        np.full(kept.shape, DELETE),
        np.where((kept < 0) | must_go[:, None], _FAR, extra),
        np.where(must_go[:, None], _FAR, REROLE + extra + np.zeros_like(kept)),
    ])
    after = np.stack([np.broadcast_to(np.arange(4), kept.shape), np.maximum(kept, 0), np.broadcast_to(_FITS, kept.shape)])
    cost = np.empty((len(initials) + len(sizes), 4), np.int64)
    cost[first + sizes] = _CLOSING
    order = np.argsort(-sizes, kind="stable")
    for back in range(1, sizes.max(initial=0) + 1):
        order = order[: np.searchsorted(-sizes[order], -back, side="right")]
        place = first[order] + sizes[order] - back
        turn = place - order
        rest = cost[place + 1]
        here = np.min(price[:, turn] + rest[np.arange(len(turn))[:, None], after[:, turn]], axis=0)
        for _ in range(2):  # two inserted turns lead from any state to any other that inserting can reach
            here = np.minimum(here, INSERT + here[:, _FITS])
        cost[place] = here
    return cost, price, after


def planned(initials: np.ndarray, faults: np.ndarray, sizes: np.ndarray) -> Plan:
    """The cheapest edits with the least audit.

    ``initials`` (0 to 3 for s, u, a and others) and ``faults`` are those of the
    turns of all conversations, one after the other; ``sizes`` counts the turns of each.
    """
    first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64)
    cost, price, after = _costs_to_end(initials, faults, sizes, first)
    total = len(cost)
    whose = np.repeat(np.arange(len(sizes)), sizes + 1)
    is_turn = np.ones(total, bool)
    is_turn[first + sizes] = False
    place, turn = np.flatnonzero(is_turn), np.arange(len(initials))

    # Edits in order of their letters: Delete, Insert, Keep, Rerole.  Nodes are numbered 4 * place + state; the last one is the end.
    end = 4 * total
    target = np.full((4, total, 4), end)
    lies_on = np.zeros((4, total, 4), bool)
    target[1] = 4 * np.arange(total)[:, None] + _FITS
    lies_on[1] = INSERT + cost[:, _FITS] == cost
    for letter, edit in ((0, 0), (2, 1), (3, 2)):
        goes = after[edit][turn]
        target[letter][place] = 4 * (place[:, None] + 1) + goes
        lies_on[letter][place] = price[edit][turn] + cost[place[:, None] + 1, goes] == cost[place]
    lies_on, target = lies_on.reshape(4, end), target.reshape(4, end)

    # No two edits of a node have one letter, so the least first letter says where the least audit goes on.
    some = lies_on.any(axis=0)
    letter = np.append(np.where(some, lies_on.argmax(axis=0) + 1, 0), 0)
    pointer = np.append(np.where(some, target[lies_on.argmax(axis=0), np.arange(end)], end), end)
    rank, jump = letter, pointer
    while (jump != end).any():
        rank = np.unique(rank * (end + 2) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    audits = np.where(lies_on, np.arange(4)[:, None] * (end + 2) + rank[target], _FAR * 4 * (end + 2))
    edit = audits.argmin(axis=0)
    jump = np.append(np.where(some, target[edit, np.arange(end)], end), end)
    way, step, length = 4 * first, np.zeros(len(first), np.int64), 1
    following = jump
    while len(more := np.flatnonzero(jump[way] != end)):
        way, step = np.concatenate([way, jump[way[more]]]), np.concatenate([step, step[more] + length])
        jump, length = jump[jump], 2 * length
    edited = some[way]
    way, step = way[edited], step[edited]
    order = np.lexsort([step, whose[way // 4]])
    way = way[order]
    return Plan(
        cost=cost[first, _START],
        size=np.bincount(whose[way // 4], minlength=len(sizes)),
        letters=np.frombuffer(b"DIKR", np.uint8)[edit[way]],
        turn=way // 4 - whose[way // 4],
        role=following[way] % 4,
    )


_PLAN = (
    "conv_id {id}, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "edits array<struct<place:long,role:string>>"
)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans of conversations that come as lists of turns."""
    for batch in batches:
        lists = batch.column("turns")
        turns, sizes = lists.flatten(), np.diff(np.asarray(lists.offsets)).astype(np.int64)
        column = {name: np.asarray(turns.field(name)) for name in ("place", "initial", "fault", "text")}
        whose = np.repeat(np.arange(len(sizes)), sizes)
        faults = column["fault"].astype(np.int64)
        # Of equal turns all but the first are duplicates, unless they are blank.
        by_text = np.lexsort([column["place"], column["text"], whose])
        again = np.flatnonzero((np.diff(whose[by_text]) == 0) & (np.diff(column["text"][by_text]) == 0)) + 1
        again = by_text[again]
        faults[again[faults[again] != BLANK]] = DUPLICATE
        initials = column["initial"].astype(np.int64)
        sound = (_FOLLOWS[1 + initials[:-1] % 3, initials[1:]] >= 0) & (initials[:-1] < 3) if len(initials) else np.zeros(0, bool)
        pairs = np.diff(whose) == 0
        plan = planned(initials, faults, sizes)
        offsets = np.concatenate([[0], np.cumsum(plan.size)]).astype(np.int32)
        stays = plan.letters != ord("D")
        stay_offsets = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        inserted, kept = plan.letters[stays] == ord("I"), plan.letters[stays] == ord("K")
        source = np.where(inserted, 0, plan.turn[stays])
        places = pa.array(column["place"][source], mask=inserted)
        roles = pa.array(np.array(["", "", "user", "assistant"], object)[plan.role[stays]], pa.string(), mask=kept)
        edits = pa.StructArray.from_arrays([places, roles], ["place", "role"])
        audit = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(plan.letters.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"), pa.array(sizes), batch.column("gaps"),
                *[pa.array(np.bincount(whose[faults == fault], minlength=len(sizes))) for fault in (BLANK, DUPLICATE, CUT)],
                pa.array(np.bincount(whose[1:][pairs & ~sound], minlength=len(sizes))), pa.array(plan.cost), audit,
                pa.ListArray.from_arrays(pa.array(stay_offsets), edits),
            ],
            ["conv_id", "turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"],
        )


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation and how it is mended, and the turns of the mended ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A conversation's turns are taken by ``turn`` (NULL first), equal
    ones by role and text.  A NULL role or text counts as one space, and rows
    with a NULL conv_id form one conversation.

    The first table has one row for each conversation: its number of ``turns``,
    ``gaps`` in their numbers, ``blank``, ``duplicate`` (role and text were seen
    earlier) and ``truncated`` turns (they don't end a sentence), each turn
    counted under its first fault, ``illegal`` pairs of neighbours, the least
    ``cost`` and the ``audit``.  The second has ``conv_id``, ``step`` (from 0),
    ``role`` and ``text``.

    Long conversations are split over tasks wherever texts are handled.  For
    planning, a conversation's turns come together as a few numbers each, about as much
    as the audit and the edits that are returned for it.
    """
    folder = f"{checkpoint_dir(turns.sparkSession)}/conversations-{uuid.uuid4().hex}"
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = filled.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    # Ids that rise with partition and row number say which turn comes first, once they are written.
    rows = _written(in_order.withColumn("place", F.monotonically_increasing_id()), folder, "turns")

    said = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(F.length(said) == 0, BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    initial = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    turn = F.struct("place", initial.cast("byte").alias("initial"), fault.cast("byte").alias("fault"), F.xxhash64("role", "text").alias("text"))
    numbers = rows.groupBy("conv_id", "turn").agg(F.collect_list(turn).alias("turns"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    whole = numbers.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"), gaps)
    kind = turns.schema["conv_id"].dataType.simpleString()
    plans = _written(whole.mapInArrow(_plans, _PLAN.format(id=kind)), folder, "plans")

    edits = plans.select("conv_id", F.posexplode("edits").alias("step", "edit")).select("conv_id", "step", "edit.place", F.col("edit.role").alias("new_role"))
    stayed = edits.where("place is not null").join(rows.select("place", "role", "text"), "place")
    mended = stayed.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        edits.where("place is null").select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    )
    return plans.drop("edits"), mended


def transcript_digests(mended: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines: ``conv_id`` and ``sha256``.

    The texts flow through the digest one after the other; no conversation is held as a whole.
    """
    kind = mended.schema["conv_id"].dataType.simpleString()
    lines = mended.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, step, line in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "step", "line")]):
                if step == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield _digests(done, batch.schema.field("conv_id").type)
        if running:
            yield _digests([(current, running.hexdigest())], batch.schema.field("conv_id").type)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
