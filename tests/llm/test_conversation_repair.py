"""Conversations are mended at the least cost, with the least audit of all cheapest ways.

All turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

from basecamp.llm.conversation_repair import repaired, transcript_digests

SOUND = re.compile("(s?(ua)+)?")


def _brute(rows):
    """Faults, cost, audit and transcript by trying every sequence of edits, cheapest first."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        if not said:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {(0, ""): (0, "", ())}
    for i in range(len(rows) + 1):
        for _ in range(3):  # up to three inserted turns at each place
            for (at, roles), (cost, audit, lines) in list(best.items()):
                if at == i:
                    for new in ("user", "assistant"):
                        _better(best, (i, roles + new[0]), (cost + 2, audit + "I", (*lines, f"{new}:")))
        if i == len(rows):
            break
        (role, text), fault = rows[i], faults[i]
        for (at, roles), (cost, audit, lines) in list(best.items()):
            if at == i:
                _better(best, (i + 1, roles), (cost + 3, audit + "D", lines))
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    _better(best, (i + 1, roles + (role[:1] or "-")), (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
                    for new in ("user", "assistant"):
                        _better(best, (i + 1, roles + new[0]), (cost + 2 + extra, audit + "R", (*lines, f"{new}:{text}")))
    cost, audit, lines = min(found for (at, roles), found in best.items() if at == len(rows) and SOUND.fullmatch(roles))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _better(best, key, found):
    if SOUND.fullmatch(key[1]) or SOUND.fullmatch(key[1] + "a") or SOUND.fullmatch(key[1] + "ua"):
        best[key] = min(best.get(key, found), found)


def _results(turns):
    found, mended = repaired(turns)
    digests = dict(transcript_digests(mended).collect())
    empty = hashlib.sha256(b"").hexdigest()
    return {
        r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, empty)) for r in found.collect()
    }


def test_matches_trying_everything(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why", "", " \n", "Fine.\n", "é ?", "a\nb."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", " "]
    rows = [(c, t, rng.choice(roles), rng.choice(texts)) for c in range(250) for t in range(rng.randint(1, 7))]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    by_conversation = defaultdict(list)
    for c, _, role, text in sorted(rows):
        by_conversation[c].append((role, text))
    assert _results(turns) == {c: _brute(own) for c, own in by_conversation.items()}


def test_nulls_ties_and_gaps(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 7, "assistant", "Yes."), (None, 1, "user", None), (2, None, "user", "Hi.")]
    found = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))[0]
    got = {r.conv_id: (r.turns, r.gaps, r.blank, r.duplicate, r.audit) for r in found.collect()}
    assert got == {1: (4, 4, 1, 1, "DKDK"), None: (1, 0, 1, 0, "D"), 2: (1, 0, 0, 0, "KI")}


def test_a_long_conversation_next_to_short_ones(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5001)] + [(c, 0, "user", "Hi.") for c in range(2, 40)]
    found, mended = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.cost, r.audit) for r in found.collect()}[1] == (2, "K" * 5001 + "I")
    assert mended.where("conv_id = 1").count() == 5002


def test_empty_table(spark):
    found, mended = repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == 0 and transcript_digests(mended).count() == 0
