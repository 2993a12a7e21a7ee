"""Deterministic pseudo-random draws keyed by (seed, field, row id).

A draw is a hash of its key, so a row's values never depend on how the rows
are partitioned or in which order they are produced (unlike ``rand()``), and
any number of executors can generate disjoint id ranges independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 30


def draw(seed: int, field: str, row_id: Column) -> Column:
    """A non-negative 62-bit integer determined by ``(seed, field, row_id)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), F.lit(1 << 62))


def uniform_int(seed: int, field: str, row_id: Column, low: int, high: int) -> Column:
    """An integer in ``low..high``, both ends included."""
    return (F.lit(low) + F.pmod(draw(seed, field, row_id), F.lit(high - low + 1))).cast("int")


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A double in [0, 1)."""
    return F.pmod(draw(seed, field, row_id), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def choice(seed: int, field: str, row_id: Column, values: list) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(seed, field, row_id, 1, len(values)))


def weighted_choice(seed: int, field: str, row_id: Column, weighted: list[tuple[object, float]]) -> Column:
    """One of the values, with probability proportional to its weight."""
    total = float(sum(w for _, w in weighted))
    u = uniform(seed, field, row_id)
    out = None
    cumulative = 0.0
    for value, weight in weighted[:-1]:
        cumulative += weight / total
        out = (F.when(u < cumulative, F.lit(value)) if out is None else out.when(u < cumulative, F.lit(value)))
    last = F.lit(weighted[-1][0])
    return last if out is None else out.otherwise(last)


def date_between(seed: int, field: str, row_id: Column, start: dt.date, end: dt.date) -> Column:
    """A date in ``start..end``, both ends possible."""
    return F.date_add(F.lit(start), uniform_int(seed, field, row_id, 0, (end - start).days))
