"""Data checks: each returns its violations, and an empty result is a pass.

The project declares 35 checks on staging, core marts and reports (unique
and not-null keys, foreign keys that must find a parent, enumerations with
accepted values).  ``check_failures`` answers any
number of them in one pass over the tables and one exchange of their keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basecamp.functions.measures import count_where
from basecamp.schemas import BOOKING_STATUSES, PAYMENT_STATUSES, RATINGS


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with how many (``value``, ``n_records``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns, repeated rows kept."""
    return df.where(F.col(column).isNull())


def not_accepted(column: str, values: Sequence) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), as text, with their row counts."""
    return (
        df.where(not_accepted(column, values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``field`` of ``parent``; NULL references pass."""
    parent_keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is unique, not_null, relationships or accepted_values."""

    layer: str
    model: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()


def _keyed(layer: str, model: str, column: str) -> list[Check]:
    return [Check(layer, model, column, "unique"), Check(layer, model, column, "not_null")]


def _reference(layer: str, model: str, column: str, parent: str, parent_column: str) -> list[Check]:
    return [
        Check(layer, model, column, "not_null"),
        Check(layer, model, column, "relationships", parent, parent_column),
    ]


# The project's declared checks, layer by layer.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _keyed("staging", "stg_customers", "customer_id")
    + _keyed("staging", "stg_adventures", "adventure_id")
    + _keyed("staging", "stg_bookings", "booking_id")
    + _reference("staging", "stg_bookings", "customer_id", "stg_customers", "customer_id")
    + _reference("staging", "stg_bookings", "adventure_id", "stg_adventures", "adventure_id")
    + [Check("staging", "stg_bookings", "status", "accepted_values", values=BOOKING_STATUSES)]
    + _keyed("staging", "stg_payments", "payment_id")
    + _reference("staging", "stg_payments", "booking_id", "stg_bookings", "booking_id")
    + [Check("staging", "stg_payments", "payment_status", "accepted_values", values=PAYMENT_STATUSES)]
    + _keyed("staging", "stg_reviews", "review_id")
    + [Check("staging", "stg_reviews", "rating", "accepted_values", values=RATINGS)]
    + _reference("staging", "stg_reviews", "booking_id", "stg_bookings", "booking_id")
    + _keyed("core", "dim_customers", "customer_id")
    + _keyed("core", "dim_adventures", "adventure_id")
    + _keyed("core", "fct_bookings", "booking_id")
    + _reference("core", "fct_bookings", "customer_id", "dim_customers", "customer_id")
    + _reference("core", "fct_bookings", "adventure_id", "dim_adventures", "adventure_id")
    + _keyed("reports", "customer_metrics", "customer_id")
    + _keyed("reports", "adventure_reporting", "adventure_id")
)

LAYERS = ("staging", "core", "reports")

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


def checks_of(layer: str, checks: Iterable[Check] = DECLARED_CHECKS) -> list[Check]:
    return [c for c in checks if c.layer == layer]


def _key_groups(checks: Sequence[Check]) -> list[list[tuple[str, str]]]:
    """Columns that share their keys: each child column stands with the parent column it refers to."""
    groups: list[list[tuple[str, str]]] = []
    for check in checks:
        if check.kind == "accepted_values":
            continue
        joined = [(check.model, check.column)]
        if check.kind == "relationships":
            joined.append((check.parent, check.parent_column))
        for group in [g for g in groups if set(g) & set(joined)]:
            groups.remove(group)
            joined = group + [c for c in joined if c not in group]
        groups.append(joined)
    return groups


def _key(df: DataFrame, column: str) -> list[Column]:
    """An integer key as a number, any other as text."""
    integral = isinstance(df.schema[column].dataType, T.IntegralType)
    nothing = F.lit(None)
    number = F.col(column).cast("long") if integral else nothing.cast("long")
    return [number.alias("number"), (nothing if integral else F.col(column)).cast("string").alias("word")]


def check_failures(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure counts of ``checks`` over the named ``tables``: one row per check.

    unique and accepted_values count distinct offending values; not_null and
    relationships count offending rows.  ``passed`` is ``failures = 0``.

    Each table is read once.  A row gives one entry for every checked column: the
    key, and the column it stands in.  Entries are counted by key, partly before the
    exchange, so a frequent key is a single row there; a key's counts
    in parent and child columns then answer all its checks together.
    """
    groups = _key_groups(checks)
    place = {column: (g, slot) for g, group in enumerate(groups) for slot, column in enumerate(group)}
    listed = [c for c in checks if c.kind == "accepted_values"]
    entries: dict[str, list[Column]] = {}

    def add(model: str, group: int, slot: int, key: list[Column]) -> None:
        entries.setdefault(model, []).append(F.struct(F.lit(group).alias("key_group"), F.lit(slot).alias("slot"), *key))

    for (model, column), (group, slot) in place.items():
        add(model, group, slot, _key(tables[model], column))
    for i, check in enumerate(listed, len(groups)):
        offending = F.when(not_accepted(check.column, check.values), F.col(check.column)).cast("string")
        add(check.model, i, 0, [F.lit(None).cast("long").alias("number"), offending.alias("word")])
    rows = reduce(DataFrame.unionByName, [tables[model].select(F.inline(F.array(*e))) for model, e in entries.items()])
    width = max([len(g) for g in groups], default=1)
    keys = rows.groupBy("key_group", "number", "word").agg(*[count_where(F.col("slot") == i).alias(f"in_{i}") for i in range(width)])

    present = F.col("number").isNotNull() | F.col("word").isNotNull()

    def failures(check: Check) -> Column:
        if check.kind == "accepted_values":
            return count_where((F.col("key_group") == len(groups) + listed.index(check)) & present)
        group, slot = place[check.model, check.column]
        here, held = F.col("key_group") == group, F.col(f"in_{slot}")
        if check.kind == "unique":
            return count_where(here & present & (held > 1))
        if check.kind == "not_null":
            return F.sum(F.when(here & ~present, held))
        parent = F.col(f"in_{place[check.parent, check.parent_column][1]}")
        return F.sum(F.when(here & present & (parent == 0), held))

    counts = keys.agg(*[F.coalesce(failures(c), F.lit(0)).cast("long").alias(f"check_{i}") for i, c in enumerate(checks)])
    report = [
        F.struct(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("check_name"),
            F.col(f"check_{i}").alias("failures"),
            (F.col(f"check_{i}") == 0).alias("passed"),
        )
        for i, c in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*report)))


def failed(report_rows: Iterable) -> bool:
    """Whether any collected report row failed."""
    return any(not r["passed"] for r in report_rows)
