"""Reporting marts: per-customer and per-adventure rollups of the booking fact.

The reports are defined over "dimension LEFT JOIN fact, then GROUP BY the
dimension columns".  Written literally, that join sends every booking of a hot
key (the shared walk-in customer, the flagship adventure) through one task.
The reports here aggregate the fact by its foreign key *first* (partial and
final hash aggregates, combined map-side), then join the much smaller
per-key rollups to the dimension and re-aggregate by the dimension columns
(eager aggregation).  Counts and sums of the rollups add up to exactly what
the literal form computes, also when a dimension row is delivered twice; only
the order of the floating-point additions in the weighted rating differs.

The row-level pairings (``customer_bookings``, ``adventure_bookings``) are
built as an inner join plus the members with no fact rows, so that adaptive
execution may split a hot key of the fact side across tasks (the
non-preserved side of an outer join cannot be split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basecamp.functions.measures import count_where, money, ratio, weighted_mean
from basecamp.functions.ranking import dense_rank_desc
from basecamp.operators.marts import FACT_COLUMNS

CUSTOMER_DIM_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "signup_date",
    "country",
    "customer_tenure_days",
]
ADVENTURE_DIM_COLUMNS = [
    "adventure_id",
    "adventure_name",
    "category",
    "difficulty",
    "price_usd",
    "duration_days",
    "location",
    "is_active",
]


def _pair_with_fact(dim: DataFrame, dim_columns: list[str], fact: DataFrame, key: str) -> DataFrame:
    fact_columns = [c for c in FACT_COLUMNS if c != key]
    matched = dim.join(fact, key, "inner").select(*dim_columns, *fact_columns)
    fact_keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    types = dict(fact.dtypes)
    unmatched = dim.join(fact_keys, key, "left_anti").select(
        *dim_columns, *[F.lit(None).cast(types[c]).alias(c) for c in fact_columns]
    )
    return matched.unionByName(unmatched)


def customer_bookings(dim_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Each customer row with each of its fact rows; customers without bookings appear once with NULLs."""
    return _pair_with_fact(dim_customers, CUSTOMER_DIM_COLUMNS, fct, "customer_id")


def adventure_bookings(dim_adventures: DataFrame, fct: DataFrame) -> DataFrame:
    """Each adventure with each fact row booking it; unbooked adventures appear once with NULLs."""
    return _pair_with_fact(dim_adventures, ADVENTURE_DIM_COLUMNS, fct, "adventure_id")


def _fact_rollup(fct: DataFrame, key: str, extra: list[Column]) -> DataFrame:
    """Partial report measures per foreign key, to be re-summed per dimension row."""
    return (
        fct.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("booking_id").alias("_bookings"),
            count_where(F.col("status") == F.lit("cancelled")).alias("_cancelled"),
            F.sum("total_paid_usd").alias("_paid"),
            F.sum(F.col("avg_rating") * F.col("review_count")).alias("_rating_x_reviews"),
            F.sum("review_count").alias("_reviews"),
            *extra,
        )
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def customer_metrics(dim_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Per (customer_id, first_name, last_name): bookings by status, spend, weighted rating, dates, repeat flag.

    Cancelled bookings count toward totals, dates and the repeat flag; refunds
    count as spend.  Customers without bookings report 0, 0, 0, 0.00 and NULLs.
    """
    rollup = _fact_rollup(
        fct,
        "customer_id",
        [
            count_where(F.col("status") == F.lit("completed")).alias("_completed"),
            F.min("booking_date").alias("_first"),
            F.max("booking_date").alias("_last"),
        ],
    )
    joined = dim_customers.select("customer_id", "first_name", "last_name").join(rollup, "customer_id", "left")
    total = _zero_if_null(F.sum("_bookings"))
    return joined.groupBy("customer_id", "first_name", "last_name").agg(
        total.alias("total_bookings"),
        _zero_if_null(F.sum("_completed")).alias("completed_bookings"),
        _zero_if_null(F.sum("_cancelled")).alias("cancelled_bookings"),
        money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("total_spent_usd"),
        weighted_mean(F.sum("_rating_x_reviews"), F.sum("_reviews")).alias("avg_rating_given"),
        F.min("_first").alias("first_booking_date"),
        F.max("_last").alias("last_booking_date"),
        (total > 1).alias("is_repeat_customer"),
    )


def adventure_metrics(dim_adventures: DataFrame, fct: DataFrame) -> DataFrame:
    """Per (adventure_id, adventure_name, category): bookings, cancellations and rate, revenue, weighted rating.

    Revenue is the sum of payments, refunds included, never price times
    travellers.  Inactive and unbooked adventures are reported.
    """
    rollup = _fact_rollup(fct, "adventure_id", [])
    joined = dim_adventures.select("adventure_id", "adventure_name", "category").join(rollup, "adventure_id", "left")
    total = _zero_if_null(F.sum("_bookings"))
    cancelled = _zero_if_null(F.sum("_cancelled"))
    return joined.groupBy("adventure_id", "adventure_name", "category").agg(
        total.alias("total_bookings"),
        cancelled.alias("cancelled_bookings"),
        ratio(cancelled, total).alias("cancellation_rate"),
        money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("total_revenue_usd"),
        weighted_mean(F.sum("_rating_x_reviews"), F.sum("_reviews")).alias("avg_rating"),
    )


def adventure_reporting(metrics: DataFrame) -> DataFrame:
    """``adventure_metrics`` plus a global dense revenue rank, highest revenue first.

    The rank is computed over range-partitioned distinct revenues (see
    ``basecamp.functions.ranking``), so no single task has to sort the
    whole report however large the catalogue grows.
    """
    return dense_rank_desc(metrics, "total_revenue_usd", "revenue_rank").select(*metrics.columns, "revenue_rank")


def top_adventures_by_revenue(report: DataFrame, k: int = 10) -> DataFrame:
    """Adventures whose revenue rank is at most ``k``; ties at the boundary are all kept."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return report.where(F.col("revenue_rank") <= k)


def category_revenue_ranking(report: DataFrame) -> DataFrame:
    """Dense revenue rank within each category (exact text, NULL as one group) and the category total."""
    by_category = Window.partitionBy("category")
    return report.select(
        "adventure_id",
        "category",
        "total_revenue_usd",
        F.dense_rank().over(by_category.orderBy(F.col("total_revenue_usd").desc())).cast("long").alias("category_rank"),
        money(F.sum("total_revenue_usd").over(by_category)).alias("category_revenue_usd"),
    )


def top_by_rank(df: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater ``value``) is at most ``k``.

    Scales with the table: Spark's top-k keeps ``k`` rows per partition to find
    the k-th largest value, which becomes a scalar threshold.  Ranks come from
    the at most ``k`` distinct values above the threshold, a table whose size
    is bounded by ``k`` and is therefore safe to broadcast.  Ties at the
    boundary are all returned, however many there are.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    threshold = df.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("t"))
    candidates = df.where(F.col(value) >= threshold.scalar())
    per_value = candidates.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("long").alias(rank_name)
    )
    return candidates.join(F.broadcast(ranks), value, "inner")


def top_customers_by_spend(metrics: DataFrame, k: int = 100) -> DataFrame:
    """The customers whose spend rank is within the top ``k``, with their booking counts."""
    ranked = top_by_rank(metrics, "total_spent_usd", k, "spend_rank")
    return ranked.select(
        "customer_id", "first_name", "last_name", "total_bookings", "total_spent_usd", "spend_rank"
    )
