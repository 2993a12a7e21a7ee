"""Business reports and data-health reports built on the staged tables and the fact.

Wherever a report rolls bookings up to an adventure, a customer or a
category, the fact is first aggregated by its foreign key (map-side combined,
so the flagship adventure or the walk-in customer never lands whole in one
task) and only the per-key rollup is joined to the dimension.  Exact
medians and percentiles are read off per-value counts, whose size is bounded
by the number of distinct day counts rather than by the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basecamp.functions.joins import left_join_non_null, partitions_for
from basecamp.functions.measures import as_date, count_where, days_between, money, ratio, utc_date
from basecamp.operators.versions import latest_versions
from basecamp.schemas import BOOKING_STATUSES


def _flag_matches(child: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Child rows with a boolean ``flag``: whether the non-NULL reference finds a parent key.

    The distinct parent keys are the right side of a left join, so the child
    side is preserved and a hot key on it can be split by adaptive execution;
    rows with a NULL reference bypass the join.
    """
    keys = parent_keys.where(F.col("_k").isNotNull()).distinct().select(F.col("_k").alias(column), F.lit(True).alias(flag))
    joined = left_join_non_null(child, keys, column)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# --- data health ------------------------------------------------------------


def orphaned_rows_report(
    stg_customers: DataFrame,
    stg_adventures: DataFrame,
    stg_bookings: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
) -> DataFrame:
    """Per relation: child rows whose reference finds no parent, rows with a NULL reference, orphaned money."""
    relations = [
        ("payments_to_bookings", stg_payments, "booking_id", stg_bookings, "booking_id", F.col("amount_usd")),
        ("reviews_to_bookings", stg_reviews, "booking_id", stg_bookings, "booking_id", None),
        ("bookings_to_customers", stg_bookings, "customer_id", stg_customers, "customer_id", None),
        ("bookings_to_adventures", stg_bookings, "adventure_id", stg_adventures, "adventure_id", None),
    ]
    parts = []
    for relation, child, column, parent, field, amount in relations:
        flagged = _flag_matches(child, column, parent.select(F.col(field).alias("_k")), "_found")
        orphan = F.col(column).isNotNull() & ~F.col("_found")
        orphan_amount = F.sum(F.when(orphan, amount)) if amount is not None else F.lit(None)
        parts.append(
            flagged.agg(
                F.lit(relation).alias("relation"),
                count_where(orphan).alias("orphan_rows"),
                count_where(F.col(column).isNull()).alias("null_rows"),
                money(F.coalesce(orphan_amount, F.lit(0))).alias("orphan_amount_usd"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def revenue_reconciliation(
    stg_bookings: DataFrame,
    stg_payments: DataFrame,
    fct: DataFrame,
    customer_metrics: DataFrame,
    adventure_report: DataFrame,
) -> DataFrame:
    """Money totals at each stage and their drift from the payments that match a booking."""
    booking_keys = stg_bookings.select("booking_id").where(F.col("booking_id").isNotNull())
    matched = stg_payments.join(booking_keys, "booking_id", "left_semi")

    def total(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.lit(name).alias("measure"), money(F.coalesce(F.sum(column), F.lit(0))).alias("total_usd"))

    totals = (
        total("staged_payments", stg_payments, "amount_usd")
        .unionByName(total("matched_payments", matched, "amount_usd"))
        .unionByName(total("fct_bookings", fct, "total_paid_usd"))
        .unionByName(total("customer_metrics", customer_metrics, "total_spent_usd"))
        .unionByName(total("adventure_reporting", adventure_report, "total_revenue_usd"))
    )
    base = F.max(F.when(F.col("measure") == "matched_payments", F.col("total_usd"))).over(Window.partitionBy())
    return totals.select("measure", "total_usd", money(F.col("total_usd") - base).alias("delta_usd"))


def duplicate_delivery_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, exact re-deliveries and keys delivered in conflicting versions.

    One chain of aggregates per table: whole rows (loaded_at included; NULLs
    compare equal), then business versions (loaded_at ignored), then keys.
    """
    parts = []
    for name, raw in raw_tables.items():
        key = raw.columns[0]
        business = [c for c in raw.columns if c != "loaded_at"]
        whole_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
        versions = whole_rows.groupBy(*business).agg(
            F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_whole")
        )
        per_key = versions.groupBy(key).agg(
            F.sum("_rows").alias("_rows"), F.sum("_whole").alias("_whole"), F.count(F.lit(1)).alias("_versions")
        )
        parts.append(
            per_key.agg(
                F.lit(f"raw_{name}").alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
                count_where(F.col(key).isNotNull()).alias("distinct_keys"),
                F.coalesce(F.sum("_rows") - F.sum("_whole"), F.lit(0)).cast("long").alias("exact_copies"),
                count_where(F.col(key).isNotNull() & (F.col("_versions") > 1)).alias("conflicting_keys"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


BOOKING_RULES = (
    "null_customer_id",
    "null_adventure_id",
    "unknown_customer",
    "unknown_adventure",
    "bad_status",
    "trip_before_booking",
    "bad_travelers",
)


def booking_reason(found_customer: Column, found_adventure: Column) -> Column:
    """The first booking rule a row breaks, or NULL when it breaks none (rules in ``BOOKING_RULES`` order)."""
    status = F.col("status")
    trip, booked, travelers = F.col("trip_date"), F.col("booking_date"), F.col("num_travelers")
    return (
        F.when(F.col("customer_id").isNull(), "null_customer_id")
        .when(F.col("adventure_id").isNull(), "null_adventure_id")
        .when(~found_customer, "unknown_customer")
        .when(~found_adventure, "unknown_adventure")
        .when(status.isNull() | ~status.isin(*BOOKING_STATUSES), "bad_status")
        .when(trip.isNull() | (trip < booked), "trip_before_booking")
        .when(travelers.isNull() | (travelers < 1), "bad_travelers")
    )


def quarantine_invalid_bookings(
    stg_bookings: DataFrame, stg_customers: DataFrame, stg_adventures: DataFrame
) -> DataFrame:
    """Every staged booking row with ``reason``: the first rule it breaks, NULL for valid rows.

    Parent lookups are left joins against the distinct parent keys, so the
    booking side is the preserved side and a hot customer can be split by
    adaptive execution.
    """
    flagged = _flag_matches(stg_bookings, "customer_id", stg_customers.select(F.col("customer_id").alias("_k")), "_fc")
    flagged = _flag_matches(flagged, "adventure_id", stg_adventures.select(F.col("adventure_id").alias("_k")), "_fa")
    return flagged.select(*stg_bookings.columns, booking_reason(F.col("_fc"), F.col("_fa")).alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per quarantine reason (NULL for valid rows)."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def date_sanity_report(stg_bookings: DataFrame, stg_customers: DataFrame, far_days: int = 365) -> DataFrame:
    """One row per booking row and broken date rule: trip before booking, booked before signup, trip far ahead.

    For ``booked_before_signup`` the signup shown is the latest signup date
    among the customer's rows, the one the booking precedes.  Only that rule
    needs the customers; it is an inner join, so bookings without a customer
    never enter the shuffle.
    """
    null_date = F.lit(None).cast("date")
    columns = ["booking_id", "rule", "booking_date", "trip_date", "signup_date"]
    own_rules = F.array(
        F.when(F.col("trip_date") < F.col("booking_date"), F.lit("trip_before_booking")),
        F.when(days_between("booking_date", "trip_date") > far_days, F.lit("trip_far_ahead")),
    )
    own = stg_bookings.select(
        "booking_id", F.explode(F.filter(own_rules, lambda r: r.isNotNull())).alias("rule"),
        "booking_date", "trip_date", null_date.alias("signup_date"),
    )
    signup = (
        stg_customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("signup_date").alias("signup_date"))
    )
    early = (
        stg_bookings.join(signup, "customer_id", "inner")
        .where(F.col("booking_date") < F.col("signup_date"))
        .select("booking_id", F.lit("booked_before_signup").alias("rule"), "booking_date", "trip_date", "signup_date")
    )
    return own.select(*columns).unionByName(early.select(*columns))


def cumulative_counts(counts: DataFrame, groups: list[str], value: str, weight: str) -> DataFrame:
    """Add ``_cum`` (weight of values <= this one) and ``_total`` (group weight) to a per-value count table.

    The window runs over distinct values only, so its size is bounded by the
    value domain (for example, day counts), not by the number of rows.
    """
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))
    return counts.select(
        "*",
        F.sum(weight).over(by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum(weight).over(by_group).alias("_total"),
    )


def lower_percentile(value: str, q_numerator: int, q_denominator: int) -> Column:
    """Over a ``cumulative_counts`` table: smallest value whose cumulative weight reaches q of the total."""
    reached = F.col("_cum") * F.lit(q_denominator) >= F.col("_total") * F.lit(q_numerator)
    return F.min(F.when(reached, F.col(value)))


def late_arrival_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table with a business date: rows, late rows (over one day), largest and 99th-percentile lag.

    lag_days counts whole days from the business date to the UTC date the row
    was loaded.
    """
    business_dates = {
        "customers": "signup_date",
        "bookings": "booking_date",
        "payments": "payment_date",
        "reviews": "review_date",
    }
    parts = []
    for name, column in business_dates.items():
        if name not in raw_tables:
            continue
        lags = (
            raw_tables[name]
            .where(F.col(column).isNotNull())
            .select(days_between(F.col(column), utc_date("loaded_at")).cast("int").alias("lag"))
            .groupBy("lag")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parts.append(
            cumulative_counts(lags, [], "lag", "_n").agg(
                F.lit(f"raw_{name}").alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("lag") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("late_rows"),
                F.max("lag").alias("max_lag_days"),
                lower_percentile("lag", 99, 100).alias("p99_lag_days"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- business reports -------------------------------------------------------


def monthly_booking_revenue(fct: DataFrame) -> DataFrame:
    """Per booking month: fact rows, cancellations, payment revenue (refunds included) and travellers."""
    return (
        fct.groupBy(F.trunc("booking_date", "month").alias("booking_month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            count_where(F.col("status") == "cancelled").alias("cancelled"),
            money(F.coalesce(F.sum("total_paid_usd"), F.lit(0))).alias("revenue_usd"),
            F.coalesce(F.sum(F.col("num_travelers").cast("long")), F.lit(0)).cast("long").alias("travelers"),
        )
    )


def _adventure_rollup(fct: DataFrame, *measures: Column) -> DataFrame:
    return fct.where(F.col("adventure_id").isNotNull()).groupBy("adventure_id").agg(*measures)


def cancellation_rate_by_category(dim_adventures: DataFrame, fct: DataFrame) -> DataFrame:
    """Per (category, difficulty) of the catalogue: booked fact rows, cancellations and their share."""
    rollup = _adventure_rollup(
        fct,
        F.count("booking_id").alias("_b"),
        count_where(F.col("status") == "cancelled").alias("_c"),
    )
    joined = dim_adventures.select("adventure_id", "category", "difficulty").join(rollup, "adventure_id", "left")
    bookings = F.coalesce(F.sum("_b"), F.lit(0)).cast("long")
    cancelled = F.coalesce(F.sum("_c"), F.lit(0)).cast("long")
    return joined.groupBy("category", "difficulty").agg(
        bookings.alias("bookings"), cancelled.alias("cancelled"), ratio(cancelled, bookings).alias("cancellation_rate")
    )


def repeat_customer_rate_by_country(customer_metrics: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per delivered country value: customers, repeat customers, their share and their lifetime spend."""
    countries = dim_customers.select("customer_id", "first_name", "last_name", "country").distinct()
    joined = customer_metrics.join(
        countries,
        (customer_metrics["customer_id"] == countries["customer_id"])
        & customer_metrics["first_name"].eqNullSafe(countries["first_name"])
        & customer_metrics["last_name"].eqNullSafe(countries["last_name"]),
        "inner",
    ).select(customer_metrics["customer_id"], "country", "is_repeat_customer", "total_spent_usd")
    customers = F.count_distinct("customer_id")
    repeaters = F.count_distinct(F.when(F.col("is_repeat_customer"), F.col("customer_id")))
    return joined.groupBy("country").agg(
        customers.alias("customers"),
        repeaters.alias("repeat_customers"),
        ratio(repeaters, customers).alias("repeat_rate"),
        money(F.coalesce(F.sum("total_spent_usd"), F.lit(0))).alias("spend_usd"),
    )


def payment_method_mix(stg_payments: DataFrame) -> DataFrame:
    """Per (payment_method, payment_status): rows, amount, and share of all non-NULL amounts."""
    mix = stg_payments.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"),
        money(F.coalesce(F.sum("amount_usd"), F.lit(0))).alias("amount_usd"),
    )
    grand_total = F.sum("amount_usd").over(Window.partitionBy())
    return mix.select("*", ratio(F.col("amount_usd"), grand_total).alias("share_of_amount"))


def refund_rate_by_adventure(dim_adventures: DataFrame, fct: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per adventure: booked fact rows, rows with a refund, their share and the refunded money."""
    refunded = (
        stg_payments.where((F.col("payment_status") == "refunded") & F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sum("amount_usd").alias("_refunded"))
    )
    per_row = fct.select("booking_id", "adventure_id", "has_refund").join(refunded, "booking_id", "left")
    rollup = _adventure_rollup(
        per_row,
        F.count("booking_id").alias("_b"),
        count_where(F.col("has_refund")).alias("_r"),
        F.sum("_refunded").alias("_usd"),
    )
    joined = dim_adventures.select("adventure_id").join(rollup, "adventure_id", "left")
    bookings = F.coalesce(F.col("_b"), F.lit(0)).cast("long")
    refunds = F.coalesce(F.col("_r"), F.lit(0)).cast("long")
    return joined.select(
        "adventure_id",
        bookings.alias("bookings"),
        refunds.alias("refunded_bookings"),
        ratio(refunds, bookings).alias("refund_rate"),
        money(F.coalesce(F.col("_usd"), F.lit(0))).alias("refunded_usd"),
    )


def rating_distribution_by_adventure(
    stg_reviews: DataFrame, stg_bookings: DataFrame, dim_adventures: DataFrame
) -> DataFrame:
    """Per (adventure, delivered rating): matched review rows and their share of the adventure's reviews."""
    matched = stg_reviews.where(F.col("booking_id").isNotNull()).join(
        stg_bookings.select("booking_id", "adventure_id"), "booking_id", "inner"
    )
    per_rating = (
        matched.where(F.col("adventure_id").isNotNull())
        .groupBy("adventure_id", "rating")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_rating.join(dim_adventures.select("adventure_id"), "adventure_id", "inner")
    reviews = joined.groupBy("adventure_id", "rating").agg(F.sum("_n").cast("long").alias("reviews"))
    per_adventure = F.sum("reviews").over(Window.partitionBy("adventure_id"))
    return reviews.select("adventure_id", "rating", "reviews", ratio(F.col("reviews"), per_adventure).alias("share"))


def _with_cohort(per_month: DataFrame, stg_customers: DataFrame, partitions: int) -> DataFrame:
    """Rows per (customer_id, month) of customers with a customer row, with ``cohort_month`` and ``months_since``.

    A customer has one row for each month here, so even the busiest account
    is small, and a single sort serves both the join and the first month.
    """
    known = stg_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        per_month.repartition(partitions, "customer_id")
        .join(known, "customer_id", "left_semi")
        .withColumn("cohort_month", cohort_month)
        .where(F.col("cohort_month").isNotNull())
        .withColumn("months_since", months_since.cast("int"))
    )


def _cohort_size(customers: str) -> Column:
    """Customers of the cohort: those of its first month, in which each of them booked."""
    return F.max(F.when(F.col("months_since") == 0, F.col(customers))).over(Window.partitionBy("cohort_month"))


def booking_cohort_retention(stg_bookings: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Customers by month of first booking, and how many of them book in each later month."""
    booked = stg_bookings.where(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull()).select(
        "customer_id", F.trunc("booking_date", "month").alias("month")
    )
    partitions = partitions_for(booked)
    activity = booked.repartition(partitions, "customer_id", "month").distinct()
    active = (
        _with_cohort(activity, stg_customers, partitions)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.select("cohort_month", "months_since", _cohort_size("active_customers").alias("cohort_size"), "active_customers")


def lead_time_by_difficulty(stg_bookings: DataFrame, stg_adventures: DataFrame) -> DataFrame:
    """Per delivered difficulty: bookings with a trip date, min, max, mean and lower-median lead days."""
    lead = days_between("booking_date", "trip_date").cast("int")
    per_adventure = (
        stg_bookings.where(F.col("trip_date").isNotNull() & F.col("adventure_id").isNotNull())
        .groupBy("adventure_id", lead.alias("lead_days"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_value = (
        per_adventure.join(stg_adventures.select("adventure_id", "difficulty"), "adventure_id", "inner")
        .groupBy("difficulty", "lead_days")
        .agg(F.sum("_n").alias("_n"))
    )
    return cumulative_counts(per_value, ["difficulty"], "lead_days", "_n").groupBy("difficulty").agg(
        F.sum("_n").cast("long").alias("bookings"),
        F.min("lead_days").alias("min_days"),
        F.max("lead_days").alias("max_days"),
        (F.sum(F.col("lead_days") * F.col("_n")) / F.sum("_n")).alias("avg_days"),
        lower_percentile("lead_days", 1, 2).alias("median_days"),
    )


def inactive_adventure_bookings(dim_adventures: DataFrame, fct: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per inactive adventure with bookings: open (confirmed, trip on or after ``as_of``) bookings and travellers."""
    is_open = (F.col("status") == "confirmed") & (F.col("trip_date") >= as_date(as_of))
    rollup = _adventure_rollup(
        fct,
        count_where(is_open).alias("open_bookings"),
        F.coalesce(F.sum(F.when(is_open, F.col("num_travelers").cast("long"))), F.lit(0)).cast("long").alias("open_travelers"),
        money(F.coalesce(F.sum(F.when(is_open, F.col("total_paid_usd"))), F.lit(0))).alias("paid_usd"),
        F.count(F.lit(1)).alias("all_bookings"),
    )
    inactive = dim_adventures.where(F.col("is_active") == F.lit(False)).select("adventure_id", "adventure_name")
    return inactive.join(rollup, "adventure_id", "inner").select(
        "adventure_id", "adventure_name", "open_bookings", "open_travelers", "paid_usd", "all_bookings"
    )


def status_transition_report(raw_bookings: DataFrame) -> DataFrame:
    """Status changes between consecutive deliveries of a booking, with how many bookings show each."""
    deliveries = raw_bookings.select("booking_id", "loaded_at", "status").dropDuplicates(["booking_id", "loaded_at"])
    order = Window.partitionBy("booking_id").orderBy("loaded_at")
    pairs = deliveries.select(
        "booking_id", F.lag("status").over(order).alias("from_status"), F.col("status").alias("to_status"),
        F.row_number().over(order).alias("_seq"),
    ).where((F.col("_seq") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("booking_id").alias("bookings")
    )


# --- sketches ---------------------------------------------------------------


def approx_distinct_customers_per_adventure(stg_bookings: DataFrame, precision: int = 14) -> DataFrame:
    """Per adventure: HyperLogLog estimate of distinct customers and exact rows.

    A sketch has at most ``2 ** precision`` registers (0.8% relative error at
    14) and stays a short list while an adventure has few customers.
    """
    return (
        stg_bookings.where(F.col("adventure_id").isNotNull())
        .groupBy("adventure_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("approx_customers"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )


def approx_payment_quantiles(stg_payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per delivered payment status: rows and approximate 50th, 90th and 99th percentile amounts.

    Greenwald-Khanna summaries are merged across partitions; the rank error
    is at most ``1 / accuracy`` of the rows.
    """
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        stg_payments.where(F.col("amount_usd").isNotNull())
        .groupBy("payment_status")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "payment_status",
            "n",
            F.col("_q")[0].alias("p50_usd"),
            F.col("_q")[1].alias("p90_usd"),
            F.col("_q")[2].alias("p99_usd"),
        )
    )


def frequent_adventures(stg_bookings: DataFrame, support: float = 0.01) -> DataFrame:
    """Adventures holding at least ``support`` of all booking rows, with their row counts and shares.

    One aggregation pass gives per-adventure counts (combined map-side, so the
    flagship never sits whole in one task) and the row total; the counts
    reported are exact, well within the allowed error.
    """
    per_adventure = stg_bookings.groupBy("adventure_id").agg(F.count(F.lit(1)).alias("approx_bookings"))
    total = F.sum("approx_bookings").over(Window.partitionBy())
    shares = per_adventure.select("adventure_id", "approx_bookings", ratio(F.col("approx_bookings"), total).alias("share"))
    return shares.where(F.col("adventure_id").isNotNull() & (F.col("share") >= support))


def payment_shortfall_report(fct: DataFrame, dim_adventures: DataFrame) -> DataFrame:
    """Completed and confirmed fact rows whose payments differ from the amount due.

    due_usd is the adventure's list price times the party size; shortfall_usd
    is due minus paid (negative when overpaid).  state is ``unpaid``,
    ``part_paid`` or ``overpaid``.  Rows whose amount due is unknown (no
    price, no party size or an unknown adventure) are left out.
    """
    prices = dim_adventures.where(F.col("adventure_id").isNotNull()).groupBy("adventure_id").agg(
        F.max("price_usd").alias("_price"), F.count(F.lit(1)).alias("_rows")
    ).where(F.col("_rows") == 1)
    rows = left_join_non_null(
        fct.where(F.col("status").isin("completed", "confirmed")).select(
            "booking_id", "adventure_id", "status", "num_travelers", "total_paid_usd"
        ),
        prices.drop("_rows"),
        "adventure_id",
    )
    due = money(F.col("_price") * F.col("num_travelers"))
    shortfall = money(due - F.col("total_paid_usd"))
    state = (
        F.when(F.col("total_paid_usd") == 0, "unpaid")
        .when(F.col("total_paid_usd") < due, "part_paid")
        .otherwise("overpaid")
    )
    return rows.where(due.isNotNull() & (due != F.col("total_paid_usd"))).select(
        "booking_id",
        "adventure_id",
        "status",
        due.alias("due_usd"),
        F.col("total_paid_usd").alias("paid_usd"),
        shortfall.alias("shortfall_usd"),
        state.alias("state"),
    )


def customer_value_by_cohort(fct: DataFrame, stg_customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spend curve per first-booking cohort: what a cohort's customers paid in each later month, and in total so far.

    Customers are those with a customer row; a customer's cohort is the month
    of their earliest booking.  Per (cohort_month, months_since): bookings
    made in that month, their payments (refunds included, as in the fact),
    the cohort's running total and that total per cohort customer.  The fact
    is dealt into ``partitions`` parts, by default as many as its size needs.
    """
    partitions = partitions or partitions_for(fct)
    per_month = (
        fct.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("booking_date", "month").alias("month"), "total_paid_usd")
        .repartition(partitions, "customer_id", "month")
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("_b"), F.sum("total_paid_usd").alias("_paid"))
    )
    curve = (
        _with_cohort(per_month, stg_customers, partitions)
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count(F.lit(1)).alias("_customers"),
            F.sum("_b").cast("long").alias("bookings"),
            money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("spend_usd"),
        )
        .withColumn("cohort_size", _cohort_size("_customers"))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = money(F.sum("spend_usd").over(so_far))
    return curve.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "bookings",
        "spend_usd",
        cumulative.alias("cumulative_spend_usd"),
        ratio(cumulative, F.col("cohort_size")).alias("spend_per_customer_usd"),
    )


def departure_utilisation(raw_bookings: DataFrame, group_limits: DataFrame) -> DataFrame:
    """Places taken per adventure and trip date against the adventure's group size limit.

    A booking counts with its latest delivery, so delivering a row again changes nothing.
    Only the status ``cancelled``, exactly so written, frees its places.  utilisation is a
    fraction, above 1 when overbooked and NULL without a limit or with one of zero.
    """
    taken = latest_versions(raw_bookings, "booking_id").where(
        ~F.col("status").eqNullSafe("cancelled") & F.col("adventure_id").isNotNull() & F.col("trip_date").isNotNull()
    )
    departures = taken.groupBy("adventure_id", "trip_date").agg(
        F.count(F.lit(1)).alias("bookings"), F.coalesce(F.sum("num_travelers"), F.lit(0)).cast("long").alias("booked_travelers")
    )
    limited = departures.join(group_limits.select("adventure_id", "max_travelers"), "adventure_id", "left")
    return limited.withColumn("utilisation", ratio(F.col("booked_travelers"), F.col("max_travelers")))
