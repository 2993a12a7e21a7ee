"""Runnable jobs over a landing folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the five raw
inputs (``raw_customers.parquet`` ... ``raw_reviews.parquet``), runs one model,
report, check or job on the whole of that data and returns the result as a
DataFrame.  Jobs that publish write under ``root`` (by default a ``basecamp``
folder in the session's warehouse directory) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.functions.joins import partitions_for
from basecamp.operators import analytics, generate, history, identity, learning, marts, quality, reporting, suggestions, versions
from basecamp.plans import build, clean, incremental
from basecamp.plans.models import ModelSet
from basecamp.sources import csv_files, publish
from basecamp.sources.key_ranges import KeyRangeTable
from basecamp.sources.raw import RawInputs, read_raw
from basecamp.sources.raw import scan_source as _scan_source
from basecamp.sources.storage import checkpoint_dir, new_version, output_root
from basecamp.schemas import BOOKING_STATUSES

AsOf = dt.date | str | None


def models(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> ModelSet:
    """All models over the raw inputs in ``data_dir`` for run date ``as_of`` (default: today)."""
    return ModelSet(RawInputs.from_folder(spark, data_dir), as_of)


# --- raw access and staging -------------------------------------------------


def scan_source(spark: SparkSession, data_dir: str, name: str = "bookings") -> DataFrame:
    """One raw input by name (customers, adventures, bookings, payments or reviews), all columns."""
    return _scan_source(spark, name, data_dir)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: the six business columns of every raw customer row, typed and unchanged."""
    return models(spark, data_dir).stg_customers


def stg_adventures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalogue: all eight columns of every raw adventure row, inactive ones included."""
    return models(spark, data_dir).stg_adventures


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bookings: seven business columns of every raw booking row; repeated deliveries kept."""
    return models(spark, data_dir).stg_bookings


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments: six business columns of every raw payment row, as delivered."""
    return models(spark, data_dir).stg_payments


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews: five business columns of every raw review row, texts untouched."""
    return models(spark, data_dir).stg_reviews


# --- core marts -------------------------------------------------------------


def dim_customers(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customer dimension: every staged customer row with its signed tenure in days at ``as_of``."""
    return models(spark, data_dir, as_of).dim_customers


def dim_adventures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adventure dimension: the staged catalogue passed through."""
    return models(spark, data_dir).dim_adventures


def payment_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking key: total paid (all statuses), payment rows, last payment date, any refund."""
    return models(spark, data_dir).payment_agg


def int_reviews_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking key: mean rating, review rows and latest review date."""
    return models(spark, data_dir).int_reviews_agg


def int_bookings_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged booking row with its booking's payment totals, without fan-out."""
    return models(spark, data_dir).int_bookings_with_payments


def fct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking fact: payment totals and review summary on every staged booking row."""
    return models(spark, data_dir).fct_bookings


# --- reports ----------------------------------------------------------------


def customer_bookings(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every customer row paired with each of its fact rows; customers without bookings kept once."""
    return models(spark, data_dir, as_of).customer_bookings


def adventure_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adventure paired with each fact row booking it; unbooked adventures kept once."""
    return models(spark, data_dir).adventure_bookings


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: bookings by status, lifetime spend, review-weighted rating, first and last booking, repeat flag."""
    return models(spark, data_dir).customer_metrics


def adventure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adventure: bookings, cancellations and their rate, payment revenue, review-weighted rating."""
    return models(spark, data_dir).adventure_metrics


def adventure_reporting(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The adventure report, stored as table ``marts.adventure_reporting`` (replacing earlier rows) and read back."""
    report = models(spark, data_dir).adventure_reporting
    location = f"{output_root(spark, root)}/marts/adventure_reporting"
    return publish.publish_table(report, "marts.adventure_reporting", location)


def top_adventures_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Adventures whose dense revenue rank is at most ``k`` (ties included), for a leaderboard."""
    return reporting.top_adventures_by_revenue(models(spark, data_dir).adventure_reporting, k)


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category dense revenue ranks; the report's rows without its global rank, which is not needed."""
    return reporting.category_revenue_ranking(models(spark, data_dir).adventure_metrics)


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The customers whose spend rank is at most ``k`` (ties at the boundary included)."""
    return reporting.top_customers_by_spend(models(spark, data_dir).customer_metrics, k)


# --- data checks ------------------------------------------------------------


def check_unique(spark: SparkSession, data_dir: str, model: str = "stg_bookings", column: str = "booking_id") -> DataFrame:
    """Repeated non-NULL values of a key column (default: staged booking ids)."""
    return quality.check_unique(models(spark, data_dir).model(model), column)


def check_not_null(spark: SparkSession, data_dir: str, model: str = "stg_bookings", column: str = "customer_id") -> DataFrame:
    """Rows with a NULL in a required column (default: staged bookings without a customer)."""
    return quality.check_not_null(models(spark, data_dir).model(model), column)


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    model: str = "stg_bookings",
    column: str = "status",
    values: tuple = BOOKING_STATUSES,
) -> DataFrame:
    """Values outside an accepted list (default: booking statuses)."""
    return quality.check_accepted_values(models(spark, data_dir).model(model), column, values)


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    child: str = "stg_payments",
    column: str = "booking_id",
    parent: str = "stg_bookings",
    field: str = "booking_id",
) -> DataFrame:
    """Child rows whose reference finds no parent (default: payments of unknown bookings)."""
    m = models(spark, data_dir)
    return quality.check_relationships(m.model(child), column, m.model(parent), field)


def quality_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The 35 declared checks over staging, core marts and reports: one row per check with its failures.

    The fact is worked out once, in a checkpoint that its own checks and both reports read.
    """
    checkpoint_dir(spark)
    m = models(spark, data_dir, as_of)
    m = m.with_marts(fct_bookings=m.fct_bookings.checkpoint())
    names = {c.model for c in quality.DECLARED_CHECKS} | {c.parent for c in quality.DECLARED_CHECKS if c.parent}
    tables = {name: m.model(name) for name in names}
    return quality.check_failures(tables, quality.DECLARED_CHECKS)


# --- data health ------------------------------------------------------------


def orphaned_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation: child rows whose reference finds no parent, NULL references and orphaned money."""
    m = models(spark, data_dir)
    return analytics.orphaned_rows_report(m.stg_customers, m.stg_adventures, m.stg_bookings, m.stg_payments, m.stg_reviews)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money totals of staged payments, matched payments, the fact and both reports, with their drift."""
    m = models(spark, data_dir)
    return analytics.revenue_reconciliation(m.stg_bookings, m.stg_payments, m.fct_bookings, m.customer_metrics, m.adventure_metrics)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct keys, exact re-deliveries and keys with conflicting versions."""
    return analytics.duplicate_delivery_report(RawInputs.from_folder(spark, data_dir).as_dict())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows loaded more than a day after their business date, largest and 99th-percentile lag."""
    return analytics.late_arrival_report(RawInputs.from_folder(spark, data_dir).as_dict())


def quarantine_invalid_bookings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Classify every staged booking row; store valid rows and quarantined rows with their reason.

    Writes ``quality.valid_bookings`` and ``quality.quarantined_bookings``
    (replacing earlier rows) and the rows per reason as
    ``quality.quarantine_reason_counts``, and returns both row tables read
    back as one table with a ``reason`` column that is NULL for valid rows.
    """
    m = models(spark, data_dir)
    classified = analytics.quarantine_invalid_bookings(m.stg_bookings, m.stg_customers, m.stg_adventures)
    base = output_root(spark, root)
    valid = publish.publish_table(
        classified.where(F.col("reason").isNull()).drop("reason"), "quality.valid_bookings", f"{base}/quality/valid_bookings"
    )
    quarantined = publish.publish_table(
        classified.where(F.col("reason").isNotNull()), "quality.quarantined_bookings", f"{base}/quality/quarantined_bookings"
    )
    stored = valid.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)
    publish.publish_table(
        analytics.reason_counts(stored), "quality.quarantine_reason_counts", f"{base}/quality/quarantine_reason_counts"
    )
    return stored


def date_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose dates contradict each other or the customer's signup, one row per broken rule."""
    m = models(spark, data_dir)
    return analytics.date_sanity_report(m.stg_bookings, m.stg_customers)


# --- business reports -------------------------------------------------------


def monthly_booking_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking month: fact rows, cancellations, payment revenue and travellers."""
    return analytics.monthly_booking_revenue(models(spark, data_dir).fct_bookings)


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue (category, difficulty): booked fact rows, cancellations and their share."""
    m = models(spark, data_dir)
    return analytics.cancellation_rate_by_category(m.dim_adventures, m.fct_bookings)


def repeat_customer_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered country: customers, repeat customers, their share and lifetime spend."""
    m = models(spark, data_dir)
    return analytics.repeat_customer_rate_by_country(m.customer_metrics, m.dim_customers)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (payment method, payment status): rows, amount and share of all amounts."""
    return analytics.payment_method_mix(models(spark, data_dir).stg_payments)


def refund_rate_by_adventure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adventure: booked rows, rows with a refund, their share and the refunded money."""
    m = models(spark, data_dir)
    return analytics.refund_rate_by_adventure(m.dim_adventures, m.fct_bookings, m.stg_payments)


def rating_distribution_by_adventure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adventure and delivered star rating: review rows and their share, for histograms."""
    m = models(spark, data_dir)
    return analytics.rating_distribution_by_adventure(m.stg_reviews, m.stg_bookings, m.dim_adventures)


def booking_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first booking, and how many book again in each later month."""
    m = models(spark, data_dir)
    return analytics.booking_cohort_retention(m.stg_bookings, m.stg_customers)


def lead_time_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered difficulty: days from booking to trip (min, max, mean, lower median)."""
    m = models(spark, data_dir)
    return analytics.lead_time_by_difficulty(m.stg_bookings, m.stg_adventures)


def inactive_adventure_bookings(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Open bookings on adventures no longer sold, per adventure, for operations to contact."""
    m = models(spark, data_dir)
    return analytics.inactive_adventure_bookings(m.dim_adventures, m.fct_bookings, as_of)


def departure_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers booked per adventure and trip date against the group size limit, for operations planning."""
    limits = spark.read.parquet(f"{data_dir.rstrip('/')}/raw_group_limits.parquet")
    return analytics.departure_utilisation(RawInputs.from_folder(spark, data_dir).bookings, limits)


def adventures_booked_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each adventure, the ``k`` active ones that share most customers with it, to suggest a next trip."""
    raw = RawInputs.from_folder(spark, data_dir)
    return suggestions.adventures_booked_together(raw.adventures, raw.bookings, k)


def status_transition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive deliveries of a booking, with the bookings showing each."""
    return analytics.status_transition_report(RawInputs.from_folder(spark, data_dir).bookings)


def approx_distinct_customers_per_adventure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adventure: HyperLogLog estimate of distinct customers and exact booking rows."""
    return analytics.approx_distinct_customers_per_adventure(models(spark, data_dir).stg_bookings)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment status: approximate median, 90th and 99th percentile amounts."""
    return analytics.approx_payment_quantiles(models(spark, data_dir).stg_payments)


def frequent_adventures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adventures holding at least 1% of all booking rows, with their counts and shares."""
    return analytics.frequent_adventures(models(spark, data_dir).stg_bookings)


# --- current-version tables and identity ------------------------------------


def _fresh_location(spark: SparkSession, root: str | None, name: str) -> str:
    """A new folder for one run of a job that keeps state of its own."""
    return f"{output_root(spark, root)}/{name}/run-{new_version()}"


def merge_booking_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the raw booking deliveries into the current-bookings table at ``target``; return it.

    The table holds the latest delivered row of each booking.  Re-applying a
    batch changes nothing.  Without ``target`` a new table location is used.
    """
    return _merge_current(spark, RawInputs.from_folder(spark, data_dir).bookings, "booking_id", target or _fresh_location(spark, None, "current_bookings"))


def latest_customer_version(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the raw customer deliveries into the current-customers table at ``target``; return it."""
    return _merge_current(spark, RawInputs.from_folder(spark, data_dir).customers, "customer_id", target or _fresh_location(spark, None, "current_customers"))


def _merge_current(spark: SparkSession, batch: DataFrame, key: str, location: str) -> DataFrame:
    """Only key ranges that the batch touches are rewritten."""
    stored = KeyRangeTable(spark, location, key).update(batch, lambda current, rows: versions.merge_latest(current, rows, key))
    return stored if stored is not None else batch


def customer_history(spark: SparkSession, data_dir: str, target: str | None = None, span: int = 1_000_000) -> DataFrame:
    """Bring the stored customer history at ``target`` up to date with the landed customer rows; return it.

    One row per version of a customer's record with the period in which it was valid.  Only
    key ranges with landed rows are rewritten.  Without ``target`` a new table is started.
    """
    table = KeyRangeTable(spark, target or _fresh_location(spark, None, "customer_history"), "customer_id", span)
    landed = RawInputs.from_folder(spark, data_dir).customers
    merged = table.update(landed, lambda stored, rows: history.merge_history(stored, rows, "customer_id", history.CUSTOMER_VALUES))
    return merged if merged is not None else history.merge_history(None, landed, "customer_id", history.CUSTOMER_VALUES)


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped by shared (trimmed, lower-cased) e-mail addresses, directly or transitively."""
    return identity.email_components(models(spark, data_dir).stg_customers)


# --- files, views and tables ------------------------------------------------


def write_csv(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Write staged reviews as CSV (review_id, booking_id, rating, review_text, review_date) and read them back."""
    reviews = models(spark, data_dir).stg_reviews
    columns = ["review_id", "booking_id", "rating", "review_text", "review_date"]
    path = destination or f"{_fresh_location(spark, None, 'csv')}/stg_reviews"
    csv_files.write_csv(reviews, path, columns)
    return csv_files.read_written_csv(spark, path, reviews.select(*columns))


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw bookings as a catalog table and publish ``staging.stg_bookings`` over it."""
    build.register_raw_inputs(spark, data_dir)
    return publish.publish_view(spark, "staging.stg_bookings", "raw.raw_bookings", build.staging_view_columns("bookings"))


def publish_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the adventure report as ``marts.adventure_reporting`` and read it back."""
    return adventure_reporting(spark, data_dir, root)


def publish_fact_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the booking fact partitioned by booking month (``marts.fct_bookings_by_month``); read it back.

    A reader filtering on ``booking_month`` scans only those partitions.  Rows
    are gathered by month before the write, and a large month is split over
    several tasks.
    """
    fact = models(spark, data_dir).fct_bookings
    by_month = fact.withColumn("booking_month", F.trunc("booking_date", "month"))
    location = f"{output_root(spark, root)}/marts/fct_bookings_by_month"
    return publish.publish_table(
        by_month.hint("rebalance", "booking_month"), "marts.fct_bookings_by_month", location, partition_by=["booking_month"]
    ).select(*by_month.columns)


def publish_layers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw tables, staging views and marts into the raw, staging and marts schemas."""
    return build.publish_layers(spark, data_dir, root=root)


# --- build and refresh jobs -------------------------------------------------


def build_all_models(spark: SparkSession, data_dir: str, root: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Publish the five staging views and five mart tables for ``as_of`` without checks; list them."""
    return build.build_all_models(spark, data_dir, root, as_of)


def validated_build(spark: SparkSession, data_dir: str, root: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Build and check staging, core marts and reports in order; return the checks that ran."""
    return build.validated_build(spark, data_dir, root, as_of)


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Daily full rebuild from the raw inputs in ``data_dir`` into ``root``."""
    return build.full_refresh(spark, data_dir, root or f"{output_root(spark)}/refresh", as_of)


def clean_refresh(spark: SparkSession, data_dir: str, root: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Clean the landed tables, set rejected rows aside and publish marts on which every declared check passes; return the fact."""
    return clean.clean_refresh(spark, data_dir, root or f"{output_root(spark)}/clean", as_of)


def refresh_restart_after_stop(spark: SparkSession, data_dir: str, root: str | None = None, stop_after: int = 7) -> DataFrame:
    """A full refresh stopped after ``stop_after`` writes, then resumed; returns the resumed run's listing."""
    base = root or _fresh_location(spark, None, "refresh_restart")
    try:
        build.full_refresh(spark, data_dir, base, stop_after=stop_after)
    except build.RefreshStopped:
        pass
    return build.resume_refresh(spark, data_dir, base)


def incremental_fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, t0=None, t1=None
) -> DataFrame:
    """Keep a stored booking fact current: a run up to ``t0``, then one over rows loaded in (t0, t1].

    Both marks default to points of the load history (t1: the last load).
    Returns the stored fact after the second run.
    """
    raw = RawInputs.from_folder(spark, data_dir)
    if t0 is None or t1 is None:
        default_t0, default_t1 = incremental.loaded_at_bounds(raw)
        t0, t1 = t0 or default_t0, t1 or default_t1
    store = incremental.FactStore(spark, root or _fresh_location(spark, None, "fact_store"))
    store.update(raw, t0)
    return store.update(raw, t1)


# --- synthetic data ---------------------------------------------------------


def _raw_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Row count of one raw input: generated data is sized like the landed data."""
    return read_raw(spark, data_dir, name).count()


def gen_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic customers as the landed customer table has rows."""
    return generate.gen_customers(spark, _raw_count(spark, data_dir, "customers"), seed)


def gen_adventures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic catalogue as large as the landed one."""
    return generate.gen_adventures(spark, _raw_count(spark, data_dir, "adventures"))


def _gen_bookings(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    adventures = generate.gen_adventures(spark, _raw_count(spark, data_dir, "adventures"))
    n_customers = _raw_count(spark, data_dir, "customers")
    return generate.gen_bookings(spark, n_customers, adventures, _raw_count(spark, data_dir, "bookings"), seed)


def gen_bookings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic bookings as the landed booking table has rows, over generated customers and adventures."""
    return _gen_bookings(spark, data_dir, seed)


def gen_payments(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Payments of the generated bookings."""
    return generate.gen_payments(_gen_bookings(spark, data_dir, seed), seed)


def gen_reviews(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reviews of the generated bookings."""
    return generate.gen_reviews(_gen_bookings(spark, data_dir, seed), seed)


def generate_seed_dataset(spark: SparkSession, data_dir: str, destination: str | None = None, seed: int = 42) -> DataFrame:
    """Generate a data set sized like the landed one and write it as five CSV folders; list their row counts."""
    counts = {name: _raw_count(spark, data_dir, name) for name in ("customers", "adventures", "bookings")}
    tables = generate.generate_dataset(spark, counts["customers"], counts["adventures"], counts["bookings"], seed)
    out = destination or _fresh_location(spark, None, "seeds")
    rows = []
    for name, df in tables.items():
        path = f"{out}/raw_{name}"
        csv_files.write_csv(df, path, df.columns)
        rows.append((f"raw_{name}", spark.read.option("header", "true").csv(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- learned models ---------------------------------------------------------


def _model_path(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{output_root(spark, root)}/models/{name}/v-{new_version()}"


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, root: str | None = None) -> DataFrame:
    """Customers clustered into ``k`` spending and booking-behaviour segments; the model is saved."""
    path = _model_path(spark, "customer_segments", root)
    return learning.customer_segments(models(spark, data_dir).customer_metrics, k, model_path=path)


def cancellation_risk_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cancellation probabilities for held-out finished bookings and open (confirmed) bookings."""
    m = models(spark, data_dir)
    return learning.cancellation_risk_model(m.stg_bookings, m.stg_adventures, _model_path(spark, "cancellation_risk", root))


def review_rating_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Predicted star rating for every review with text."""
    return learning.review_rating_model(models(spark, data_dir).stg_reviews, _model_path(spark, "review_rating", root))


def payment_shortfall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed and confirmed bookings whose payments differ from list price times travellers."""
    m = models(spark, data_dir)
    return analytics.payment_shortfall_report(m.fct_bookings, m.dim_adventures)


def customer_value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend curve of each first-booking cohort over the following months."""
    m = models(spark, data_dir)
    partitions = partitions_for(m.stg_bookings)
    bookings, payments = (t.repartition(partitions, "booking_id") for t in (m.stg_bookings, m.stg_payments))
    return analytics.customer_value_by_cohort(marts.build_fact(bookings, payments, m.stg_reviews), m.stg_customers, partitions)
