"""Streaming maintenance of booking aggregates.

Every job reads its raw tables as file streams in arrival order, in as many
micro-batches as arrive, and records progress in a checkpoint folder, so a
job that is stopped and started again with the same ``state_dir`` picks up
exactly where it stopped.  Keyed aggregates are Structured Streaming
aggregations (state kept in the state store, emitted in update mode); their
changed rows go to per-batch changelog folders and the current value of a
key is its latest changelog row.  Counts that only ever add up are written as
per-batch partial counts and summed on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basecamp.functions.measures import count_where, money
from basecamp.operators import analytics, marts, staging
from basecamp.operators.marts import BOOKING_COLUMNS, FACT_COLUMNS
from basecamp.schemas import MONEY, RAW_SCHEMAS
from basecamp.sources.raw import raw_path, read_raw
from basecamp.sources.storage import append_record, checkpoint_dir, new_version, output_root, read_records
from basecamp.streaming.sinks import EpochTable, KeyedChangelog, read_stream, run_until_caught_up, start_batches

PAYMENT_TOTALS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("total_paid_usd", MONEY),
        T.StructField("payment_count", T.LongType()),
        T.StructField("last_payment_date", T.DateType()),
        T.StructField("has_refund", T.BooleanType()),
    ]
)
REVIEW_SUMMARY = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("latest_review_date", T.DateType()),
    ]
)
LATEST_BOOKING = T.StructType(
    [T.StructField("booking_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
    + [f for f in RAW_SCHEMAS["bookings"].fields if f.name in BOOKING_COLUMNS[1:]]
)
DAILY_PARTIALS = T.StructType(
    [
        T.StructField("booking_date", T.DateType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("on_time_travelers", T.LongType()),
    ]
)
REASON_PARTIALS = T.StructType([T.StructField("reason", T.StringType()), T.StructField("rows", T.LongType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoints and outputs."""

    state_dir: str
    output_dir: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        run = f"{name}/run-{new_version()}"
        return cls(f"{checkpoint_dir(spark)}/streams/{run}", f"{output_root(spark)}/streams/{run}")

    def checkpoint(self, query: str) -> str:
        return f"{self.state_dir}/{query}"

    def output(self, table: str) -> str:
        return f"{self.output_dir}/{table}"


@dataclass
class _KeyedStream:
    """A started streaming aggregation writing its changed rows to a keyed changelog."""

    log: KeyedChangelog
    query: StreamingQuery
    schema: T.StructType


def _changelog_query(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, name: str, key: str, aggregate, schema: T.StructType
) -> _KeyedStream:
    log = KeyedChangelog(spark, paths.output(name), key)
    query = start_batches(aggregate(source), paths.checkpoint(name), log.write, output_mode="update")
    return _KeyedStream(log, query, schema)


def _caught_up(*streams: _KeyedStream) -> list[KeyedChangelog]:
    """Wait for independent streams started together, then compact their changelogs.

    If one stream fails, the others are stopped before the error is raised;
    their checkpoints let a later start resume them.
    """
    try:
        for stream in streams:
            run_until_caught_up(stream.query)
    except Exception:
        for stream in streams:
            if stream.query.isActive:
                stream.query.stop()
        raise
    for stream in streams:
        stream.log.compact(stream.schema)
    return [stream.log for stream in streams]


def _payments_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return staging.stg_payments(read_stream(spark, raw_path(data_dir, "payments"), RAW_SCHEMAS["payments"], files_per_batch))


def _reviews_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return staging.stg_reviews(read_stream(spark, raw_path(data_dir, "reviews"), RAW_SCHEMAS["reviews"], files_per_batch))


def _bookings_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return read_stream(spark, raw_path(data_dir, "bookings"), RAW_SCHEMAS["bookings"], files_per_batch)


def _latest_booking(bookings: DataFrame) -> DataFrame:
    others = [c for c in LATEST_BOOKING.fieldNames() if c not in ("booking_id", "loaded_at")]
    latest = bookings.groupBy("booking_id").agg(F.max(F.struct("loaded_at", *others)).alias("_l"))
    return latest.select("booking_id", "_l.loaded_at", *[F.col(f"_l.{c}").alias(c) for c in others])


def _latest_bookings_log(spark: SparkSession, data_dir: str, paths: StreamPaths, files_per_batch: int | None) -> _KeyedStream:
    stream = _bookings_stream(spark, data_dir, files_per_batch)
    return _changelog_query(spark, stream, paths, "latest_bookings", "booking_id", _latest_booking, LATEST_BOOKING)


def _payment_totals_log(spark: SparkSession, data_dir: str, paths: StreamPaths, files_per_batch: int | None) -> _KeyedStream:
    stream = _payments_stream(spark, data_dir, files_per_batch)
    return _changelog_query(spark, stream, paths, "payment_totals", "booking_id", marts.payment_agg, PAYMENT_TOTALS)


def _review_summary_log(spark: SparkSession, data_dir: str, paths: StreamPaths, files_per_batch: int | None) -> _KeyedStream:
    stream = _reviews_stream(spark, data_dir, files_per_batch)
    return _changelog_query(spark, stream, paths, "review_summary", "booking_id", marts.int_reviews_agg, REVIEW_SUMMARY)


def streaming_payment_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-booking payment totals kept current from the payment stream; returns the current totals."""
    paths = _paths(spark, "payment_totals", state_dir)
    (log,) = _caught_up(_payment_totals_log(spark, data_dir, paths, files_per_batch))
    return log.current(PAYMENT_TOTALS)


def streaming_review_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-booking review summary kept current from the review stream; returns the current summary."""
    paths = _paths(spark, "review_summary", state_dir)
    (log,) = _caught_up(_review_summary_log(spark, data_dir, paths, files_per_batch))
    return log.current(REVIEW_SUMMARY)


FACT_SCHEMA = T.StructType(
    [f for f in LATEST_BOOKING.fields if f.name != "loaded_at"]
    + [f for f in PAYMENT_TOTALS.fields if f.name != "booking_id"]
    + [f for f in REVIEW_SUMMARY.fields if f.name != "booking_id"]
)
PROGRESS_SCHEMA = "fact_epoch long, bookings long, payments long, reviews long"


def _max_epoch(log: KeyedChangelog) -> int:
    written = log.epochs()
    return written[-1] if written else -1


def upsert_fact_changes(
    spark: SparkSession, paths: StreamPaths, bookings: KeyedChangelog, payments: KeyedChangelog, reviews: KeyedChangelog
) -> KeyedChangelog:
    """Upsert into the fact changelog the bookings whose state changed since the last upsert.

    Only changelog batches newer than the recorded progress are read to find
    the touched bookings (``epoch`` is a partition column, so older batches are
    pruned); their fact rows are rebuilt from the current keyed states and
    written as one new fact batch.  Progress is recorded after the write; a
    rerun before that rewrites the same batch.
    """
    fact = KeyedChangelog(spark, paths.output("fact_changes"), "booking_id")
    progress_dir = paths.output("fact_progress")
    records = read_records(spark, progress_dir, PROGRESS_SCHEMA)
    last = records.orderBy(F.col("fact_epoch").desc()).first() if records is not None else None
    seen = {"bookings": -1, "payments": -1, "reviews": -1, "fact_epoch": -1} if last is None else last.asDict()
    logs = {"bookings": (bookings, LATEST_BOOKING), "payments": (payments, PAYMENT_TOTALS), "reviews": (reviews, REVIEW_SUMMARY)}
    newest = {name: _max_epoch(log) for name, (log, _) in logs.items()}
    changed = [
        log.read(schema).where(F.col("epoch") > seen[name]).select("booking_id")
        for name, (log, schema) in logs.items()
        if newest[name] > seen[name]
    ]
    if not changed:
        return fact
    touched = changed[0]
    for more in changed[1:]:
        touched = touched.unionByName(more)
    touched = touched.where(F.col("booking_id").isNotNull()).distinct()
    latest = bookings.current(LATEST_BOOKING).join(touched, "booking_id", "left_semi").select(*BOOKING_COLUMNS)
    with_payments = marts.int_bookings_with_payments(latest, payments.current(PAYMENT_TOTALS).join(touched, "booking_id", "left_semi"))
    rows = marts.fct_bookings(with_payments, reviews.current(REVIEW_SUMMARY).join(touched, "booking_id", "left_semi"))
    epoch = int(seen["fact_epoch"]) + 1
    fact.write(rows.select(*FACT_COLUMNS), epoch)
    append_record(spark, progress_dir, {"fact_epoch": epoch, **newest})
    return fact


def streaming_current_fact(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Current booking fact from three streams: latest booking version, payment totals, review summary.

    Each stream keeps its own keyed state; rows may arrive before their
    booking.  After the streams catch up, the bookings whose state changed
    are upserted into the fact (a keyed changelog), which holds one row per
    booking: its latest delivered version with its payment and review state.
    """
    paths = _paths(spark, "current_fact", state_dir)
    bookings, payments, reviews = _caught_up(
        _latest_bookings_log(spark, data_dir, paths, files_per_batch),
        _payment_totals_log(spark, data_dir, paths, files_per_batch),
        _review_summary_log(spark, data_dir, paths, files_per_batch),
    )
    fact = upsert_fact_changes(spark, paths, bookings, payments, reviews)
    fact.compact(FACT_SCHEMA)
    return fact.current(FACT_SCHEMA).select(*FACT_COLUMNS)


CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("adventure_id", T.LongType()),
        T.StructField("paid", MONEY),
    ]
)
ADVENTURE_TOTALS = T.StructType(
    [
        T.StructField("adventure_id", T.LongType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("revenue_usd", MONEY),
    ]
)
REVENUE_PROGRESS_SCHEMA = "epoch long, bookings long, payments long"


def upsert_adventure_totals(
    spark: SparkSession, paths: StreamPaths, bookings: KeyedChangelog, payments: KeyedChangelog
) -> KeyedChangelog:
    """Re-attribute the bookings whose state changed since the last run and update per-adventure totals.

    Each booking contributes one booking and its payments to the adventure of
    its latest version.  For the touched bookings only, the previous
    contribution is taken back from its adventure and the new one added; the
    changed adventure totals go to a keyed changelog.  Progress is recorded
    after both writes.  Both changelogs are read only up to the recorded batch,
    so a rerun after a stop in between starts from the same totals and writes
    the same batch again.
    """
    contributions = KeyedChangelog(spark, paths.output("booking_contributions"), "booking_id")
    totals = KeyedChangelog(spark, paths.output("adventure_totals"), "adventure_id")
    progress_dir = paths.output("revenue_progress")
    records = read_records(spark, progress_dir, REVENUE_PROGRESS_SCHEMA)
    last = records.orderBy(F.col("epoch").desc()).first() if records is not None else None
    seen = {"epoch": -1, "bookings": -1, "payments": -1} if last is None else last.asDict()
    newest = {"bookings": _max_epoch(bookings), "payments": _max_epoch(payments)}
    changed = [
        log.read(schema).where(F.col("epoch") > seen[name]).select("booking_id")
        for name, log, schema in (("bookings", bookings, LATEST_BOOKING), ("payments", payments, PAYMENT_TOTALS))
        if newest[name] > seen[name]
    ]
    if not changed:
        return totals
    recorded = int(seen["epoch"])
    touched = changed[0] if len(changed) == 1 else changed[0].unionByName(changed[1])
    touched = touched.where(F.col("booking_id").isNotNull()).distinct()
    mapping = bookings.current(LATEST_BOOKING).join(touched, "booking_id", "left_semi").select("booking_id", "adventure_id")
    paid = payments.current(PAYMENT_TOTALS).join(touched, "booking_id", "left_semi").select(
        "booking_id", F.coalesce("total_paid_usd", money(F.lit(0))).alias("paid")
    )
    new = mapping.join(paid, "booking_id", "left").select(
        "booking_id", "adventure_id", F.coalesce("paid", money(F.lit(0))).alias("paid")
    )
    old = contributions.current(CONTRIBUTION_SCHEMA, recorded).join(touched, "booking_id", "left_semi")
    deltas = (
        new.where(F.col("adventure_id").isNotNull())
        .select("adventure_id", F.lit(1).alias("_b"), F.col("paid").alias("_p"))
        .unionByName(
            old.where(F.col("adventure_id").isNotNull()).select("adventure_id", F.lit(-1).alias("_b"), (-F.col("paid")).alias("_p"))
        )
        .groupBy("adventure_id")
        .agg(F.sum("_b").alias("_b"), F.sum("_p").alias("_p"))
    )
    updated = deltas.join(totals.current(ADVENTURE_TOTALS, recorded), "adventure_id", "left").select(
        "adventure_id",
        (F.coalesce("bookings", F.lit(0)) + F.col("_b")).cast("long").alias("bookings"),
        money(F.coalesce("revenue_usd", money(F.lit(0))) + F.col("_p")).alias("revenue_usd"),
    )
    epoch = recorded + 1
    totals.write(updated, epoch)
    contributions.write(new.select("booking_id", "adventure_id", money("paid").alias("paid")), epoch)
    append_record(spark, progress_dir, {"epoch": epoch, **newest})
    return totals


def streaming_adventure_revenue(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per adventure: bookings mapped to it by their latest version and the payments of those bookings.

    Totals are maintained incrementally: each run re-attributes only the
    bookings whose version or payments changed.  Adventures whose last
    booking moved elsewhere keep a row with zero bookings in the changelog
    and are left out of the result.
    """
    paths = _paths(spark, "adventure_revenue", state_dir)
    bookings, payments = _caught_up(
        _latest_bookings_log(spark, data_dir, paths, files_per_batch),
        _payment_totals_log(spark, data_dir, paths, files_per_batch),
    )
    totals = upsert_adventure_totals(spark, paths, bookings, payments)
    totals.compact(ADVENTURE_TOTALS)
    return totals.current(ADVENTURE_TOTALS).where(F.col("bookings") > 0)


def is_late(days: int = 4):
    """A booking row is late when it was loaded on or after midnight UTC ``days`` days after its booking date."""
    cutoff_micros = (F.unix_date(F.col("booking_date")).cast("long") + F.lit(days)) * F.lit(86_400_000_000)
    return F.unix_micros(F.col("loaded_at")) >= cutoff_micros


def streaming_daily_bookings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Daily booking counts from the booking stream; rows over three days late are counted apart and set aside.

    Late rows are written to a side table (``late_bookings``); lateness
    depends only on the row's own booking date and load time.
    """
    paths = _paths(spark, "daily_bookings", state_dir)
    partials = EpochTable(spark, paths.output("daily_partials"))
    late_rows = EpochTable(spark, paths.output("late_bookings"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        flagged = batch.withColumn("_late", is_late())
        late_rows.write(flagged.where("_late").drop("_late"), epoch_id)
        partials.write(
            flagged.groupBy("booking_date").agg(
                count_where(~F.col("_late")).alias("on_time_rows"),
                count_where(F.col("_late")).alias("late_rows"),
                F.sum(F.when(~F.col("_late"), F.col("num_travelers").cast("long"))).alias("on_time_travelers"),
            ),
            epoch_id,
        )

    run_until_caught_up(start_batches(_bookings_stream(spark, data_dir, files_per_batch), paths.checkpoint("daily"), handle))
    return partials.read(DAILY_PARTIALS).groupBy("booking_date").agg(
        F.sum("on_time_rows").cast("long").alias("on_time_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.coalesce(F.sum("on_time_travelers"), F.lit(0)).cast("long").alias("on_time_travelers"),
    )


def streaming_booking_quality(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each arriving booking row checked against the booking rules; failing rows quarantined; counts per reason.

    Customers and adventures are read whole as reference tables.
    """
    paths = _paths(spark, "booking_quality", state_dir)
    customers = read_raw(spark, data_dir, "customers")
    adventures = read_raw(spark, data_dir, "adventures")
    partials = EpochTable(spark, paths.output("reason_partials"))
    quarantine = EpochTable(spark, paths.output("quarantined_bookings"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = analytics.quarantine_invalid_bookings(staging.stg_bookings(batch), customers, adventures)
        quarantine.write(classified.where(F.col("reason").isNotNull()), epoch_id)
        partials.write(analytics.reason_counts(classified), epoch_id)

    run_until_caught_up(start_batches(_bookings_stream(spark, data_dir, files_per_batch), paths.checkpoint("quality"), handle))
    return partials.read(REASON_PARTIALS).groupBy("reason").agg(F.sum("rows").cast("long").alias("rows"))


def _paths(spark: SparkSession, name: str, state_dir: str | None) -> StreamPaths:
    if state_dir is None:
        return StreamPaths.fresh(spark, name)
    return StreamPaths(f"{state_dir.rstrip('/')}/checkpoints", f"{state_dir.rstrip('/')}/outputs")
