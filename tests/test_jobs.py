"""Jobs that store state or publish outputs: merges, identity groups, incremental fact, builds and refreshes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.operators import generate, identity
from basecamp.plans import build
from basecamp.sources import csv_files
from basecamp.schemas import RAW_SCHEMAS
from basecamp.sources.raw import RawInputs
from tests.compare import normalise
from tests.fixtures import land


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_identity_groups_match_union_find(spark, odd_dir):
    customers = jobs.stg_customers(spark, odd_dir)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.email_components(customers).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = {}
    for r in customers.select("customer_id", "email").collect():
        if r["customer_id"] is None:
            continue
        parent.setdefault(r["customer_id"], r["customer_id"])
        address = (r["email"] or "").strip().lower()
        if address:
            by_address.setdefault(address, []).append(r["customer_id"])
    for ids in by_address.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), set()).add(c)
    expected = {c: (min(groups[find(c)]), len(groups[find(c)])) for c in parent}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_identity_links_through_a_chain(spark):
    # Made-up accounts: 1-2 share an address, 2-3 share another (different case), 4 has none.
    rows = [(1, " A@x.io"), (2, "a@x.io"), (2, "b@x.io"), (3, "B@X.IO "), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "customer_id long, email string")
    got = {r[0]: (r[1], r[2]) for r in identity.email_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


@pytest.fixture(scope="module")
def clean_landing(spark, tmp_path_factory):
    """Generated data that satisfies every declared check."""
    tables = generate.generate_dataset(spark, 60, 12, 400, seed=7)
    return land(tables, str(tmp_path_factory.mktemp("clean")))


def test_generated_data_passes_all_checks(spark, clean_landing):
    rows = jobs.quality_report(spark, clean_landing, as_of=dt.date(2025, 1, 1)).collect()
    assert len(rows) == 35 and all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]


def test_validated_build_runs_all_layers_on_clean_data(spark, clean_landing, scratch_dir):
    rows = jobs.validated_build(spark, clean_landing, root=scratch_dir, as_of=dt.date(2025, 1, 1)).collect()
    assert len(rows) == 35 and all(r["passed"] for r in rows)
    assert spark.table("marts.adventure_reporting").count() == 12


def test_validated_build_stops_after_failed_staging(spark, clean_landing, odd_dir, scratch_dir):
    jobs.validated_build(spark, clean_landing, root=scratch_dir, as_of=dt.date(2025, 1, 1))
    before = _rows(spark.table("marts.fct_bookings"))
    rows = jobs.validated_build(spark, odd_dir, root=scratch_dir, as_of=dt.date(2025, 1, 1)).collect()
    assert {r["model"] for r in rows} <= {"stg_customers", "stg_adventures", "stg_bookings", "stg_payments", "stg_reviews"}
    assert len(rows) == 21 and not all(r["passed"] for r in rows)
    assert _rows(spark.table("marts.fct_bookings")) == before


def _published(spark, listing):
    return {(r["layer"], r["name"]): _rows(spark.table(f"{r['layer']}.{r['name']}")) for r in listing.collect()}


def test_full_refresh_is_repeatable_and_restartable(spark, clean_landing, scratch_dir):
    as_of = dt.date(2025, 1, 1)
    first = build.full_refresh(spark, clean_landing, os.path.join(scratch_dir, "a"), as_of)
    assert first.count() == 15
    first_tables = _published(spark, first)
    second = build.full_refresh(spark, clean_landing, os.path.join(scratch_dir, "a"), as_of)
    assert _rows(second) == _rows(first) and _published(spark, second) == first_tables
    for stop_after in (3, 7, 12):
        root = os.path.join(scratch_dir, f"stop{stop_after}")
        with pytest.raises(build.RefreshStopped):
            build.full_refresh(spark, clean_landing, root, as_of, stop_after=stop_after)
        assert build.unfinished_run(spark, root) is not None
        resumed = build.resume_refresh(spark, clean_landing, root)
        assert _rows(resumed) == _rows(first)
        assert _published(spark, resumed) == first_tables
        assert build.unfinished_run(spark, root) is None


def test_failed_refresh_keeps_previous_marts(spark, clean_landing, odd_dir, scratch_dir):
    root = os.path.join(scratch_dir, "keep")
    build.full_refresh(spark, clean_landing, root, dt.date(2025, 1, 1))
    before = _rows(spark.table("marts.customer_metrics"))
    listing = build.full_refresh(spark, odd_dir, root, dt.date(2025, 1, 1))
    assert {r["layer"] for r in listing.collect()} == {"raw", "staging"}
    assert _rows(spark.table("marts.customer_metrics")) == before


def test_publish_table_replaces_rows(spark, sf_small, odd_dir, scratch_dir):
    first = jobs.adventure_reporting(spark, odd_dir, root=scratch_dir).count()
    second = jobs.adventure_reporting(spark, sf_small, root=scratch_dir)
    assert second.count() == jobs.adventure_metrics(spark, sf_small).count() != first


def test_fact_by_month_reads_one_month(spark, odd_dir, scratch_dir):
    stored = jobs.publish_fact_by_month(spark, odd_dir, root=scratch_dir)
    month = dt.date(2024, 3, 1)
    one = spark.table("marts.fct_bookings_by_month").where(F.col("booking_month") == F.lit(month))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "booking_month" in plan
    fact = jobs.fct_bookings(spark, odd_dir).where(F.trunc("booking_date", "month") == F.lit(month))
    assert one.count() == fact.count() > 0
    assert stored.count() == jobs.fct_bookings(spark, odd_dir).count()


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up review texts with quotes, commas, line breaks, blanks and non-ASCII letters.
    texts = ['He said "wow", twice', "line one\nline two", "  padded  ", "emoji 🏔️ and 山", "", None, "a,b,c"]
    df = spark.createDataFrame([(i, i, 5, t, dt.date(2024, 1, i + 1)) for i, t in enumerate(texts)],
                               "review_id long, booking_id long, rating int, review_text string, review_date date")
    path = os.path.join(scratch_dir, "reviews")
    csv_files.write_csv(df, path, df.columns)
    back = {r["review_id"]: r["review_text"] for r in csv_files.read_written_csv(spark, path, df).collect()}
    assert [back[i] for i in range(len(texts))] == texts[:4] + [None, None, "a,b,c"]


@pytest.mark.parametrize(
    "line",
    [
        "1,2,paypal,10.00,2024-02-30,paid,2024-03-01T00:00:00.000000Z",
        "1,2,paypal,abc,2024-02-03,paid,2024-03-01T00:00:00.000000Z",
        "1,2,paypal,10.005,2024-02-03,paid,2024-03-01T00:00:00.000000Z",
        "x,2,paypal,10.00,2024-02-03,paid,2024-03-01T00:00:00.000000Z",
    ],
)
def test_load_csv_fails_on_malformed_values(spark, scratch_dir, line):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("payment_id,booking_id,payment_method,amount_usd,payment_date,payment_status,loaded_at\n" + line + "\n")
    with pytest.raises(Exception):
        csv_files.load_csv(spark, folder, RAW_SCHEMAS["payments"]).collect()


def test_load_raw_seeds_publishes_nothing_on_bad_header(spark, odd_dir, scratch_dir):
    raw = RawInputs.from_folder(spark, odd_dir).as_dict()
    seeds = os.path.join(scratch_dir, "seeds")
    csv_files.write_raw_csv(raw, seeds)
    listing = build.load_raw_seeds(spark, seeds, os.path.join(scratch_dir, "out"))
    assert {r["name"]: r["row_count"] for r in listing.collect()}["raw_bookings"] == raw["bookings"].count()
    before = spark.table("raw.raw_customers").count()
    broken = os.path.join(scratch_dir, "broken")
    csv_files.write_raw_csv({n: df for n, df in raw.items() if n != "reviews"}, broken)
    csv_files.write_csv(raw["reviews"].withColumnRenamed("rating", "stars"), os.path.join(broken, "raw_reviews"),
                        ["review_id", "booking_id", "stars", "review_text", "review_date", "loaded_at"])
    with pytest.raises(Exception):
        build.load_raw_seeds(spark, broken, os.path.join(scratch_dir, "out"))
    assert spark.table("raw.raw_customers").count() == before


def test_identity_with_one_address_shared_by_a_third_of_customers(spark):
    from pyspark.sql import functions as F

    # Made-up accounts: every third customer uses the same shared address; pairs share private ones.
    customers = spark.range(1, 3001).select(
        F.col("id").alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Front.Desk@example.com"))
        .otherwise(F.concat(F.lit("guest"), (F.col("id") / 2).cast("long").cast("string"), F.lit("@example.com")))
        .alias("email"),
    )
    got = identity.email_components(customers)
    sizes = {r["cluster_id"]: r["n"] for r in got.groupBy("cluster_id").agg(F.count("*").alias("n")).collect()}
    assert got.count() == 3000
    shared = got.where(F.col("customer_id") == 3).first()
    assert shared["cluster_id"] == 3 and shared["cluster_size"] == 1000 == sizes[3]
    assert got.where((F.col("customer_id") % 3 != 0) & (F.col("cluster_size") > 2)).count() == 0
