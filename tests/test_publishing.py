"""Layered publishing, CSV-sourced refreshes and table replacement."""

import datetime as dt
import os

from basecamp.plans import build
from basecamp.sources import csv_files
from basecamp.sources.raw import RawInputs


def test_schema_names_are_trimmed_custom_or_default():
    assert build.schema_for("  marts ", "analytics") == "marts"
    assert build.schema_for(None, "analytics") == "analytics"
    assert build.schema_for("   ", "analytics") == "analytics"


def test_publish_layers_places_each_output(spark, sf_small, scratch_dir):
    outputs = [
        build.Output("raw_customers", "table", " landing "),
        build.Output("raw_adventures", "table", " landing "),
        build.Output("raw_bookings", "table", " landing "),
        build.Output("raw_payments", "table", " landing "),
        build.Output("raw_reviews", "table", " landing "),
        build.Output("stg_bookings", "view", "staging "),
        build.Output("fct_bookings", "table", None),
        build.Output("adventure_reporting", "table", "reports"),
    ]
    listing = build.publish_layers(spark, sf_small, outputs, default_schema="core_default", root=scratch_dir, as_of=dt.date(2025, 1, 1))
    placed = {(r["schema"], r["name"]): (r["kind"], r["row_count"]) for r in listing.collect()}
    bookings = RawInputs.from_folder(spark, sf_small).bookings.count()
    assert placed[("landing", "raw_bookings")] == ("table", bookings)
    assert placed[("staging", "stg_bookings")] == ("view", bookings)
    assert placed[("core_default", "fct_bookings")] == ("table", bookings)
    assert ("reports", "adventure_reporting") in placed
    assert spark.catalog.tableExists("core_default.fct_bookings")
    assert spark.table("staging.stg_bookings").count() == bookings


def test_full_refresh_from_csv_inputs(spark, sf_small, scratch_dir):
    csv_dir = os.path.join(scratch_dir, "csv")
    csv_files.write_raw_csv(RawInputs.from_folder(spark, sf_small).as_dict(), csv_dir)
    from_csv = build.full_refresh(spark, csv_dir, os.path.join(scratch_dir, "a"), dt.date(2025, 1, 1), source_format="csv")
    from_parquet = build.full_refresh(spark, sf_small, os.path.join(scratch_dir, "b"), dt.date(2025, 1, 1))
    assert sorted(tuple(r) for r in from_csv.collect()) == sorted(tuple(r) for r in from_parquet.collect())
