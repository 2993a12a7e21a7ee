"""Publish marts on which every declared check passes, from landed data that breaks some.

Each raw table keeps the latest row of each key, with statuses in plain
spelling.  Rows that break a staging check are set aside with the checks they
break.  Tables are cleaned parents first, and a rejected row is nobody's parent, so a
rejected booking takes its payments and reviews with it.

All marts are written and checked before any is published.  One record then
names the new versions of all five, and the catalog tables are pointed at them.
A run that stops in between is completed by the next one, or by ``attach_release``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.functions.joins import left_join_non_null
from basecamp.operators import quality
from basecamp.operators.versions import latest_versions
from basecamp.plans.build import MARTS_LAYER, STAGING_LAYER, resolve_as_of, staging_view_columns
from basecamp.plans.models import CORE_MODELS, REPORT_MODELS, STAGING_MODELS, ModelSet
from basecamp.schemas import KEY_COLUMNS, RAW_NAMES, RAW_SCHEMAS
from basecamp.sources import publish
from basecamp.sources.raw import RawInputs, raw_table_name
from basecamp.sources.storage import append_record, output_root, read_records

CLEANED_LAYER = "cleaned"
STATUS_COLUMNS = ("status", "payment_status")


class ChecksFailed(RuntimeError):
    """A check failed on the new marts; the published ones stay as they were."""


def current_rows(rows: DataFrame, key: str) -> DataFrame:
    """The latest row of each key; statuses without surrounding spaces and in lower case."""
    order = "loaded_at" if "loaded_at" in rows.columns else next(c for c in rows.columns if c != key)
    latest = latest_versions(rows, key, order)
    return latest.withColumns({c: F.lower(F.trim(c)) for c in STATUS_COLUMNS if c in rows.columns})


def judged(rows: DataFrame, checks: Sequence[quality.Check], parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken_checks``, the column and kind of every check that a row breaks, and ``rejected``."""
    columns, broken = rows.columns, []
    for i, check in enumerate(checks):
        if check.kind == "unique":
            continue  # each key has one row
        fails = F.col(check.column).isNull()
        if check.kind == "accepted_values":
            fails = quality.not_accepted(check.column, check.values)
        elif check.kind == "relationships":
            known = parents[check.parent].select(F.col(check.parent_column).alias(check.column), F.lit(True).alias(f"_known_{i}"))
            rows = left_join_non_null(rows, known, check.column)
            fails = F.col(check.column).isNotNull() & F.col(f"_known_{i}").isNull()
        broken.append(F.when(fails, F.lit(f"{check.column} {check.kind}")))
    rows = rows.select(*columns, F.array_compact(F.array(*broken)).alias("broken_checks"))
    return rows.withColumn("rejected", F.size("broken_checks") > 0)


def clean_inputs(spark: SparkSession, raw: RawInputs, base: str) -> RawInputs:
    """Store every raw table with its verdicts and publish two views of each, over the cleaned and over the rejected rows."""
    publish.ensure_schema(spark, CLEANED_LAYER)
    kept: dict[str, DataFrame] = {}
    for name in RAW_NAMES:
        checks = [c for c in quality.checks_of("staging") if c.model == f"stg_{name}"]
        rows = judged(current_rows(getattr(raw, name), KEY_COLUMNS[name]), checks, kept)
        table = raw_table_name(name)
        publish.publish_table(rows, f"{CLEANED_LAYER}.judged_{name}", f"{base}/{CLEANED_LAYER}/{name}")
        columns = RAW_SCHEMAS[name].fieldNames()
        source = f"{CLEANED_LAYER}.judged_{name}"
        publish.publish_view(spark, f"{CLEANED_LAYER}.{table}", source, columns, "NOT rejected")
        publish.publish_view(spark, f"{CLEANED_LAYER}.rejected_{name}", source, [*columns, "broken_checks"], "rejected")
        kept[f"stg_{name}"] = spark.table(f"{CLEANED_LAYER}.{table}")
    return RawInputs(*(kept[f"stg_{name}"] for name in RAW_NAMES))


def attach_release(spark: SparkSession, root: str | None = None) -> dict[str, str]:
    """Point the mart tables at the latest complete release; return the location of each."""
    log = read_records(spark, f"{output_root(spark, root)}/_releases", "version string, marts string")
    latest = None if log is None else log.orderBy(F.desc("version")).first()
    marts = json.loads(latest["marts"]) if latest else {}
    for name, location in marts.items():
        publish.register_table(spark, f"{MARTS_LAYER}.{name}", location)
    return marts


def clean_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of=None, checks: Sequence[quality.Check] = quality.DECLARED_CHECKS
) -> DataFrame:
    """Clean the landed tables, build the marts and publish all of them if ``checks`` pass; return the fact.

    Raises ``ChecksFailed``, and replaces no mart, if one fails.  Cleaned tables
    and rejected rows are in schema ``cleaned``.
    """
    base = output_root(spark, root)
    attach_release(spark, base)
    cleaned = clean_inputs(spark, RawInputs.from_folder(spark, data_dir), base)
    for name in RAW_NAMES:
        publish.publish_view(spark, f"{STAGING_LAYER}.stg_{name}", f"{CLEANED_LAYER}.{raw_table_name(name)}", staging_view_columns(name))
    models = ModelSet(cleaned, resolve_as_of(spark, as_of))
    written = {}
    for name in CORE_MODELS + REPORT_MODELS:
        written[name] = publish.write_version(models.model(name), f"{base}/{MARTS_LAYER}/{name}")
        models = models.with_marts(**{name: spark.read.parquet(written[name])})
    tables = {name: models.model(name) for name in STAGING_MODELS + CORE_MODELS + REPORT_MODELS}
    failures = [r for r in quality.check_failures(tables, checks).collect() if not r["passed"]]
    if failures:
        raise ChecksFailed("; ".join(f"{r['model']}.{r['column_name']} {r['check_name']}: {r['failures']}" for r in failures))
    version = written["fct_bookings"].rsplit("/v-", 1)[1]
    append_record(spark, f"{base}/_releases", {"version": version, "marts": json.dumps(written)})
    attach_release(spark, base)
    return models.fct_bookings
