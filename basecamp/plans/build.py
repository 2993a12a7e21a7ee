"""Build, check and publish the layers: raw tables, staging views, core marts, reports.

Layers are published in order.  After each layer its declared checks run
against what was just published; a failing layer stops the run, so later
layers keep their previous contents.  Tables are written as immutable
versions and repointed only after a complete write (see
``basecamp.sources.publish``), so a stopped run never leaves a half-written
or mixed table behind.

A full refresh records its progress in a journal under the output root
(one appended row per started run, published object and finished run).  A
refresh that stopped part-way is resumed with the same run id: objects the
journal lists as published are re-attached, the rest are written again,
and the outputs end exactly as one uninterrupted run would leave them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basecamp.functions.measures import as_date
from basecamp.operators import quality
from basecamp.plans.models import CORE_MODELS, REPORT_MODELS, STAGING_MODELS, ModelSet
from basecamp.schemas import RAW_NAMES, RAW_SCHEMAS, STAGED_COLUMNS
from basecamp.sources import csv_files, publish
from basecamp.sources.raw import RawInputs, raw_path, raw_table_name
from basecamp.sources.storage import append_record, hadoop_path_exists, output_root, read_records

LISTING_SCHEMA = "layer string, name string, kind string, row_count bigint"
LAYERED_LISTING_SCHEMA = "schema string, name string, kind string, row_count bigint"

RAW_LAYER, STAGING_LAYER, MARTS_LAYER = "raw", "staging", "marts"


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped on purpose after a given number of writes."""


@dataclass(frozen=True)
class Published:
    layer: str
    name: str
    kind: str
    row_count: int


def schema_for(custom_schema: str | None, default_schema: str) -> str:
    """Schema an output goes to: its custom name with surrounding blanks removed, else the default."""
    if custom_schema is None or not custom_schema.strip():
        return default_schema
    return custom_schema.strip()


def staging_view_columns(name: str) -> list[str]:
    """SQL projection of a staging view: the business columns cast to their declared types."""
    types = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    return [f"CAST(`{c}` AS {types[c].simpleString()}) AS `{c}`" for c in STAGED_COLUMNS[name]]


def register_raw_inputs(spark: SparkSession, data_dir: str, schema: str = RAW_LAYER) -> None:
    """Make the raw inputs of a landing folder readable as catalog tables, without copying them."""
    for name in RAW_NAMES:
        publish.register_table(spark, f"{schema}.{raw_table_name(name)}", raw_path(data_dir, name))


def publish_staging_views(spark: SparkSession, raw_schema: str = RAW_LAYER, schema: str = STAGING_LAYER) -> list[Published]:
    """The five staging views over the raw catalog tables."""
    out = []
    for name in RAW_NAMES:
        view = f"{schema}.stg_{name}"
        publish.publish_view(spark, view, f"{raw_schema}.{raw_table_name(name)}", staging_view_columns(name))
        out.append(Published(schema, f"stg_{name}", "view", spark.table(view).count()))
    return out


def _listing(spark: SparkSession, published: Sequence[Published]) -> DataFrame:
    return spark.createDataFrame([(p.layer, p.name, p.kind, p.row_count) for p in published], LISTING_SCHEMA)


def _check_rows(report: DataFrame) -> list[Row]:
    return report.collect()


def _run_checks(spark: SparkSession, tables: dict[str, DataFrame], layer: str) -> list[Row]:
    checks = quality.checks_of(layer)
    needed = {c.model for c in checks} | {c.parent for c in checks if c.parent}
    return _check_rows(quality.check_failures({n: tables[n] for n in needed}, checks))


def build_all_models(spark: SparkSession, data_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Publish the five staging views and the five mart tables for ``as_of`` without running checks.

    Returns one row per published object (layer, name, kind, row_count).
    """
    base = output_root(spark, root)
    run_date = resolve_as_of(spark, as_of)
    register_raw_inputs(spark, data_dir)
    published = publish_staging_views(spark)
    models = ModelSet(RawInputs.from_catalog(spark), run_date)
    for name in CORE_MODELS + REPORT_MODELS:
        stored = publish.publish_table(models.model(name), f"{MARTS_LAYER}.{name}", f"{base}/{MARTS_LAYER}/{name}")
        models = models.with_marts(**{name: stored})
        published.append(Published(MARTS_LAYER, name, "table", stored.count()))
    return _listing(spark, published)


def validated_build(spark: SparkSession, data_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Build staging, core marts and reports in order, checking each layer; return the checks that ran.

    Core marts are published only if every staging check passes, reports only
    if every core check passes; otherwise the earlier marts stay as they were.
    """
    base = output_root(spark, root)
    run_date = resolve_as_of(spark, as_of)
    register_raw_inputs(spark, data_dir)
    publish_staging_views(spark)
    models = ModelSet(RawInputs.from_catalog(spark), run_date)
    tables = {name: spark.table(f"{STAGING_LAYER}.{name}") for name in STAGING_MODELS}
    rows = _run_checks(spark, tables, "staging")
    for layer, names in (("core", CORE_MODELS), ("reports", REPORT_MODELS)):
        if quality.failed(rows):
            break
        for name in names:
            stored = publish.publish_table(models.model(name), f"{MARTS_LAYER}.{name}", f"{base}/{MARTS_LAYER}/{name}")
            models = models.with_marts(**{name: stored})
            tables[name] = stored
        rows += _run_checks(spark, tables, layer)
    return spark.createDataFrame([tuple(r) for r in rows], quality.REPORT_SCHEMA)


def resolve_as_of(spark: SparkSession, as_of) -> dt.date:
    """The run date, resolved once so that every model of a run agrees on it."""
    if as_of is None:
        return spark.range(1).select(as_date(None).alias("d")).first()["d"]
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


# --- full refresh with a run journal ----------------------------------------

JOURNAL_SCHEMA = "run_id string, event string, as_of date, layer string, name string, kind string, row_count bigint, seq long"
JOURNAL_FIELDS = ("run_id", "event", "as_of", "layer", "name", "kind", "row_count", "seq")


class _Journal:
    """Append-only record of a refresh's progress, one small file per event."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_journal"

    def append(self, *rows: tuple) -> None:
        for row in rows:
            append_record(self.spark, self.path, dict(zip(JOURNAL_FIELDS, row)))

    def rows(self, run_id: str | None = None) -> list[Row]:
        df = read_records(self.spark, self.path, JOURNAL_SCHEMA)
        if df is None:
            return []
        if run_id is not None:
            df = df.where(F.col("run_id") == run_id)
        return df.collect()


def unfinished_run(spark: SparkSession, root: str | None = None) -> tuple[str, dt.date] | None:
    """The latest run under ``root`` that started but did not finish, with its run date.

    A run that a later finished one has superseded is not resumed: its inputs
    are older than what is published.
    """
    rows = _Journal(spark, output_root(spark, root)).rows()
    finished = {r["run_id"] for r in rows if r["event"] == "finished"}
    superseded = max((r["seq"] for r in rows if r["event"] == "started" and r["run_id"] in finished), default=-1)
    started = [r for r in rows if r["event"] == "started" and r["run_id"] not in finished and r["seq"] > superseded]
    if not started:
        return None
    latest = max(started, key=lambda r: r["seq"])
    return latest["run_id"], latest["as_of"]


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of=None,
    source_format: str = "parquet",
    run_id: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Daily full rebuild for one run date: load raw inputs, build and check every layer, replace outputs.

    ``source_format`` is ``parquet`` (``raw_<name>.parquet`` inputs) or ``csv``
    (``raw_<name>`` CSV files or folders with a header).  Inputs are read with
    the declared schemas; every raw input is parsed and stored before any is
    published, so a malformed value publishes nothing.  Returns one row per
    object this run published (layer, name, kind, row_count).

    ``run_id`` names the run; passing the id of a stopped run resumes it.
    ``stop_after`` stops the run after that many object writes (to rehearse
    a failure).
    """
    base = output_root(spark, root)
    journal = _Journal(spark, base)
    run_date = resolve_as_of(spark, as_of)
    run_id = run_id or uuid.uuid4().hex
    history = journal.rows(run_id)
    done = {(r["layer"], r["name"]): r for r in history if r["event"] == "published"}
    if not history:
        journal.append((run_id, "started", run_date, None, None, None, None, _clock()))
    writes = 0
    published: list[Published] = []

    def step(layer: str, name: str, kind: str, write: Callable[[], int]) -> None:
        nonlocal writes
        if (layer, name) in done:
            row = done[(layer, name)]
            attach(layer, name, kind)
            published.append(Published(layer, name, kind, row["row_count"]))
            return
        if stop_after is not None and writes >= stop_after:
            raise RefreshStopped(f"run {run_id} stopped after {writes} writes")
        count = write()
        writes += 1
        journal.append((run_id, "published", run_date, layer, name, kind, count, _clock()))
        published.append(Published(layer, name, kind, count))

    def location(layer: str, name: str) -> str:
        return f"{base}/{layer}/{name}"

    def store_once(df: DataFrame, layer: str, name: str) -> str:
        """This run's version of an object; a complete version is never rewritten, only re-attached."""
        target = f"{location(layer, name)}/v-{run_id}"
        if not hadoop_path_exists(spark, f"{target}/_SUCCESS"):
            publish.write_version(df, location(layer, name), run_id)
        return target

    def attach(layer: str, name: str, kind: str) -> None:
        if kind == "table":
            publish.register_table(spark, f"{layer}.{name}", f"{location(layer, name)}/v-{run_id}")
        else:
            raw = name.removeprefix("stg_")
            publish.publish_view(spark, f"{layer}.{name}", f"{RAW_LAYER}.{raw_table_name(raw)}", staging_view_columns(raw))

    # Raw layer: parse and store every input before publishing any of them.
    stored: dict[str, str] = {}
    for name in RAW_NAMES:
        table = raw_table_name(name)
        if (RAW_LAYER, table) in done:
            continue
        if source_format == "csv":
            df = csv_files.load_raw_csv(spark, source_dir, name)
        else:
            df = spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))
        stored[table] = store_once(df, RAW_LAYER, table)
    for name in RAW_NAMES:
        table = raw_table_name(name)

        def write_raw(table: str = table) -> int:
            publish.register_table(spark, f"{RAW_LAYER}.{table}", stored[table])
            return spark.table(f"{RAW_LAYER}.{table}").count()

        step(RAW_LAYER, table, "table", write_raw)

    for name in RAW_NAMES:
        view = f"stg_{name}"

        def write_view(name: str = name, view: str = view) -> int:
            publish.publish_view(spark, f"{STAGING_LAYER}.{view}", f"{RAW_LAYER}.{raw_table_name(name)}", staging_view_columns(name))
            return spark.table(f"{STAGING_LAYER}.{view}").count()

        step(STAGING_LAYER, view, "view", write_view)

    tables = {name: spark.table(f"{STAGING_LAYER}.{name}") for name in STAGING_MODELS}
    rows = _run_checks(spark, tables, "staging")
    models = ModelSet(RawInputs.from_catalog(spark), run_date)
    for layer, names in (("core", CORE_MODELS), ("reports", REPORT_MODELS)):
        if quality.failed(rows):
            break
        for name in names:

            def write_mart(name: str = name) -> int:
                target = store_once(models.model(name), MARTS_LAYER, name)
                publish.register_table(spark, f"{MARTS_LAYER}.{name}", target)
                return spark.table(f"{MARTS_LAYER}.{name}").count()

            step(MARTS_LAYER, name, "table", write_mart)
            tables[name] = spark.table(f"{MARTS_LAYER}.{name}")
            models = models.with_marts(**{name: tables[name]})
        rows += _run_checks(spark, tables, layer)
    journal.append((run_id, "finished", run_date, None, None, None, None, _clock()))
    return _listing(spark, published)


def resume_refresh(spark: SparkSession, source_dir: str, root: str | None = None, source_format: str = "parquet") -> DataFrame:
    """Finish the latest unfinished full refresh under ``root`` (or run a new one if none is pending)."""
    pending = unfinished_run(spark, root)
    if pending is None:
        return full_refresh(spark, source_dir, root, source_format=source_format)
    run_id, run_date = pending
    return full_refresh(spark, source_dir, root, as_of=run_date, source_format=source_format, run_id=run_id)


def _clock() -> int:
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)


# --- layered publishing -----------------------------------------------------


@dataclass(frozen=True)
class Output:
    """An object to publish: its name, kind (view or table) and optional custom schema name."""

    name: str
    kind: str
    custom_schema: str | None = None


def twelve_model_outputs() -> list[Output]:
    """The raw tables, staging views and mart tables of the project with their custom schema names."""
    return (
        [Output(raw_table_name(n), "table", RAW_LAYER) for n in RAW_NAMES]
        + [Output(n, "view", STAGING_LAYER) for n in STAGING_MODELS]
        + [Output(n, "table", MARTS_LAYER) for n in CORE_MODELS + REPORT_MODELS]
    )


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    outputs: Sequence[Output] | None = None,
    default_schema: str = "analytics",
    root: str | None = None,
    as_of=None,
) -> DataFrame:
    """Publish each output into schema ``schema_for(custom, default)``, creating schemas as needed.

    Raw inputs are stored as tables, staging models as views over them, and
    marts as tables; intermediate results are never published.  Returns one
    row per published object: schema, name, kind and row_count.
    """
    base = output_root(spark, root)
    run_date = resolve_as_of(spark, as_of)
    outputs = list(outputs if outputs is not None else twelve_model_outputs())
    raw = RawInputs.from_folder(spark, data_dir)
    raw_schema = next((schema_for(o.custom_schema, default_schema) for o in outputs if o.name.startswith("raw_")), RAW_LAYER)
    rows = []
    models = None
    for out in outputs:
        schema = schema_for(out.custom_schema, default_schema)
        publish.ensure_schema(spark, schema)
        qualified = f"{schema}.{out.name}"
        if out.name.startswith("raw_"):
            df = raw.as_dict()[out.name.removeprefix("raw_")]
            stored = publish.publish_table(df, qualified, f"{base}/{schema}/{out.name}")
        elif out.kind == "view":
            name = out.name.removeprefix("stg_")
            stored = publish.publish_view(spark, qualified, f"{raw_schema}.{raw_table_name(name)}", staging_view_columns(name))
        else:
            if models is None:
                raw_tables = [spark.table(f"{raw_schema}.{raw_table_name(n)}") for n in RAW_NAMES]
                models = ModelSet(RawInputs(*raw_tables), run_date)
            stored = publish.publish_table(models.model(out.name), qualified, f"{base}/{schema}/{out.name}")
            models = models.with_marts(**{out.name: stored})
        rows.append((schema, out.name, out.kind, stored.count()))
    return spark.createDataFrame(rows, LAYERED_LISTING_SCHEMA)


def load_raw_seeds(spark: SparkSession, csv_dir: str, root: str | None = None, schema: str = RAW_LAYER) -> DataFrame:
    """Load the five raw CSV inputs (``<csv_dir>/raw_<name>``) into the raw tables; return the listing.

    Every file is parsed with its declared schema and stored before any table
    is published, so a wrong header or a malformed value raises an error and
    publishes nothing.  Publishing replaces the previous rows of each table.
    """
    base = output_root(spark, root)
    stored = {
        name: publish.write_version(csv_files.load_raw_csv(spark, csv_dir, name), f"{base}/{schema}/{raw_table_name(name)}")
        for name in RAW_NAMES
    }
    published = []
    for name, location in stored.items():
        table = f"{schema}.{raw_table_name(name)}"
        publish.register_table(spark, table, location)
        published.append(Published(schema, raw_table_name(name), "table", spark.table(table).count()))
    return _listing(spark, published)
