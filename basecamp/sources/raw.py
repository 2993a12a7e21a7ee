"""Entry points to raw data.

Only staging reads raw tables.  A raw table is read either from the catalog
(``raw.raw_<name>``, as the refresh job publishes it) or from a folder holding
one ``raw_<name>.parquet`` data set per input, always with the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basecamp.schemas import RAW_NAMES, RAW_SCHEMAS

RAW_SCHEMA_NAME = "raw"


def _check_name(name: str) -> str:
    if name not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw input {name!r}; expected one of {', '.join(RAW_NAMES)}")
    return name


def raw_table_name(name: str) -> str:
    """Catalog table name of a raw input, for example ``raw_bookings``."""
    return f"raw_{_check_name(name)}"


def raw_path(data_dir: str, name: str) -> str:
    """Location of a raw input inside a landing folder."""
    return f"{data_dir.rstrip('/')}/{raw_table_name(name)}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input from a landing folder with its declared column types."""
    return spark.read.schema(RAW_SCHEMAS[_check_name(name)]).parquet(raw_path(data_dir, name))


def scan_source(spark: SparkSession, name: str, data_dir: str | None = None) -> DataFrame:
    """Read one declared raw input by name: every row, all columns, declared types.

    With ``data_dir`` the input is read from that landing folder; without it,
    from the catalog table ``raw.raw_<name>``.  An undeclared name raises
    ``ValueError`` rather than returning an empty result.
    """
    _check_name(name)
    if data_dir is not None:
        return read_raw(spark, data_dir, name)
    df = spark.table(f"{RAW_SCHEMA_NAME}.{raw_table_name(name)}")
    schema = RAW_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of one load, as DataFrames."""

    customers: DataFrame
    adventures: DataFrame
    bookings: DataFrame
    payments: DataFrame
    reviews: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        return cls(*(read_raw(spark, data_dir, name) for name in RAW_NAMES))

    @classmethod
    def from_catalog(cls, spark: SparkSession) -> "RawInputs":
        return cls(*(scan_source(spark, name) for name in RAW_NAMES))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_NAMES}
