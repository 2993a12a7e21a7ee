"""CSV in and out, with declared types and no silent data loss.

Reading binds columns by position to a declared schema, checks the header
against the declared names, and fails on any value that does not parse
(``FAILFAST``) instead of turning it into NULL.  Quoted fields may hold
commas, doubled quotes and line breaks.  Writing quotes fields that need it,
doubles inner quotes, keeps surrounding blanks and writes ISO dates and
microsecond timestamps, so a write followed by a read returns the same values.

A file with line breaks inside quotes has to be read from its start by one
task.  Reading looks for such lines first, and where there are none, splits
large files over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basecamp.schemas import RAW_SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _strict_decimal(name: str, dtype: T.DecimalType) -> Column:
    """Parse text as ``dtype``, raising on values with too many digits instead of rounding them."""
    text = F.col(name)
    pattern = rf"^[+-]?[0-9]{{1,{dtype.precision - dtype.scale}}}([.][0-9]{{0,{dtype.scale}}})?$"
    message = F.concat(F.lit(f"malformed {dtype.simpleString()} value in column {name}: "), text)
    return F.when(text.isNull() | text.rlike(pattern), text.cast(dtype)).otherwise(F.raise_error(message)).alias(name)


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether every line holds whole records, so that a file can be split at any line.

    Inner quotes are doubled, so a value that goes on in the next line leaves an odd number of
    quotes.  Lines of blanks, which are skipped when files are split, count as broken too.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blank = (F.length("value") > 0) & (F.length(F.trim("value")) == 0)
    return spark.read.text(path).where((quotes % 2 == 1) | blank).isEmpty()


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header into ``schema``; a wrong header or a malformed value raises an error.

    Decimal columns are read as text and checked, because the CSV parser
    would otherwise round a value such as 10.005 to the column's scale.  The
    filter, which every row passes, needs all columns: without it a query
    that uses some columns would never parse the others.
    """
    as_read = T.StructType(
        [T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.DecimalType) else f for f in schema.fields]
    )
    df = (
        spark.read.options(**_COMMON)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", len(schema) == 1 or not _lines_are_records(spark, path))
        .schema(as_read)
        .csv(path)
    )
    parsed = df.select(
        *[
            _strict_decimal(f.name, f.dataType) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in schema.fields
        ]
    )
    return parsed.where(F.length(F.concat_ws(",", *[F.col(f.name).cast("string") for f in schema.fields])) >= 0)


def write_csv(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Write ``columns`` of ``df``, in that order, as UTF-8 CSV with a header, replacing earlier output."""
    df.select(*columns).write.mode("overwrite").options(**_COMMON).csv(path)


def read_written_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a folder written by ``write_csv`` with the schema of the DataFrame written."""
    return load_csv(spark, path, like.schema)


def load_raw_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """One raw input from ``<csv_dir>/raw_<name>`` (a CSV file or folder) with its declared schema."""
    return load_csv(spark, f"{csv_dir.rstrip('/')}/raw_{name}", RAW_SCHEMAS[name])


def write_raw_csv(tables: Mapping[str, DataFrame], csv_dir: str) -> None:
    """Write raw tables as ``<csv_dir>/raw_<name>`` CSV folders, declared columns in order."""
    for name, df in tables.items():
        write_csv(df, f"{csv_dir.rstrip('/')}/raw_{name}", [f.name for f in RAW_SCHEMAS[name].fields])
