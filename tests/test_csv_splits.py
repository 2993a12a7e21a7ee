"""Large CSV files are read in splits unless a value holds a line break; rows are the same either way."""

import pytest
from pyspark.sql import types as T

from basecamp.sources.csv_files import load_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "4096")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize(("note", "splits"), [('"a ""quoted"", word"', True), ('"two\nlines"', False), ('"two\r\nlines ""and"" more"', False)])
def test_files_are_split_where_lines_are_records(spark, scratch_dir, small_splits, note, splits):
    """Invented notes; the one in question stands in a single row."""
    lines = ["id,note", *(f"{i},plain {i}" for i in range(3000)), f"3000,{note}", '3001," "']
    with open(f"{scratch_dir}/notes.csv", "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    df = load_csv(spark, f"{scratch_dir}/notes.csv", SCHEMA)
    rows = {r.id: r.note for r in df.collect()}
    assert len(rows) == 3002 and rows[3001] == " " and rows[7] == "plain 7"
    assert rows[3000].replace("\r\n", "\n") == note[1:-1].replace('""', '"').replace("\r\n", "\n")
    assert (df.rdd.getNumPartitions() > 1) == splits


def test_malformed_values_and_blank_lines_still_raise(spark, scratch_dir):
    for name, text in (("value", "id,note\nx,a\n"), ("header", "id,other\n1,a\n"), ("blank", "id,note\n1,a\n  \n")):
        path = f"{scratch_dir}/{name}.csv"
        with open(path, "w") as file:
            file.write(text)
        with pytest.raises(Exception):
            load_csv(spark, path, SCHEMA).collect()
