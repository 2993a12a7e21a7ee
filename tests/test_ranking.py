"""The distributed dense rank equals the single-partition window rank, ties and NULLs included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basecamp.functions.ranking import dense_rank_desc


def _window_rank(df, value):
    return df.withColumn("expected", F.dense_rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("long"))


def _check(spark, values, partitions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r["id"]: r["r"] for r in dense_rank_desc(df, "v", "r", partitions).collect()}
    want = {r["id"]: r["expected"] for r in _window_rank(df, "v").collect()}
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=1, max_size=60), st.integers(1, 7))
def test_matches_window_rank(spark, values, partitions):
    _check(spark, values, partitions)


def test_many_partitions_and_repeated_values(spark):
    _check(spark, [i % 97 for i in range(5000)] + [None] * 3, 13)
