"""Left joins that keep NULL keys aside return exactly what a plain left join returns."""

from basecamp.functions.joins import left_join_non_null
from tests.compare import normalise


def test_null_keys_bypass_the_join(spark):
    # Made-up rows: repeated keys, NULL keys and a key with no partner.
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (3, "e")], "k long, v string"
    )
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 99)], "k long, w long")
    got = left_join_non_null(left, right, "k")
    want = left.join(right, "k", "left")
    assert got.columns == want.columns
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


def test_composite_keys(spark):
    left = spark.createDataFrame([(1, 1, "x"), (1, None, "y"), (2, 2, "z")], "a long, b long, v string")
    right = spark.createDataFrame([(1, 1, True), (2, 2, False)], "a long, b long, f boolean")
    rows = {r["v"]: r["f"] for r in left_join_non_null(left, right, ["a", "b"]).collect()}
    assert rows == {"x": True, "y": None, "z": False}
