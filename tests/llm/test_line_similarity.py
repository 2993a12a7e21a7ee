"""Similar lines are found exactly and only later ones are removed."""

import re
import time
from itertools import combinations

from pyspark.sql import functions as F

from basecamp.llm.line_similarity import _written, lines_removed, matched_lines

#: Invented lines; the second and third differ from the first in one word of ten.
BASE = "one two three four five six seven eight nine ten"
ROWS = [
    (1, f"{BASE}\nshort line"),
    (2, f"{BASE.replace('ten', 'eleven')}\nother words here\n\n"),
    (3, BASE.replace("one", "zero") + "\nshort  line\nshort line"),
    (4, None),
    (5, ""),
    (None, BASE),
    (6, BASE),
]


def test_removes_later_matches_only(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 as n_lines", "text as words")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in lines_removed(docs).collect()}
    assert got == {
        1: (2, 0, f"{BASE}\nshort line"),
        2: (4, 1, "other words here\n\n"),
        3: (3, 3, ""),
        4: (0, 0, ""),
        5: (1, 0, ""),
        None: (1, 0, BASE),
        6: (1, 1, ""),
    }


def test_repeated_ids_get_a_row_each(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (1, "a b\nc d"), (1, "c d"), (2, "c d\ne f")], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed, r.kept_text) for r in lines_removed(docs).collect())
    assert got == [(1, 0, "c d"), (1, 1, "a b"), (1, 1, "a b"), (2, 1, "e f")]


def test_finds_every_match(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id < 60")
    texts = {line for r in docs.collect() for line in r.text.split("\n")}
    sets = [s for s in (frozenset(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in texts) if s]
    links = sum(5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(sets, 2))
    found = matched_lines(docs)
    assert found.count() == len(sets)
    assert found.agg(F.sum("n_links")).first()[0] == 2 * links > 0


def test_finds_every_match_among_small_variations(spark):
    """Lines made up from few words, so that many pairs lie right at the limit."""
    lines = [" ".join(f"w{(i * k) % 23}" for k in range(1, 3 + i % 19)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [frozenset(line.split()) for line in set(lines)]
    links = sum(5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(sets, 2))
    assert matched_lines(docs).agg(F.sum("n_links")).first()[0] == 2 * links > 0


def test_empty_table(spark):
    assert lines_removed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_written_steps_leave_no_exchanged_rows_on_disk(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def exchanged() -> set[str]:
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = exchanged()
    _written(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), str(tmp_path), "counts")
    ends = time.monotonic() + 5
    while exchanged() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not exchanged() - before
