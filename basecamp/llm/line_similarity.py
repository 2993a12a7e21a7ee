"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its words.  Two lines match if the Jaccard similarity of
their sets is 0.8 or more.  With every set in one order of rarity, two
matching sets must share a word among their first few, so lines only meet
through those.  How far into either set the first shared word lies, how long
the sets are and how their marks differ rule out most of what is left; only
for the rest are the sets fetched and compared.

Lines of equal text are joined as one.  Words are ordered by how often their
hash bucket occurs, a table of fixed size, and then by their hash; any fixed
order gives the same matches, a good one gives short lists.  Texts and words
are known by 64-bit hashes.

Steps are written to the shared folder, and what a step exchanged is deleted
when it has been written, so that the disk need not hold all steps at once.

Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basecamp.sources.storage import checkpoint_dir

SIMILARITY = 0.8
#: Hash buckets in which word frequencies are counted, a power of two.
BUCKETS = 1 << 16
#: Spark's setting to delete the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _words(line: Column) -> Column:
    """Sorted hashes of the line's distinct words; a word is what white space separates."""
    words = F.array_remove(F.split(line, r"[\x20\x09-\x0D]+", -1), "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def _rarity(sets: DataFrame) -> Column:
    """Array with the place of each hash bucket when buckets are sorted by frequency, rarest first."""
    bucket = F.pmod(F.col("word"), F.lit(BUCKETS)).cast("int").alias("bucket")
    amounts = dict(sets.select(F.explode("words").alias("word")).groupBy(bucket).count().collect())
    order = sorted(range(BUCKETS), key=lambda b: (amounts.get(b, 0), b))
    places = [0] * BUCKETS
    for place, b in enumerate(order):
        places[b] = place
    return F.from_json(F.lit(str(places)), "array<int>")


def _needed(a: str, b: str) -> Column:
    """How many words sets of two sizes must share to match."""
    return F.ceil((F.col(a) + F.col(b)) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as written to the shared folder and read again; the rows exchanged for it are deleted."""
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(f"{folder}/{name}")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``id_a`` < ``id_b`` of sets that may match; no matching pair is missing."""
    rarity = _rarity(sets)
    # The place in rarity order goes above the hash's upper bits, so plain order of numbers is order of rarity.
    ranked = F.sort_array(
        F.transform("words", lambda w: F.shiftleft(F.get(rarity, F.pmod(w, F.lit(BUCKETS)).cast("int")).cast("long"), 47).bitwiseOR(F.shiftrightunsigned(w, 17)))
    )
    # Every word flips one of 64 marks, so two sets differ in at least as many words as marks.
    marks = F.expr("aggregate(words, 0L, (marks, word) -> marks ^ shiftleft(1L, cast(word & 63 as int)))")
    size = F.size("words")
    reach = size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1
    openings = sets.select("id", size.alias("size"), marks.alias("marks"), F.posexplode(F.slice(ranked, F.lit(1), reach)).alias("place", "word"))
    openings = openings.select("word", "id", "marks", "size", (F.col("size") - F.col("place")).alias("left"))

    def side(name: str) -> DataFrame:
        return openings.select("word", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "marks", "size", "left")])

    needed = _needed("size_a", "size_b")
    pairs = side("a").join(side("b"), "word").where(
        (F.col("id_a") < F.col("id_b"))
        & (F.least("left_a", "left_b") >= needed)
        & (F.bit_count(F.col("marks_a").bitwiseXOR(F.col("marks_b"))) <= F.col("size_a") + F.col("size_b") - 2 * needed)
    )
    return pairs.select("id_a", "id_b").distinct()


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (its number from 0) and ``text`` of every line; a NULL text has none."""
    return docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))


def matched_lines(docs: DataFrame) -> DataFrame:
    """Every different line of ``docs`` with its number of links to other ones.

    ``id`` is the hash of its text, ``doc_id`` and ``line`` say where it comes
    first, ``n_links`` counts the other texts that match it and ``earlier``
    says whether one of them comes first in an earlier place.  Lines without
    words are not listed.
    """
    folder = f"{checkpoint_dir(docs.sparkSession)}/lines-{uuid.uuid4().hex}"
    texts = lines_of(docs.where("doc_id is not null")).groupBy(F.xxhash64("text").alias("id"), "text").agg(F.min(F.struct("doc_id", "line")).alias("at"))
    sets = _written(texts.select("id", "at", _words(F.col("text")).alias("words")).where(F.size("words") > 0), folder, "sets")
    pairs = _written(_candidates(sets), folder, "pairs")
    met = sets.join(pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct(), "id", "left_semi")

    def side(name: str) -> DataFrame:
        return met.select(*[F.col(c).alias(f"{c}_{name}") for c in ("id", "at", "words")])

    shared = F.size(F.array_intersect("words_a", "words_b"))
    sizes = F.size("words_a") + F.size("words_b")
    links = pairs.join(side("a"), "id_a").join(side("b"), "id_b").where(shared >= F.ceil(sizes * (SIMILARITY / (1 + SIMILARITY)) - 1e-9))
    first = F.col("at_a") < F.col("at_b")
    ends = links.select(F.explode(F.array(F.struct(F.col("id_a").alias("id"), (~first).alias("earlier")), F.struct(F.col("id_b").alias("id"), first.alias("earlier")))).alias("end"))
    totals = ends.select("end.*").groupBy("id").agg(F.count(F.lit(1)).alias("n_links"), F.max("earlier").alias("earlier"))
    found = sets.select("id", "at").join(totals, "id", "left")
    return found.select("id", "at.*", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("earlier", F.lit(False)).alias("earlier"))


def _without(items: Column, removed: Column) -> Column:
    """``items`` without those at the places ``removed``, which are in order: the stretches between them, put together."""

    def stretches(items: Column) -> Column:
        def stretch(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(removed, i - 1) + 1, F.lit(0))
            return F.slice(items, start + 1, end - start)

        return F.flatten(F.transform(F.concat(removed, F.array(F.size(items))), stretch))

    # As a lambda's argument, the items are computed once and not for every stretch.
    return F.get(F.transform(F.array(items), stretches), 0)


def lines_removed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed``, ``n_links`` and ``kept_text`` of every row of ``docs``.

    A line is removed if the same line, or a matching one, comes earlier: in a
    document with a smaller doc_id or higher up in the same one.  ``n_links``
    adds up the matches of its lines with other texts.  Lines without words
    stay.  A NULL text has no lines and an empty result text; rows with a NULL
    doc_id are not compared and keep their lines.  Rows that repeat an id get
    a row each and share their places: line 3 of one is no earlier than line 3
    of the other, and both lose the lines that either has to lose there.
    """
    matched = matched_lines(docs).select("id", F.struct("doc_id", "line").alias("first"), "n_links", "earlier")
    places = lines_of(docs.where("doc_id is not null")).select("doc_id", "line", F.xxhash64("text").alias("id"))
    judged = places.join(matched, "id").withColumn("removed", F.col("earlier") | (F.struct("doc_id", "line") != F.col("first")))
    found = judged.where("removed or n_links > 0").groupBy(F.col("doc_id").alias("of")).agg(
        F.sort_array(F.collect_set(F.when(F.col("removed"), F.col("line")))).alias("removed"), F.sum("n_links").alias("n_links")
    )
    found = _written(found, f"{checkpoint_dir(docs.sparkSession)}/lines-{uuid.uuid4().hex}", "found")
    lines = F.split("text", "\n", -1)
    removed = F.filter("removed", lambda line: line < F.col("n_lines"))
    rows = docs.select("doc_id", "text", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"))
    rows = rows.join(found, F.col("doc_id") == F.col("of"), "left").withColumn("removed", F.coalesce(removed, F.array().cast("array<int>")))
    return rows.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(_without(lines, F.col("removed")), "\n")), F.lit("")).alias("kept_text"),
    )
