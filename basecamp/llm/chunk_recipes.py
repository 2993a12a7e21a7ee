"""Exact de-duplication through content-defined chunks.

A document is cut where its own content says so, which gives equal texts the
same chunks wherever they lie.  A document then stands for its recipe, the
ordered list of its chunk identifiers, and documents are compared and grouped
by recipe.  Long documents never move for this: each distinct chunk travels
once, to verify that its identifier stands for one content only, and the rows
that are grouped and joined hold a few dozen bytes per chunk.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basecamp.sources.storage import checkpoint_dir

WHITE_SPACE = "\t\n\x0b\x0c\r"
#: Marks the end of a chunk while a text is cut; doubled where a text holds it itself.
MARK = "\x01"
#: One sentence in so many ends a chunk.
SENTENCES = 12


def normalised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every run of white space replaced by one space; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    single = docs.select("doc_id", text.alias("text"))
    return single.withColumn(
        "text", F.when(F.contains("text", F.lit("  ")), F.regexp_replace("text", " {2,}", " ")).otherwise(F.col("text"))
    )


def _chunks(text: Column) -> Column:
    """The text cut after every sentence whose own hash says so; no two texts give the same list."""

    def marked(sentence: Column) -> Column:
        return F.when(F.xxhash64(sentence) % SENTENCES == 0, F.concat(sentence, F.lit(MARK))).otherwise(sentence)

    sentences = F.split(F.replace(text, F.lit(MARK), F.lit(MARK * 2)), "\\.", -1)
    return F.split(F.array_join(F.transform(sentences, marked), "."), MARK, -1)


def _identifier(chunk: Column, rehash: int) -> Column:
    """128 bits in hexadecimal; another ``rehash`` gives other identifiers."""
    return F.md5(F.concat(F.lit(str(rehash) if rehash else ""), chunk))


def _recipe(text: Column, rehash: int) -> Column:
    return F.array_join(F.transform(_chunks(text), lambda c: _identifier(c, rehash)), "")


def _ambiguous(texts: DataFrame, rehash: int) -> bool:
    """Whether one identifier stands for two different chunks anywhere in the table."""
    chunks = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    contents = chunks.groupBy(_identifier(F.col("chunk"), rehash).alias("id"), "chunk").agg(F.lit(1).alias("one"))
    return not contents.groupBy("id").agg(F.count("one").alias("n")).where("n > 1").isEmpty()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after white space is normalised.
    ``keep_id`` is the smallest doc_id of the equal texts; rows with a NULL
    doc_id are kept only if no equal text has an id.  Rows that repeat both id
    and text each give a row and count in ``group_size``; all of them carry
    the same verdict.  Other columns of the input are not looked at.
    """
    checkpoint_dir(docs.sparkSession)
    texts = normalised(docs)
    rehash = 0
    while _ambiguous(texts, rehash):
        rehash += 1
    recipes = texts.select(
        "doc_id", _recipe(F.col("text"), rehash).alias("recipe"), F.sha2("text", 256).alias("text_sha256")
    ).checkpoint()
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
