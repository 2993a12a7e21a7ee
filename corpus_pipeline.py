"""From raw documents to packed training sequences.

Each stage takes the documents the one before kept and returns the documents
that go on; the last one returns where every piece of them lies in sequences
of 4096 tokens.  Between stages the documents are written as Parquet and read
again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.llm import chunk_recipes, dart_minhash, packing, repeated_passages, toxicity
from basecamp.llm.jobs import tokenizer_file
from basecamp.llm.tables import fold, read_table
from basecamp.sources.storage import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    model = toxicity.fit(*toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels"), fold("doc_id", 5) != 0))
    return _together(toxicity.scored(_apart(docs), model).where("score < 0.5"), docs.columns)


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``rest``, where no result column can replace them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("rest"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` put into one."""
    return docs.select([c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts: that with the smallest id, or one without an id where none has any.

    Rows are told apart by their place in the stored table, so one is left of rows that
    repeat both id and text.
    """
    placed = _apart(docs).withColumn("place", F.monotonically_increasing_id())
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    kept = chunk_recipes.exact_duplicates(placed.select(named.alias("doc_id"), "text")).where("kept").select("doc_id.place")
    return _together(placed.join(kept, "place", "left_semi"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id go on."""
    ids = dart_minhash.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(ids, "doc_id", "left_semi")
    return known.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; a document of which nothing is left goes."""
    cut = repeated_passages.passages_removed(_apart(docs)).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return _together(cut.withColumn("text", text), docs.columns).withColumns(length)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of the remaining documents lies in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.packed_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, each from the written result of the one before."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
