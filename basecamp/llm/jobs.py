"""Corpus jobs over a data folder with ``documents``, ``labels`` and ``embeddings``.

Every job takes ``(spark, data_dir)`` and returns one row per document or
vector, with digests in place of long texts.  Tokenizer files are read from
``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basecamp.llm import (
    chunk_recipes,
    collocations,
    context_mixing,
    dart_minhash,
    language_crf,
    line_similarity,
    packing,
    pivot_index,
    repeated_passages,
    secret_spans,
    speculative_bpe,
    toxicity,
)
from basecamp.llm.tables import fold, read_table


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The text of a tokenizer file."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return packing.packed_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one of each group is kept."""
    return dart_minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_crf.fit(*language_crf.labelled_sample(docs, fold("doc_id", 4) != 2))
    found = language_crf.identified(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and the digest of the text they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    tokens = speculative_bpe.encoded(read_table(spark, data_dir, "documents"), vocabulary)
    return speculative_bpe.decoded(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label that point the same way."""
    return pivot_index.similar_vectors(read_table(spark, data_dir, "embeddings"))


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that resemble an earlier one."""
    kept = line_similarity.lines_removed(read_table(spark, data_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.passages_removed(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("learned"))
    scores = context_mixing.scored(docs, context_mixing.fit(docs.where("learned")))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for every document with the same text."""
    return chunk_recipes.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(*toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels"), fold("doc_id", 5) != 0))
    scores = toxicity.scored(docs, model)
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def find_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of secrets of each known form in every document, and the places of all secrets."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir).encode()
    found = secret_spans.secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = secret_spans.KINDS[:3]
    base = F.sha2(secret_spans.listed(F.col("spans"), known), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, known), base, secret_spans.listed(F.col("spans")).alias("spans"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 tightest phrases of two to four words of every language."""
    return collocations.collocations(collocations.phrase_counts(read_table(spark, data_dir, "documents")))
