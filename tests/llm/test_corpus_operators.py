"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basecamp.llm import (
    chunk_recipes,
    context_mixing,
    dart_minhash,
    language_crf,
    packing,
    pivot_index,
    repeated_passages,
    speculative_bpe,
    toxicity,
)
from basecamp.llm.jobs import tokenizer_file

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, kept string, part int, score string"


def _texts():
    """Documents with copies, near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(4)
    base = [rng.choices(WORDS, k=rng.choice([3, 40, 120])) for _ in range(40)]
    near = [[*w[:60], "changed", *w[61:]] for w in base if len(w) == 120]
    mixed = [base[i][:20] + rng.choices(WORDS, k=30) for i in range(10)]
    texts = [" ".join(w) for w in base + near + mixed] + [" ".join(base[0]).replace(" ", " \n\t", 3)] * 2
    return list(enumerate([*texts, "", None, " ", "word", "word", "a. b.\x01c", "a. b.c\x01"]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*_texts(), (3, _texts()[3][1]), (None, _texts()[5][1])]
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, chunk_recipes.exact_duplicates(docs).collect())) == expected
    assert chunk_recipes.exact_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    first, expected = {}, Counter()
    rows = docs.collect()
    for r in sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id):
        words = _words(r.text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), r.doc_id)
    for r in rows:
        words = _words(r.text)
        kept = [True] * len(words)
        for i in range(len(words) - 12):
            if r.doc_id is not None and first[tuple(words[i : i + 13])] < r.doc_id:
                kept[i : i + 13] = [False] * 13
        expected[(r.doc_id, " ".join(w for w, k in zip(words, kept) if k), len(words), kept.count(False))] += 1
    found = repeated_passages.passages_removed(docs)
    assert Counter(map(tuple, found.select("doc_id", "kept_text", "n_words", "n_removed").collect())) == expected
    assert set(docs.columns) < set(found.columns)
    assert repeated_passages.passages_removed(empty).count() == 0


def test_near_duplicates(docs, empty):
    runs, parent = {}, {}
    for r in docs.where("doc_id is not null").collect():
        words = _words(r.text)
        runs[r.doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
        parent[r.doc_id] = r.doc_id

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for a in runs:
        for b in runs:
            if a < b and runs[a] and (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total():
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    found = {r.doc_id: r.group_id for r in dart_minhash.near_duplicates(docs).collect()}
    assert found == {i: find(i) for i in runs} | {None: None}
    assert dart_minhash.near_duplicates(empty).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    units = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    signed = dart_minhash.signatures(np.r_[units[:800], units[200:]], np.array([800, 800]), 4096)
    assert abs((signed[0] == signed[1]).mean() - 0.6) < 0.03


def test_packing_keeps_every_token_once(spark, docs, empty):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    long = spark.createDataFrame([(900, " ".join(WORDS * 12), "", 1, "")], SCHEMA)
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(long)
    rows = packing.packed_sequences(packing.token_pieces(docs, vocabulary)).orderBy("doc_id", "piece").collect()
    ids, places = defaultdict(bytes), defaultdict(list)
    for r in rows:
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert np.frombuffer(ids[r.doc_id], "<u4").tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert ends[-1] <= 4096 and [o for o, _ in sorted(held)] == [0, *ends[:-1]]
    assert len(places) <= -(-sum(map(len, ids.values())) // 4 // 4096) + 1
    assert packing.packed_sequences(packing.token_pieces(empty, vocabulary)).count() == 0


def test_token_ids_are_given_out_before_the_whole_batch_is_encoded():
    texts = [f"made up {i}" for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], ["doc_id", "text"])
    parts = list(packing.cut_texts(iter([batch]), tokenizer_file("word_bpe_49k.json"), packing.CAPACITY, packing.END_ID))
    assert max(p.num_rows for p in parts) <= 500
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(2000))


def test_encoding_matches_the_tokenizer():
    text = tokenizer_file("byte_bpe_50k.json")
    tokenizer, bpe, rng = Tokenizer.from_str(text), speculative_bpe.Vocabulary(text), random.Random(2)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "'s", "12", "é", "中", "\U0001f600", "!", "...", "<|endoftext|>", "　", "\x85", "="]
    texts = ["", "zz" * 5000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(5000))]
    for mine, own in zip(bpe.encode(texts), tokenizer.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(mine, "<i4").tolist()
        assert ids == own.ids and bpe.decode(pa.array([ids], pa.list_(pa.int32()))) == [tokenizer.decode(own.ids, skip_special_tokens=False)]


def test_vectors_link_by_label_and_direction(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(60, 16))
    vectors = np.concatenate([centers, centers[:30] + rng.normal(size=(30, 16)) * 0.1, centers[:5]])
    labels = [i % 3 for i in range(60)] + [i % 3 for i in range(30)] + [i % 3 if i else None for i in range(5)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] * 16, 1), (203, [float("nan")] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    known = np.array([l is not None for l in labels])
    same = (np.array(labels, float)[:, None] == np.array(labels, float)) & np.outer(known, known)
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in pivot_index.similar_vectors(table).collect()}
    counts = np.array([found[i].n_links for i in range(len(rows))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in (200, 201, 202, 203))
    assert pivot_index.similar_vectors(table.limit(0)).count() == 0


def test_links_inside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(2000, 64))
    group = rng.normal(size=64) + 0.1 * noise
    vectors = np.concatenate([group, rng.normal(size=(1000, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in pivot_index.similar_vectors(table).collect()}
    counts = np.array([found[i] for i in range(len(vectors))])
    assert linked.sum() > 3_000_000 and (counts <= linked).all() and counts.sum() >= 0.9 * linked.sum()


def test_scores_of_known_words_and_base(docs, empty):
    docs = docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 7 != 2).alias("learned"))
    model = context_mixing.fit(docs.where("learned"))
    counts = Counter(w for r in docs.where("learned").collect() for w in [*_words((r.text or "").lower()), ""])
    total, distinct = counts.total(), len(counts)
    expected = sorted(
        round(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*_words((r.text or "").lower()), ""]), 6) for r in docs.collect()
    )
    rows = context_mixing.scored(docs, model).collect()
    assert (model.tokens, model.distinct) == (total, distinct)
    assert np.allclose(sorted(r.base_score for r in rows), expected)
    assert all(r.score < 0 for r in rows)
    assert np.exp(model.spelling([bytes([b]) for b in range(33, 127)])).sum() < 1
    assert context_mixing.scored(empty.selectExpr("doc_id", "text", "true as learned"), context_mixing.fit(empty)).count() == 0


def test_language_model_learns_the_same_however_words_are_dealt(spark, docs):
    key, models = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    usual = spark.conf.get(key)
    for size in ("10000", "20"):
        spark.conf.set(key, size)
        models.append(context_mixing.fit(docs))
    spark.conf.set(key, usual)
    assert np.array_equal(models[0].tables, models[1].tables)
    assert np.allclose(models[0].weights, models[1].weights)


def test_language_on_held_out_documents(spark, data_root, docs, empty):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_crf.fit(*language_crf.labelled_sample(table, F.col("doc_id") % 4 != 2))
    held = language_crf.identified(table.where("doc_id % 4 = 2"), model)
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_crf.identified(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), model).collect()}
    assert odd == {1: ("und", 0.0), 2: ("und", 0.0)}
    assert language_crf.identified(docs, model).count() == docs.count() and language_crf.identified(empty, model).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, empty):
    rng = random.Random(8)
    # Invented words stand for insults.
    texts = [" ".join(rng.choices(WORDS, k=60) + (rng.choices(["grubble", "snarkle", "blotter"], k=4) if i % 8 == 0 else [])) for i in range(1200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.selectExpr("doc_id", "int(doc_id % 8 = 0) as toxic")
    model = toxicity.fit(*toxicity.labelled_sample(table, labels, F.col("doc_id") % 5 != 0))
    wrong = toxicity.scored(table.where("doc_id % 5 = 0"), model).where("(score >= 0.5) != (doc_id % 8 = 0)")
    assert wrong.count() <= 2
    assert toxicity.scored(docs, model).where("score between 0 and 1").count() == docs.count()
    assert toxicity.scored(empty, model).count() == 0
    assert toxicity.fit([], np.zeros(0, bool)).bias < 0


def test_repeated_words_are_looked_up_once():
    class Counting(dict):
        asked = 0

        def get(self, word):
            self.asked += 1
            return super().get(word)

    vocabulary = tokenizer_file("word_bpe_49k.json")
    encoder = packing._encoder(vocabulary)
    before, encoder.known = encoder.known, Counting()
    try:
        ids = packing.encode_words([b"two words, two words\n"] * 50, vocabulary)
        assert encoder.known.asked <= 10
    finally:
        encoder.known = before
    expected = Tokenizer.from_str(vocabulary).encode("two words, two words", add_special_tokens=False).ids
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [expected] * 50


def test_known_words_are_not_encoded_again_with_a_comma():
    bpe = speculative_bpe.Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    bpe.encode(["two unwordly words"])
    guess, guessed = bpe.guess, []
    bpe.guess = lambda word: guessed.append(word) or guess(word)
    bpe.encode(["two unwordly, words."])
    assert sorted(guessed) == [b",", b"."]
