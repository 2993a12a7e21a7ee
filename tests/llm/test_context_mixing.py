"""Scores of texts against a word-by-word calculation over plain dictionaries.  All texts are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from basecamp.llm import context_mixing
from basecamp.llm.context_mixing import INERTIA, SHARES


def _words(text):
    return [*(text or "").lower().encode().split(), b""]


def _pairs(words):
    return list(zip([words[-1], *words[:-1]], words))


def _chances(words, single, double, spelled, candidates):
    """For every place of the text, the probability of each candidate word there, in a corpus with these counts."""
    taught, number = defaultdict(lambda: np.zeros(5)), Counter()
    here, pairs_here, openings = Counter(), Counter(), Counter()
    foreseen, found = False, []
    for place, (before, word) in enumerate(_pairs(words)):
        total, left, right = single.total(), single[before], openings[before]
        start = SHARES * [1, total > 0, left > 0, place > 0, right > 0]
        start = start / start.sum()

        def sources(w):
            return np.array([
                spelled[w], single[w] / max(total, 1), double[before, w] / max(left, 1), here[w] / max(place, 1), pairs_here[before, w] / max(right, 1)
            ])

        gate = (sum(left >= level for level in (1, 2, 5, 50)), foreseen, right > 0)
        shares = (INERTIA * start + taught[gate]) / (INERTIA + number[gate])
        found.append({w: float(shares @ sources(w)) for w in candidates})
        taught[gate] += start * sources(word) / (start @ sources(word))
        number[gate] += 1
        here[word] += 1
        pairs_here[before, word] += 1
        openings[before] += 1
        foreseen = double[before, word] > 0
    return found


def _made_up():
    rng = random.Random(11)
    texts = [" ".join(rng.choices("ab cd ef gh ij kl mn".split(), k=rng.choice([1, 5, 40]))) for _ in range(25)]
    return [*texts, texts[3], texts[4] + " " + texts[5], "", None, " \n", "only here", "Ab aB ½"]


def test_scores_match_a_calculation_word_by_word(spark):
    rows = [(i, t, i % 4 != 1, "x", 1) for i, t in enumerate(_made_up())]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, learned boolean, score string, part int")
    model = context_mixing.fit(docs.where("learned"))
    all_words = sorted({w for r in docs.collect() for w in _words(r.text)})
    spelled = dict(zip(all_words, np.exp(model.spelling(all_words))))
    single, double, expected = Counter(), Counter(), []
    for r in docs.where("learned").collect():
        single.update(_words(r.text))
        double.update(_pairs(_words(r.text)))
    for r in docs.collect():
        words = _words(r.text)
        own, own_pairs = (Counter(words), Counter(_pairs(words))) if r.learned else (Counter(), Counter())
        chances = _chances(words, single - own, double - own_pairs, spelled, all_words)
        assert all(sum(c.values()) <= 1 + 1e-9 for c in chances)
        expected.append((r.doc_id, sum(math.log10(c[w]) for c, w in zip(chances, words))))
    got = sorted((r.doc_id, r.score) for r in context_mixing.scored(docs, model).collect())
    assert [d for d, _ in got] == [d for d, _ in sorted(expected)]
    assert np.allclose([s for _, s in got], [s for _, s in sorted(expected)], rtol=1e-5)


def test_words_are_split_at_white_space_only():
    texts = [*_made_up(), "\x0b\x0c A\x1cB\r\n\tc\x85d\u00a0é ", "\x00", " "]
    found, sizes = context_mixing.words_of(pa.table({"text": texts}))
    assert found.cast(pa.binary()).to_pylist() == [w for t in texts for w in _words(t)]
    assert sizes.tolist() == [len(_words(t)) for t in texts]


def test_words_that_begin_alike_share_their_steps():
    words = [b"", b"tea", b"team", b"teams", b"tears", b"zebra"]
    counts = np.array([9, 5, 1, 4, 2, 3])
    alone = sum(context_mixing.tallied([w], counts[i : i + 1]) for i, w in enumerate(words))
    assert (context_mixing.tallied(words, counts) == alone).all()
    steps = [len(symbols) for symbols, _, _ in context_mixing.merged_steps(words, counts)]
    assert steps == [len(" " "tea " "m " "s " "rs " "zebra ")]


def test_texts_are_scored_alike_alone_and_together():
    rng = np.random.default_rng(2)
    sizes = np.array([1, 700, 3, 40, 1])
    words, pairs = rng.integers(0, 9, sizes.sum()), rng.integers(0, 30, sizes.sum())
    spelled, known, joint = np.full(9, 0.01), np.full(9, 2000), np.full(30, 900)
    learned = np.array([True, False, True, True, False])
    together = context_mixing.chances_along(words, pairs, sizes, learned, spelled, known, joint, 18_000)
    ends = np.cumsum(sizes)
    alone = [
        context_mixing.chances_along(words[e - n : e], pairs[e - n : e], sizes[i : i + 1], learned[i : i + 1], spelled, known, joint, 18_000)
        for i, (e, n) in enumerate(zip(ends, sizes))
    ]
    assert np.allclose(together, np.concatenate(alone))


def test_beats_word_frequencies_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 7 != 2).alias("learned"))
    held_out = context_mixing.scored(docs, context_mixing.fit(docs.where("learned"))).where("not learned")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > score > 0.95 * base


def test_spelling_is_learned_from_every_word(spark):
    texts = [" ".join(["eat", "tea", "ate", "at"][(i + k) % 4] for k in range(100)) for i in range(400)]
    model = context_mixing.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    symbols = sum(len(t) + 2 for t in texts)  # Every letter and a space after each word, and one for the end.
    assert model.refined.sum() == 5 * symbols
