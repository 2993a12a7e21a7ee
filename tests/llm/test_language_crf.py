"""The language model follows the exact probabilities of short word sequences and copes with odd texts."""

from itertools import product

import numpy as np

from basecamp.llm.language_crf import fit, identified, marginals


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(3)
    counts = np.array([3, 1, 4, 0, 2])
    evidence, transitions = rng.normal(size=(counts.sum(), 3)), rng.normal(size=(3, 3))
    got, at = marginals(evidence, counts, transitions), 0
    for n in counts:
        expected, own = np.zeros((n, 3)), evidence[at : at + n]
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(own[i, k] for i, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                expected[i, k] += weight
        assert np.allclose(got[at : at + n], expected / expected.sum(axis=1, keepdims=True) if n else expected)
        at += n


def test_short_texts_are_learned_from(spark):
    model = fit(["hello there", "bonjour", "good day", "bonne nuit", "½ 12"], ["en", "fr", "en", "fr", "xx"])
    texts = ["hello day", "bonjour bonne", "½", "² Ⅷ ①", None, "", "12 !"]
    rows = identified(spark.createDataFrame([(t, 1) for t in texts], "text string, score int"), model).collect()
    assert [r.lang_pred for r in rows] == ["en", "fr", "und", "und", "und", "und", "und"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some words",), (None,)], "text string")
    assert [r.lang_pred for r in identified(docs, fit([], [])).collect()] == ["und", "und"]
    assert identified(docs.limit(0), fit(["12"], ["en"])).count() == 0
