"""Toxicity scores from weak supervision.

Many simple voters look at a document: lexicons mined from a bounded sample of
labelled documents (whole words and word beginnings, each split over several
voters) and patterns such as shouting.  A generative label model estimates,
without looking at any single label, how accurate each voter is and which
voters merely repeat each other; its posteriors are the training labels of a
linear classifier over the votes.  The classifier scores every document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basecamp.llm.hashing import mix, run_codes, word_codes
from basecamp.llm.tables import texts_of, with_fields

#: Labelled documents the voters are mined from, at most.
SAMPLE = 8_000
#: Lexicon entries per kind of term, at most.
ENTRIES = 400
#: Voters each kind of term is dealt to.
SHARES = 4
#: Share of the terms of equal counts that may be there by chance.
CHANCE = 0.1
KINDS = ("word", "first 5 letters", "first 4 letters")
_LETTERS = re.compile(r"[^\W\d_]+")


def _terms(word: str) -> tuple[str, ...]:
    """A lower-case word and its beginnings, one per kind; too short beginnings are empty."""
    return word, word[:5] if len(word) > 5 else "", word[:4] if len(word) > 4 else ""


def _pattern_votes(text: str, words: int) -> list[float]:
    """Shares, from 0 to 1, of what looks heated whatever the words are."""
    letters = max(1, len(text))
    return [min(1.0, 20 * text.count("!") / letters), sum(map(str.isupper, text)) / letters, min(1.0, text.count("!!")), min(1.0, 1 / (1 + words))]


@dataclass
class Model:
    """Lexicons (term to voter) and the classifier's weights."""

    lexicons: list[dict[str, int]]
    voters: int
    weights: np.ndarray
    bias: float

    def votes(self, text: str, known: dict[str, tuple]) -> np.ndarray:
        """Strength of every voter's vote on one text."""
        found = Counter()
        tokens = text.split()
        for token in tokens:
            hits = known.get(token)
            if hits is None:
                hits = known[token] = self._hits(token)
            if hits:
                found.update(hits)
        out = np.zeros(self.voters + 4)
        for voter, n in found.items():
            out[voter] = min(1.0, 0.7 + 0.1 * n)
        out[self.voters :] = _pattern_votes(text, len(tokens))
        return out

    def _hits(self, token: str) -> tuple[int, ...]:
        return tuple(
            lexicon[term] for word in _LETTERS.findall(token.lower()) for lexicon, term in zip(self.lexicons, _terms(word)) if term in lexicon
        )

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(votes @ self.weights + self.bias, -30, 30)))


def _unlike(texts: list[str], looks: int = 3) -> list[int]:
    """The texts without copies and near copies of earlier ones, whose words would pass for telling ones."""
    seen, first = set(), []
    for i, text in enumerate(texts):
        own = word_codes(text.encode().split())
        runs = run_codes(own, 3)
        marks = {(k, int(mix(runs + np.uint64(k)).min())) for k in range(looks)} if len(runs) else {(-1, text)}
        if not marks & seen:
            first.append(i)
        seen |= marks
    return first


def _mined(texts: list[str], toxic: np.ndarray) -> list[dict[str, int]]:
    """Terms that mark toxic documents, each with the voter it is dealt to.

    A term qualifies if few terms as frequent as it would fall into toxic
    documents that often by chance.
    """
    lexicons, voter = [], 0
    words = [set(_LETTERS.findall(t.lower())) for t in texts]
    for kind in range(len(KINDS)):
        inside, outside = Counter(), Counter()
        for own, bad in zip(words, toxic):
            (inside if bad else outside).update({_terms(w)[kind] for w in own} - {""})
        share = float(toxic.mean()) if len(toxic) else 0.0
        totals = Counter((inside + outside).values())
        cells = Counter((c, outside[t]) for t, c in inside.items())
        telling = {
            (c, o)
            for (c, o), n in cells.items()
            if c > 3 * o and totals[c + o] * math.comb(c + o, o) * share**c * (1 - share) ** o < CHANCE * n
        }
        best = sorted((t for t, c in inside.items() if (c, outside[t]) in telling), key=lambda t: (outside[t] - inside[t], t))[:ENTRIES]
        lexicons.append({t: voter + i % SHARES for i, t in enumerate(best)})
        voter += SHARES
    return lexicons


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each row is positive, from binary votes alone.

    Expectation maximisation over each voter's hit rates on either class.
    Voters that agree beyond what the classes explain share their say: each
    counts with the inverse of the total of its remaining correlations.
    """
    say = np.ones(votes.shape[1])
    belief = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    for step in range(rounds):
        prior = float(np.clip(belief.mean(), 1e-3, 1 - 1e-3))
        hit = (belief @ votes + 0.5) / (belief.sum() + 1)
        slip = ((1 - belief) @ votes + 0.05) / ((1 - belief).sum() + 0.1)
        if step % 10 == 9:
            rest = votes - np.outer(belief, hit) - np.outer(1 - belief, slip)
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            say = 1 / np.maximum(1, (np.abs(rest.T @ rest / len(rest)) / np.outer(spread, spread)).sum(axis=0))
        evidence = votes @ (say * np.log(hit / slip)) + (1 - votes) @ (say * np.log((1 - hit) / (1 - slip)))
        belief = 1 / (1 + np.exp(-np.clip(evidence + math.log(prior / (1 - prior)), -30, 30)))
    return belief


def _linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """A model from labelled texts; without toxic examples every score stays low."""
    first = _unlike(texts)
    texts, toxic = [texts[i] for i in first], toxic[first]
    lexicons = _mined(texts, toxic)
    model = Model(lexicons, SHARES * len(KINDS), np.zeros(SHARES * len(KINDS) + 4), -4.0)
    if not toxic.any() or not any(lexicons):
        return model
    known: dict[str, tuple] = {}
    votes = np.array([model.votes(t, known) for t in texts])
    used = votes[:, : model.voters].any(axis=0)
    belief = label_model((votes[:, : model.voters][:, used] > 0).astype(float))
    model.weights, model.bias = _linear(votes, belief)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, size: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``size`` labelled documents, drawn by a hash of their id.

    ``usable`` says which doc_ids may be learned from.
    """
    drawn = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & usable)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(size)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow()
    return [t or "" for t in rows.column("text").to_pylist()], np.asarray(rows.column("toxic")).astype(bool)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``score`` from 0 to 1, higher where the text is likelier toxic.

    A NULL or empty text gets the low score of a text without votes.  An input
    column named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            if len(known) > 700_000:
                known.clear()
            votes = np.array([model.votes(t.decode(), known) for t in texts_of(batch)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(votes))], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, with_fields(docs, score="double"))
