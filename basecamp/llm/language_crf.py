"""Language identification by a linear-chain conditional random field over words.

Each word gets a language.  A word's own evidence comes from its affixes, its
letter n-grams and a lexicon of words seen in training, all as hashed weights;
learned transitions make a change of language between neighbours cost
something, so that mixed texts are labelled in stretches.  Forward-backward
gives every word's language probabilities, and a document's language is the
one that most of its words' probability falls on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basecamp.llm.hashing import mix, numbered
from basecamp.llm.tables import looked_up, texts_of, with_fields

#: Labelled documents the model is trained on, at most.
SAMPLE = 1_500
#: Words of a training sequence; two documents' words follow each other in it.
STRETCH = 24
SLOTS = 1 << 17
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_OTHERS = regex.compile(r"[^\p{L}\n]+")
_REMEMBERED = 700_000


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of some words, word after word, and how many each word has.

    A word's lower-case letters give a lexicon entry and all runs of two to
    four bytes, the word's borders included, so that runs at a border are its
    affixes.  Words without letters have no features.
    """
    letters = _OTHERS.sub("", b"\n".join(words).decode().lower()).encode()
    raw = np.frombuffer(b"\n" + letters + b"\n", np.uint8).astype(np.uint64)
    border = raw == 10
    word = np.cumsum(border) - 1
    ends = np.append(np.flatnonzero(border), len(raw))[word + 1]
    size = ends - np.flatnonzero(border)[word]
    entries = np.fromiter(map(xxhash.xxh3_64_intdigest, letters.split(b"\n")), np.uint64, len(words))
    lettered = size[border][:-1] > 1
    slots, owners = [entries[lettered]], [np.flatnonzero(lettered)]
    for n in (2, 3, 4):
        at = np.flatnonzero((np.arange(len(raw)) + n - 1 <= ends) & (size > 1) & (ends < len(raw)))
        code = np.full(len(at), n, np.uint64)
        for k in range(n):
            code = code << np.uint64(8) | raw[at + k]
        slots.append(mix(code))
        owners.append(word[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(slots)[order] % np.uint64(SLOTS)).astype(np.int64), np.bincount(owner, minlength=len(words))


@dataclass
class Model:
    """Feature weights (slot by language), transition scores and the languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Score of every language for every word, from the word alone: the mean over its features."""
        flat, sizes = features(words)
        sums = np.zeros((len(words) + 1, len(self.languages)), np.float32)
        filled = np.flatnonzero(sizes)
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            sums[filled] = np.add.reduceat(self.weights[flat], starts, axis=0) / np.sqrt(sizes[filled])[:, None]
        return sums[:-1]


def marginals(evidence: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Language probabilities of every word, by forward-backward over all documents at once.

    ``evidence`` holds the words of one document after the other.  Step t
    handles word t of every document that has one, longest documents first.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    raised = np.exp(evidence - evidence.max(axis=1, keepdims=True)) if len(evidence) else evidence
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(raised), np.empty_like(raised)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    state = None
    for t in range(longest):
        at = starts[: active[t]] + t
        state = raised[at] if state is None else (state[: active[t]] @ step) * raised[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, raised.shape[1]), raised.dtype)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        begun = np.ones((active[t] - len(state), raised.shape[1]), raised.dtype)
        state = np.concatenate([state, begun])
        backward[at] = state
        state = (state * raised[at]) @ step.T
        state /= state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True) if len(both) else both


def _sequences(texts: list[str], langs: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """All words with letters and their languages, in sequences of STRETCH words.

    A sequence takes half of its words from one stretch of a document and half from
    that of another, so that transitions are learned from texts that
    change and texts that go on.  The last stretch of a text begins early enough to be
    full; a text too short for one repeats its words.
    """
    words, labels, half = [], [], STRETCH // 2
    for text, lang in zip(texts, langs):
        own = [w for w in text.encode().split() if _LETTER.search(w.decode())]
        if not own:
            continue
        own *= -(-half // len(own)) if len(own) < half else 1
        for at in range(0, len(own), half):
            at = min(at, len(own) - half)
            words.append(own[at : at + half])
            labels.append(lang)
    if len(words) % 2:
        words.append(words[-1])
        labels.append(labels[-1])
    order = np.random.default_rng(11).permutation(len(words))
    return [w for i in order for w in words[i]], np.repeat(np.array(labels, np.int64)[order], half)


def fit(texts: list[str], labels: list[str], rounds: int = 3, rate: float = 0.5) -> Model:
    """A model from texts and their languages, by stochastic gradient steps on the likelihood of whole sequences.

    Without any text that has a letter, it gives every text with one the first language.
    """
    languages = sorted(set(labels)) or [UNKNOWN]
    places = {name: i for i, name in enumerate(languages)}
    size = len(languages)
    model = Model(languages, np.zeros((SLOTS, size), np.float32), np.zeros((size, size), np.float32))
    words, truth = _sequences(texts, np.array([places[x] for x in labels], np.int64))
    if not words:
        return model
    distinct, numbers = numbered(words)
    flat, sizes = features(distinct)
    starts = np.cumsum(sizes) - sizes
    seen = np.full((SLOTS, size), 1e-3, np.float32)
    rng = np.random.default_rng(5)
    batch = 64 * STRETCH
    for _ in range(rounds):
        for first in rng.permutation(np.arange(0, len(words), batch)):
            last = min(first + batch, len(words))
            counts = sizes[numbers[first:last]]
            begins = np.cumsum(counts) - counts
            own = flat[np.arange(counts.sum()) + np.repeat(starts[numbers[first:last]] - begins, counts)]
            owner, root = np.repeat(np.arange(len(counts)), counts), np.sqrt(counts)[:, None].astype(np.float32)
            evidence = np.add.reduceat(model.weights[own], begins, axis=0) / root
            chance = marginals(evidence, np.full((last - first) // STRETCH, STRETCH), model.transitions)
            gold = np.eye(size, dtype=np.float32)[truth[first:last]]
            used, place = np.unique(own, return_inverse=True)
            slope = np.zeros((len(used), size), np.float32)
            np.add.at(slope, place, ((gold - chance) / root)[owner])
            seen[used] += slope**2
            model.weights[used] += rate * slope / np.sqrt(seen[used])
            # Expected transitions from neighbouring probabilities.
            inner = np.flatnonzero(np.arange(last - first) % STRETCH != STRETCH - 1)
            wanted, given = gold[inner].T @ gold[inner + 1], np.zeros((size, size), np.float32)
            joint = chance[inner][:, :, None] * np.exp(model.transitions)[None] * chance[inner + 1][:, None, :]
            given += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            model.transitions += rate * (wanted - given) / len(inner)
    return model


def labelled_sample(docs: DataFrame, usable: Column, size: int = SAMPLE) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``size`` documents that may be learned from, drawn by a hash of their id."""
    drawn = (
        docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull() & usable)
        .select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
        .orderBy("order", "doc_id", "lang")
        .limit(size)
        .select("doc_id")
        .distinct()
    )
    rows = docs.join(F.broadcast(drawn), "doc_id").where("lang is not null and text is not null").select("text", "lang").toArrow()
    return rows.column("text").to_pylist(), rows.column("lang").to_pylist()


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the share of the text's words that speaks for it.

    A NULL text or one without any letter is ``und`` with score 0.  Repeated rows
    get a row each; input columns named like a result are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def label(texts: list[bytes], known: dict[bytes, int], table: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        def learn(words: list[bytes]) -> None:
            lettered = [bool(_LETTER.search(w.decode())) for w in words]
            at = sum(map(len, table))
            table.extend(model.evidence(words[i : i + 50_000]) for i in range(0, len(words), 50_000))
            known.update(zip(words, (at + i + 1 if l else -1 for i, l in enumerate(lettered))))

        rows = looked_up([t.split() for t in texts], known, learn)
        counts = np.array([len(r) for r in rows], np.int64)
        numbers = np.fromiter((n for r in rows for n in r), np.int64, int(counts.sum()))
        if len(table) > 1:
            table[:] = [np.concatenate(table)]
        owner = np.repeat(np.arange(len(texts)), counts)[numbers > 0]
        numbers = numbers[numbers > 0] - 1
        counts = np.bincount(owner, minlength=len(texts))
        chance = marginals(table[0][numbers] if len(numbers) else np.zeros((0, len(model.languages)), np.float32), counts, model.transitions)
        total = np.stack([np.bincount(owner, chance[:, k], len(texts)) for k in range(len(model.languages))], axis=1)
        best, filled = total.argmax(axis=1), counts > 0
        return [model.languages[b] if f else UNKNOWN for b, f in zip(best, filled)], np.where(
            filled, np.minimum(1.0, total.max(axis=1) / np.maximum(counts, 1)), 0.0
        )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        table: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                if len(known) > _REMEMBERED:
                    known.clear()
                    table.clear()
                languages, score = label(texts_of(some), known, table)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(languages, pa.string()), pa.array(score)], [*some.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(identify, with_fields(docs, lang_pred="string", score="double"))
