"""Language-model scores of documents by context mixing that learns along each text.

A document is a sequence of words and an end.  Several sources say how likely
the next word is: how often it follows the word before in the rest of the
corpus and in the text so far, how often it occurs at all in either, and how
likely a model of letters spells it.  Each source has a share of the
prediction.  The shares depend on what is known of the word before (the gate),
and every word moves the shares of its gate towards the sources that foresaw
it, so a text that repeats another one is soon predicted from word pairs.

The model of letters spells words bit by bit: several predictors, each with
its own hashed context (the letters just before, and the word so far), say how
likely the next bit is one; a mixer adds their logits with weights chosen by
how well known the longest contexts are; a map then refines the result.  Both
are learned from every word of the corpus, in passes over the word counts.

Every text is scored by what the other texts say: its own words are taken out
of the counts where it was among those learned from.  The probabilities of all
possible texts add up to no more than one, so scores can be compared across
documents and turn into bits per byte.

Counts of words and pairs stay in Spark.  Each group of documents sends its
distinct words and pairs once and gets back their counts in the whole corpus.
Only the letter predictors' tables have a fixed size.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.llm.hashing import MULTIPLIERS, mix
from basecamp.llm.tables import group_count

#: Contexts: the 1, 2 and 3 symbols before, and the first symbols of the word.
PREDICTORS = 4
OPENING = 8
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
#: Passes over the word counts in which the mixer's weights are fitted, at most.
PASSES = 6
#: The weights are settled when another step would save less than this part of what the words cost.
SETTLED = 1e-5
#: The first steps are taken on words that occur this often, and on one in so many of the others.
FREQUENT, RARE_SHARE = 20, 16
_GATES = 9
#: Shares of the sources when a text begins: spelling, word, pair, word in this text, pair in this text.
SHARES = np.array([0.1, 0.6, 0.2, 0.05, 0.05])
#: The shares a text begins with weigh as much as this many of its words.
INERTIA = 4
#: Levels of how often the word before occurs elsewhere.
_SEEN = np.array([1, 2, 5, 50])
#: Words scored at a time, unless one text alone has more.
_BLOCK = 30_000
#: Tasks that build predictor tables, at most; each gives out a whole set of tables.
TABLE_TASKS = 16
_KNOWN = np.array([2.0, 30.0], np.float32)
_STEPS = 24
#: Words whose spelling is learned from at a time.
_SPELLED = 10_000
#: Part number of the totals.
_TOTALS = -1
#: Bytes with a five-bit symbol of their own; every other byte takes two symbols.
_COMMON = b" etaoinshrdlcumwfgypbvkz"
_SYMBOL = np.array([_COMMON.find(b) if b in _COMMON else 24 + (b >> 5) for b in range(256)], np.uint64)
_LEAST = 1e-7


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' symbols with a space after each word, the contexts at each symbol, and the number of the symbol's word.

    An empty word, just the space, is the end of a text.
    """
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    first = _SYMBOL[raw]
    two = first >= 24
    at = np.cumsum(two) - two + np.arange(len(raw))
    symbols = np.zeros(len(raw) + int(two.sum()), np.uint64)
    symbols[at] = first
    symbols[at[two] + 1] = raw[two] & 31
    last = np.zeros(len(symbols), bool)
    last[at[raw == 32]] = True
    word = np.cumsum(last) - last
    starts = np.r_[0, np.flatnonzero(last)[:-1] + 1]
    place = np.arange(len(symbols)) - starts[word]
    contexts = np.zeros((PREDICTORS, len(symbols)), np.uint64)
    before = np.zeros(len(symbols), np.uint64)
    for k in range(1, 4):
        shifted = np.zeros(len(symbols), np.uint64)
        shifted[k:] = symbols[:-k]
        before = before << np.uint64(6) | np.where(place >= k, shifted + np.uint64(1), 0).astype(np.uint64)
        contexts[k - 1] = before + np.uint64(k << 40)
    opening = np.zeros(len(symbols), np.uint64)
    for k in range(OPENING):
        behind = np.minimum(starts[word] + k, len(symbols) - 1)
        opening = np.where(place > k, opening << np.uint64(6) | symbols[behind] + np.uint64(1), opening)
    contexts[3] = opening + np.minimum(place, OPENING).astype(np.uint64) + np.uint64(5 << 56)
    return symbols, mix(contexts), word


def _slots(contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Table slot of every predictor, for the bits reached in each symbol."""
    return ((contexts ^ node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def merged_steps(words: list[bytes], counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every symbol that spells the words, its contexts and how often it occurs in them.

    Words that begin alike share the steps they have in common, so words in order take least time.
    """
    for first in range(0, len(words), _SPELLED):
        symbols, contexts, word = _spelled(words[first : first + _SPELLED])
        # The symbols just before and the word's opening say what all other contexts are.
        key = contexts[2] * MULTIPLIERS[0, 0] + contexts[3] * MULTIPLIERS[0, 1] + symbols * MULTIPLIERS[0, 2]
        order = np.argsort(key)
        key = key[order]
        begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        often = np.add.reduceat(counts[first : first + _SPELLED][word][order].astype(np.float64), begin)
        yield symbols[order[begin]], contexts[:, order[begin]], often


def tallied(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often a zero and a one followed in each predictor's slots (predictor, bit, slot)."""
    tables = np.zeros((PREDICTORS, 2 * SLOTS))
    for symbols, contexts, weight in merged_steps(words, counts):
        node = np.ones(len(symbols), np.uint64)
        for shift in range(4, -1, -1):
            bit = symbols >> np.uint64(shift) & np.uint64(1)
            slots = _slots(contexts, node) + (bit * np.uint64(SLOTS)).astype(np.int64)
            for k in range(PREDICTORS):
                np.add.at(tables[k], slots[k], weight)
            node = node << np.uint64(1) | bit
    return tables.reshape(PREDICTORS, 2, SLOTS)


@dataclass
class Model:
    """Predictor tables, mixer weights per gate and the refining map of the spelling, and the size of the corpus."""

    tables: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self._logits = np.log((self.tables[:, 1] + np.float32(0.05)) / (self.tables[:, 0] + np.float32(0.05)))
        self._levels = np.searchsorted(_KNOWN, self.tables[2:].sum(axis=1), side="right")

    def _inputs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of the predictors and the mixer's gate."""
        logits = np.stack([self._logits[k][slots[k]] for k in range(PREDICTORS)])
        return logits, self._levels[1][slots[3]] * 3 + self._levels[0][slots[2]]

    def _inputs_without(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as if the occurrence at hand had not been counted."""
        zero, one = (np.stack([self.tables[k, b][slots[k]] for k in range(PREDICTORS)]) for b in (0, 1))
        one, zero = np.maximum(one - (bit == 1), 0), np.maximum(zero - (bit == 0), 0)
        level = np.searchsorted(_KNOWN, (one + zero)[2:].reshape(-1), side="right").reshape(2, -1)
        return np.log((one + 0.05) / (zero + 0.05)), level[1] * 3 + level[0]

    def _chance(self, logits: np.ndarray, gate: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a one as mixed and as refined, and the step of the refining map."""
        weights = self.weights[:, gate]
        mixed = np.clip((weights[:-1] * logits).sum(axis=0) + weights[-1], -11.9, 11.9).astype(np.float64)
        step = ((mixed + 12) * (_STEPS / 24)).astype(np.int64)
        plain = 1 / (1 + np.exp(-mixed))
        zero, one = self.refined[:, node.astype(np.int64), step]
        return plain, np.clip((plain * 50 + one) / (50 + zero + one), _LEAST, 1 - _LEAST), step

    def spelling(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the probability that the model spells each word."""
        out = np.zeros(len(words))
        for first in range(0, len(words), 20_000):
            some = words[first : first + 20_000]
            symbols, contexts, word = _spelled(some)
            node, total = np.ones(len(symbols), np.uint64), np.zeros(len(symbols))
            for shift in range(4, -1, -1):
                bit = symbols >> np.uint64(shift) & np.uint64(1)
                _, one, _ = self._chance(*self._inputs(_slots(contexts, node)), node)
                total += np.log(np.where(bit == 1, one, 1 - one))
                node = node << np.uint64(1) | bit
            out[first : first + len(some)] = np.bincount(word, total, len(some))
        return out

    def _bits(self, words: list[bytes], counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The bits that spell the words: the predictors' logits without the occurrence at hand, gate, node, bit, and how often it occurs."""
        for symbols, contexts, often in merged_steps(words, counts):
            node = np.ones(len(symbols), np.uint64)
            for shift in range(4, -1, -1):
                bit = symbols >> np.uint64(shift) & np.uint64(1)
                yield *self._inputs_without(_slots(contexts, node), bit), node, bit, often
                node = node << np.uint64(1) | bit

    def slopes(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Per gate, what all occurrences of the words cost in nats, then the slope and curvature of that in the gate's weights."""
        size = PREDICTORS + 1
        sums = np.zeros((_GATES, 1 + size + size * size))
        for logits, gate, node, bit, often in self._bits(words, counts):
            one, _, _ = self._chance(logits, gate, node)
            inputs = np.concatenate([logits, np.ones((1, len(bit)))])
            for g in range(_GATES):
                at = np.flatnonzero(gate == g)
                x, p, b, n = inputs[:, at], one[at], bit[at].astype(np.float64), often[at]
                sums[g, 0] -= n @ np.log(np.where(b == 1, p, 1 - p))
                sums[g, 1 : 1 + size] += x @ (n * (p - b))
                sums[g, 1 + size :] += ((x * (n * p * (1 - p))) @ x.T).ravel()
        return sums

    def outcomes(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often a zero and a one followed at each node and step of the refining map (bit, node, step)."""
        sums = np.zeros(self.refined.size)
        for logits, gate, node, bit, often in self._bits(words, counts):
            _, _, step = self._chance(logits, gate, node)
            sums += np.bincount((bit.astype(np.int64) * 32 + node.astype(np.int64)) * _STEPS + step, often, len(sums))
        return sums.reshape(self.refined.shape)


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in order of their values, and in that order how often the value has come before and how often it comes in all."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    sizes = np.diff(np.r_[first, len(key)])
    return order, np.arange(len(key)) - np.repeat(first, sizes), np.repeat(sizes, sizes)


def _occurrences(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value has come before its place, and how often it comes in all."""
    order, *counts = _runs(key)
    placed = np.empty((2, len(key)), np.int64)
    placed[0, order], placed[1, order] = counts
    return placed[0], placed[1]


def _squeezed(arrays: list[np.ndarray]) -> pa.Array:
    """Each array compressed, with all first bytes of its numbers together, then all second ones: the upper ones are mostly zero."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes()) for a in arrays], pa.binary())


def _restored(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """The arrays that ``_squeezed`` compressed."""
    unpack, width = zstandard.ZstdDecompressor().decompress, np.dtype(dtype).itemsize
    planes = (np.frombuffer(unpack(held), np.uint8).reshape(width, -1) for held in column.to_pylist())
    return [np.ascontiguousarray(p.T).view(dtype).ravel() for p in planes]


def _before(sizes: np.ndarray) -> np.ndarray:
    """Place of the word before each word of texts of these sizes; a text's first word comes after its end."""
    before = np.arange(sizes.sum()) - 1
    before[np.cumsum(sizes) - sizes] = np.cumsum(sizes) - 1
    return before


def _adapted(start: np.ndarray, chances: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Shares of the sources at each word, after what the earlier words of its stretch (one gate in one text) taught."""
    gained = start * chances
    gained /= np.maximum(gained.sum(axis=0), 1e-300)
    # Small numbers are sorted faster.
    order, earlier, _ = _runs(stretch.astype(np.min_scalar_type(int(stretch.max(initial=0)))))
    shares = np.empty_like(start)
    for share, first, gain in zip(shares, start, gained):
        gain = gain[order]
        sums = np.cumsum(gain) - gain
        share[order] = (INERTIA * first[order] + np.maximum(sums - sums[np.arange(len(order)) - earlier], 0)) / (INERTIA + earlier)
    return shares


def chances_along(
    words: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, learned: np.ndarray, spelled: np.ndarray, known: np.ndarray, joint: np.ndarray, tokens: int
) -> np.ndarray:
    """Probability of every word of the texts, given the words before it.

    ``words`` and ``pairs`` number each word and each pair with the word
    before, one text after the other.  ``spelled`` and ``known`` hold each
    word's probability to be spelled and its count, ``joint`` each pair's
    count, in a corpus of ``tokens`` words that includes the ``learned`` texts.
    """
    text, before = np.repeat(np.arange(len(sizes)), sizes), _before(sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.repeat(learned, sizes)
    word_earlier, word_own = _occurrences(text * len(known) + words)
    pair_earlier, pair_own = _occurrences(text * len(joint) + pairs)
    elsewhere = known[words] - inside * word_own
    followed = joint[pairs] - inside * pair_own
    left, right = elsewhere[before], word_earlier[before]
    rest = tokens - inside * np.repeat(sizes, sizes)
    chances = np.stack([
        spelled[words],
        elsewhere / np.maximum(rest, 1),
        followed / np.maximum(left, 1),
        word_earlier / np.maximum(place, 1),
        pair_earlier / np.maximum(right, 1),
    ])
    usable = np.stack([np.ones(len(words), bool), rest > 0, left > 0, place > 0, right > 0])
    start = SHARES[:, None] * usable
    start /= start.sum(axis=0)
    foreseen = (place > 0) & (followed[before] > 0)
    gate = (np.searchsorted(_SEEN, left, side="right") * 2 + foreseen) * 2 + (right > 0)
    return (_adapted(start, chances, text * (4 * len(_SEEN) + 4) + gate) * chances).sum(axis=0)


def words_of(table: pa.Table | pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts with A to Z in lower case, each text's followed by an empty one, its end; and how many each text has."""
    column = table.column("text")
    text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")))
    # What follows the last space is empty and stands for the end.
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(text, "", " ")))
    return lists.flatten().dictionary_encode(), np.asarray(lists.value_lengths(), np.int64)


def _numbered(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words as they first come, and for each word its number among them."""
    numbers = np.asarray(pa.array(words, pa.large_binary()).dictionary_encode().indices)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1)) if len(words) else numbers
    return [words[i] for i in first.tolist()], numbers


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each batch of documents."""
    for batch in batches:
        words, _ = words_of(batch)
        counts = np.bincount(np.asarray(words.indices), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.binary()), pa.array(counts)], ["word", "n"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Predictor tables over a task's share of the word count, each in a row of its own, and its totals."""
    tables, tokens, distinct = np.zeros((PREDICTORS, 2, SLOTS)), 0, 0
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), np.asarray(batch.column("n"))
        if words:
            tables += tallied(words, counts)
            tokens, distinct = tokens + int(counts.sum()), distinct + len(words)
    rows = [(k * 2 + b, tables[k, b].astype(np.float32).tobytes()) for k in range(PREDICTORS) for b in (0, 1)] if distinct else []
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([*(r[0] for r in rows), _TOTALS], pa.int64()),
            pa.array([*(r[1] for r in rows), b""], pa.binary()),
            pa.array([0] * len(rows) + [tokens], pa.int64()),
            pa.array([0] * len(rows) + [distinct], pa.int64()),
        ],
        ["part", "held", "tokens", "words"],
    )


def _summed(table: pa.Table) -> pa.Table:
    part = table.column("part")[0].as_py()
    total = np.zeros(SLOTS if part >= 0 else 0, np.float32)
    for value in table.column("held").to_pylist():
        total += np.frombuffer(value, np.float32)
    tokens, words = (int(np.asarray(table.column(c)).sum()) for c in ("tokens", "words"))
    return pa.table({"part": [part], "held": pa.array([total.tobytes()], pa.binary()), "tokens": [tokens], "words": [words]})


def _over_all(counts: DataFrame, measure: Callable[[list[bytes], np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a small array measured on every batch of the word counts."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(b.column("word").to_pylist(), np.asarray(b.column("n"))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["held"])

    return sum(np.frombuffer(row["held"]) for row in counts.mapInArrow(measured, "held binary").toArrow().to_pylist())


def _learn(model: Model, counts: DataFrame) -> None:
    """Fit the mixer's weights by Newton's method, then the refining map, to all words counted.

    The first steps are taken on frequent words and a share of the rare ones,
    so that few passes over all words are left.
    """
    sent = counts.sparkSession.sparkContext.broadcast(model)
    size, first = PREDICTORS + 1, model.weights.T.astype(np.float64)

    def with_weights(weights: np.ndarray) -> Model:
        own = copy.copy(sent.value)
        own.weights = weights.T.astype(np.float32)
        return own

    def fitted(weights: np.ndarray, counts: DataFrame) -> np.ndarray:
        best, least, step = weights, np.full(_GATES, np.inf), np.zeros_like(weights)
        for _ in range(PASSES):
            sums = _over_all(counts, lambda words, n, tried=weights: with_weights(tried).slopes(words, n))
            if not np.size(sums):
                break
            sums = sums.reshape(_GATES, -1)
            # Gates that are hardly used stay near the weights they begin with.
            cost = sums[:, 0] + ((weights - first) ** 2).sum(axis=1) / 2
            slope = sums[:, 1 : 1 + size] + weights - first
            curvature = sums[:, 1 + size :].reshape(_GATES, size, size) + np.eye(size)
            better = (cost <= least)[:, None]
            best, least = np.where(better, weights, best), np.minimum(cost, least)
            # A step that made things worse is tried again at half its length.
            step = np.where(better, -np.linalg.solve(curvature, slope[:, :, None])[:, :, 0], step / 2)
            weights = best + step
            if better.all() and -(slope * step).sum() / 2 <= SETTLED * cost.sum():
                return weights
        return best

    rare = F.col("n") < FREQUENT
    some = counts.where(~rare | (F.pmod(F.xxhash64("word"), F.lit(RARE_SHARE)) == 0)).withColumn("n", F.when(rare, F.col("n") * RARE_SHARE).otherwise(F.col("n")))
    final = fitted(fitted(first, some), counts)
    model.weights = final.T.astype(np.float32)
    model.refined = _over_all(counts, lambda words, n: with_weights(final).outcomes(words, n)).reshape(model.refined.shape).astype(np.float32)
    sent.unpersist()


def fit(train: DataFrame) -> Model:
    """A model of all texts of ``train``.  The Spark driver reads only its tables, of fixed size, and small sums of each task."""
    shape = "part long, held binary, tokens long, words long"
    words = train.select("text").mapInArrow(_counted, "word binary, n long").withColumn("opening", F.substring("word", 1, OPENING))
    # Words that begin alike lie together, in order.
    counts = words.repartition("opening").groupBy("opening", "word").agg(F.sum("n").alias("n")).select("word", "n").sortWithinPartitions("word").persist()
    try:
        found = counts.coalesce(TABLE_TASKS).mapInArrow(_gathered, shape).groupBy("part").applyInArrow(_summed, shape).toArrow().to_pylist()
        tables = np.zeros((PREDICTORS, 2, SLOTS), np.float32)
        for row in found:
            if row["part"] >= 0:
                tables[divmod(row["part"], 2)] = np.frombuffer(row["held"], np.float32)
        tokens, distinct = next(((r["tokens"], r["words"]) for r in found if r["part"] == _TOTALS), (0, 0))
        weights = np.full((PREDICTORS + 1, _GATES), 1 / PREDICTORS, np.float32)
        weights[-1] = 0
        model = Model(tables, weights, np.zeros((2, 32, _STEPS), np.float32), tokens, distinct)
        if distinct:
            _learn(model, counts)
    finally:
        counts.unpersist()
    return model


def scored(docs: DataFrame, model: Model, learned: str = "learned") -> DataFrame:
    """``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    ``docs`` has a boolean column ``learned`` that says which rows the model
    was fitted on.  ``score`` is the log10 probability of the text given what
    all other texts say, ``base_score`` that of a unigram model with add-one
    smoothing.  A NULL text counts as empty: it is one token, the end.  Rows
    that repeat an id or a text are scored each, as texts of their own.
    """
    groups = group_count(docs)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    tokens, distinct = model.tokens, model.distinct
    dealt = docs.select("doc_id", "text", F.col(learned).alias("learned")).withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def owners(codes: np.ndarray) -> np.ndarray:
        """Bounds of each owner's codes; an owner has a range of them."""
        return np.searchsorted((codes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), np.arange(groups + 1, dtype=np.uint64))

    def contents(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The group's distinct words and their codes in order, all words as numbers, the same for pairs, and the words per text."""
        found, sizes = words_of(table)
        words, numbers = found.dictionary.cast(pa.large_binary()).to_pylist(), np.asarray(found.indices)
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        order = np.argsort(codes)
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(words))
        own = codes[numbers]
        pairs, joint = np.unique(mix(own[_before(sizes)] * MULTIPLIERS[0, 0] + own * MULTIPLIERS[0, 1]), return_inverse=True)
        return [words[i] for i in order], codes[order], places[numbers], pairs, joint, sizes

    def ask(table: pa.Table) -> pa.Table:
        words, codes, numbers, pairs, joint, sizes = contents(table)
        learned = np.repeat(np.asarray(table.column("learned")), sizes)
        counts = np.bincount(numbers[learned], minlength=len(words)).astype(np.int32)
        joint_counts = np.bincount(joint[learned], minlength=len(pairs)).astype(np.int32)
        at, pair_at = owners(codes), owners(pairs)
        asked = np.flatnonzero((np.diff(at) > 0) | (np.diff(pair_at) > 0))
        spans, pair_spans = ([slice(b[o], b[o + 1]) for o in asked] for b in (at, pair_at))
        return pa.table({
            "owner": asked,
            "part": np.full(len(asked), table.column("part")[0].as_py(), np.int64),
            "words": pa.array([zstandard.compress(b" ".join(words[s]), 1) for s in spans], pa.binary()),
            "counts": _squeezed([counts[s] for s in spans]),
            "pairs": _squeezed([np.diff(pairs[s], prepend=np.uint64(0)) for s in pair_spans]),
            "pair_counts": _squeezed([joint_counts[s] for s in pair_spans]),
        })

    def answer(table: pa.Table) -> pa.Table:
        counts = _restored(table.column("counts"), np.int32)
        held = [zstandard.decompress(h) for h, own in zip(table.column("words").to_pylist(), counts) if len(own)]
        known, places = _numbered([w for h in held for w in h.split(b" ")])
        totals = np.bincount(places, np.concatenate(counts), len(known)).astype(np.int64)
        spelled = sent.value.spelling(known).astype(np.float32)
        asked = [np.cumsum(steps, dtype=np.uint64) for steps in _restored(table.column("pairs"), np.uint64)]
        pairs, pair_places = np.unique(np.concatenate(asked), return_inverse=True)
        pair_counts = np.concatenate(_restored(table.column("pair_counts"), np.int32))
        pair_totals = np.bincount(pair_places, pair_counts, len(pairs)).astype(np.int64)
        cuts, pair_cuts = (np.cumsum([len(own) for own in each])[:-1] for each in (counts, asked))
        return pa.table({
            "part": table.column("part"),
            "owner": table.column("owner"),
            "totals": _squeezed(np.split(totals[places], cuts)),
            "spelled": _squeezed(np.split(spelled[places], cuts)),
            "pair_totals": _squeezed(np.split(pair_totals[pair_places], pair_cuts)),
        })

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({n: [] for n in result}).cast(pa.schema([(n, k) for n, k in result.items()]))
        _, _, numbers, _, joint, sizes = contents(table)
        answers = answers.sort_by("owner")
        totals, spelled, pair_totals = (
            np.concatenate(_restored(answers.column(name), kind)) for name, kind in (("totals", np.int64), ("spelled", np.float32), ("pair_totals", np.int64))
        )
        spelled = np.exp(spelled.astype(np.float64))
        learned, ends = np.asarray(table.column("learned")), np.cumsum(sizes)
        starts = ends - sizes
        scores, first = [], 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
            some = slice(starts[first], ends[last - 1])
            chances = chances_along(numbers[some], joint[some], sizes[first:last], learned[first:last], spelled, totals, pair_totals, tokens)
            scores.append(np.add.reduceat(np.log10(chances), starts[first:last] - starts[first]))
            first = last
        base = np.log10((totals + 1) / (tokens + distinct + 1))
        return pa.table({
            "doc_id": table.column("doc_id"),
            "learned": table.column("learned"),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((totals > 0).astype(np.int64)[numbers], starts),
            "train_tokens": np.full(len(sizes), tokens, np.int64),
            "base_score": np.add.reduceat(base[numbers], starts),
            "score": np.concatenate(scores),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = {"doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    asked = dealt.groupBy("part").applyInArrow(ask, "owner long, part long, words binary, counts binary, pairs binary, pair_counts binary")
    answered = asked.groupBy("owner").applyInArrow(answer, "part long, owner long, totals binary, spelled binary, pair_totals binary")
    return dealt.groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(
        score, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
