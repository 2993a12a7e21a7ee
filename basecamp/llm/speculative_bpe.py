"""Byte-level BPE by speculation: guess the tokens, verify them together, merge only where the guess fails.

A word's tokens are guessed by greedy longest match.  A token sequence is the
one BPE merging would give exactly if every adjacent pair of tokens could
stand next to each other, which depends on the pair alone; so the pairs of all
new words are tested together on arrays.  Only words with a failing pair go
through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from basecamp.llm.tables import joined, texts_of, with_fields

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run without white space together with the space before it; tokens never cross the runs' borders.
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: How such a run falls into words, for the letters of Latin scripts; the vocabulary's own splitter does all others.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LATIN = re.compile("[\x00-\u024f]*")
_NEVER = 1 << 40
#: Lengths of tokens to try where no longer token starts.
_SHORT = (2, 1)
#: Bytes from which on a word's pairs are kept in a heap.
_LONG = 64
_REMEMBERED = 700_000
#: Texts encoded or decoded at a time.
_TOGETHER = 250


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of a tokenizer file."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self._splitter = Tokenizer.from_str(text).pre_tokenizer
        data = json.loads(text)
        letters = _byte_letters()
        ids, merges = data["model"]["vocab"], data["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes: list[bytes] = [b""] * size
        for token, i in ids.items():
            if token not in self.special:
                self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self._bytes = pa.array(self.bytes, pa.large_binary())
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        a, b, made = (np.array([ids[t] for t in side], np.int64) for side in (*zip(*pairs), [x + y for x, y in pairs]))
        self._rank = {(x, y): r for r, (x, y) in enumerate(zip(a.tolist(), b.tolist()))}
        self._made = made.tolist()
        self._born = np.full(size, -1, np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        self._born[made[::-1]] = np.arange(len(made))[::-1]
        self._left[made[::-1]], self._right[made[::-1]] = a[::-1], b[::-1]
        keys = a << 32 | b
        order = np.argsort(keys)
        self._keys, self._key_rank = keys[order], order
        self._single = {self.bytes[i][0]: i for i in range(size) if len(self.bytes[i]) == 1 and i not in self.special.values()}
        whole = [i for t, i in ids.items() if t not in self.special and self.merge(self.bytes[i]) == [i]]
        self._tokens = {self.bytes[i]: i for i in whole}
        # The lengths of the tokens that start with each three bytes, longest first; shorter starts only occur at a word's end.
        lengths: dict[bytes, set[int]] = {}
        for token in self._tokens:
            lengths.setdefault(token[:3], {1, 2}).add(len(token))
        self._lengths = {start: sorted(own, reverse=True) for start, own in lengths.items()}
        self._pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._special_ids = {t: np.array([i], "<i4").tobytes() for t, i in self.special.items()}
        self._known: dict[str, bytes] = dict(self._special_ids)

    def merge(self, word: bytes) -> list[int]:
        """The word's tokens by merging pairs in order of rank, leftmost first."""
        ids = [self._single[b] for b in word]
        return self._merge_long(ids) if len(ids) > _LONG else self._merge_short(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank = self._rank.get
        ranks = [rank(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [self._made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), _NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, whose time does not grow with the square of the length."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(self._rank[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self._rank]
        heapq.heapify(heap)
        while heap:
            rank, i, x, y = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = self._made[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (pair := (ids[k], ids[after[k]])) in self._rank:
                    heapq.heappush(heap, (self._rank[pair], k, *pair))
        return [i for i in ids if i >= 0]

    def guess(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        if (whole := self._tokens.get(word)) is not None:
            return [whole]
        out, at, tokens, lengths = [], 0, self._tokens, self._lengths
        while at < len(word):
            for length in lengths.get(word[at : at + 3], _SHORT):
                if (found := tokens.get(word[at : at + length])) is not None:
                    break
            out.append(found)
            at += len(self.bytes[found])
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens ``a`` and ``b`` side by side, for arrays of pairs.

        Undoes the merges of both tokens along their common border, latest
        first; the pair fails if at some point the two border pieces would
        rather have merged with each other.
        """
        fine = np.ones(len(a), bool)
        todo = np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(todo):
            at = np.minimum(np.searchsorted(self._keys, keys := a << 32 | b), len(self._keys) - 1)
            rank = np.where(self._keys[at] == keys, self._key_rank[at], _NEVER)
            merged = (rank < until_a) & (rank <= until_b)
            fine[todo[merged]] = False
            born_a, born_b = self._born[a], self._born[b]
            on = ~merged & ((born_a >= 0) | (born_b >= 0))
            undo_a = born_a > born_b
            until_a, until_b = np.where(undo_a, born_a, until_a)[on], np.where(undo_a, until_b, born_b)[on]
            a, b = np.where(undo_a, self._right[a], a)[on], np.where(undo_a, b, self._left[b])[on]
            todo = todo[on]
        return fine

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        guesses = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        fine = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        for i in np.unique(owner[inner[~fine]]).tolist():
            guesses[i] = self.merge(words[i])
        ends = np.cumsum(np.fromiter(map(len, guesses), np.int64, len(guesses))) * 4
        ids = np.fromiter(chain.from_iterable(guesses), "<i4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, runs: list[str]) -> None:
        """Remember the tokens of new runs; a word that is known as a run of its own is not encoded again."""
        known = self._known
        split = [
            ([r] if r[1:].isalpha() and (r[0] == " " or r[0].isalpha()) else _WORDS.findall(r))
            if _LATIN.fullmatch(r)
            else [r[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(r)]
            for r in runs
        ]
        words = [w for w in set(chain.from_iterable(split)) if w not in known]
        ids = dict(zip(words, self._encode_words([w.encode() for w in words])))
        known.update([(r, ids[r] if len(own) == 1 else b"".join([ids[w] if w in ids else known[w] for w in own])) for r, own in zip(runs, split)])

    def _ids(self, runs: list[str]) -> list[bytes]:
        found = list(map(self._known.get, runs))
        places = [n for n, ids in enumerate(found) if ids is None]
        if places:
            self._learn([runs[n] for n in places])
            for n in places:
                found[n] = self._known[runs[n]]
        return found

    def _runs(self, text: str) -> list[str]:
        """The runs of a text; special tokens are runs of their own."""
        if not any(s in text for s in self.special):
            return _RUNS.findall(text)
        return [r for part in self._pattern.split(text) for r in ([part] if part in self.special else _RUNS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers; special tokens in a text count as such."""
        out = []
        for at in range(0, len(texts), _TOGETHER):
            if len(self._known) > _REMEMBERED:
                self._known = dict(self._special_ids)
            runs = [self._runs(t) for t in texts[at : at + _TOGETHER]]
            bounds = np.cumsum([0, *map(len, runs)])
            out += joined(pa.array(chain.from_iterable(runs), pa.large_string()), bounds, self._ids)
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of token ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self._bytes.take(ids.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1, 8 * tokens.offset)
        data = memoryview(tokens.buffers()[2] or b"")
        ends = starts[np.cumsum([0, *ids.value_lengths().to_pylist()])].tolist()
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def vocabulary_of(text: str) -> Vocabulary:
    return Vocabulary(text)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document; a NULL text counts as empty and has no tokens.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file.  Other
    columns of the input are not looked at.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary_of(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                some = batch.slice(at, _TOGETHER)
                ids = bpe.encode([t.decode() for t in texts_of(some)])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) plus ``text``, the text the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary_of(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                some = batch.slice(at, _TOGETHER)
                texts = pa.array(bpe.decode(some.column("ids")), pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*some.schema.names, "text"])

    tokens = tokens.select("doc_id", "ids")
    return tokens.mapInArrow(decode, with_fields(tokens, text="string"))
