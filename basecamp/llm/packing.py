"""Packing of tokenised documents into training sequences of a fixed size.

Tokenising needs the texts, packing needs only lengths: once documents are cut
into pieces, only the piece rows are dealt into packing groups, whose number
follows the number of tokens.  Each group fills its sequences by best-two-fit:
take the largest piece that still fits until none does, then give up the
sequence's smallest piece if two unpacked ones fill the larger gap more
tightly.  Documents longer than a sequence are cut, all others stay whole.
"""

from __future__ import annotations

import functools
import json
import operator
import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.llm.tables import joined, texts_of, unused_name, with_fields
from basecamp.sources.storage import checkpoint_dir

CAPACITY = 4096
END_ID = 1
#: Tokens a packing group holds on average: some 250 sequences, of which at most about one stays half empty.
GROUP_TOKENS = 1 << 20
_REMEMBERED = 1_000_000
#: Texts encoded at a time.
_TOGETHER = 500
_STOPS = (b".", b",")


class _Encoder:
    """The tokenizer of a task and what it has encoded so far."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._lower = '"Lowercase"' in vocabulary
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        ids = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(ids.values()) + 1, bool)
        self._ends[[i for t, i in ids.items() if suffix and t.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def plain(self, texts: list[bytes]) -> tuple[list[bytes], bool]:
        """The texts in lower case, which leaves their tokens as they are, and whether that could be done.

        Not if case matters to the vocabulary or a text may hold a special token.
        """
        lower = [t.lower() for t in texts]
        if not self._lower or any(s in t for s in self._special for t in lower):
            return texts, False
        return lower, True

    def ids(self, words: list[bytes], plain: bool) -> list[bytes]:
        """Token ids of each word; in plain texts a word and the stop or comma at its end are encoded apart."""
        known = self.known
        found = list(map(known.get, words))
        places = [n for n, ids in enumerate(found) if ids is None]
        parts = [(w[:-1], w[-1:]) if plain and w[-1:] in _STOPS and w[-2:-1].islower() else (w,) for w in map(words.__getitem__, places)]
        self.learn([p for p in set(chain.from_iterable(parts)) if p not in known])
        for n, own in zip(places, parts):
            found[n] = b"".join([known[p] for p in own])
        return found

    def learn(self, words: list[bytes]) -> None:
        """Encode new words: those of letters alone many at once, told apart by their end-of-word tokens."""
        plain = [w.decode() for w in words]
        lettered = [p.isalpha() for p in plain]
        rest = list(compress(words, map(operator.not_, lettered)))
        words, plain = list(compress(words, lettered)), list(compress(plain, lettered))
        for at in range(0, len(words), 2000):
            some = words[at : at + 2000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(plain[at : at + 2000])], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
            if len(ends) == len(some):
                held = ids.tobytes()
                self.known.update(zip(some, [held[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                rest += some
        for at in range(0, len(rest), 20_000):
            encoded = self._tokenizer.encode_batch_fast([w.decode() for w in rest[at : at + 20_000]], add_special_tokens=False)
            self.known.update(zip(rest[at : at + 20_000], (np.array(e.ids, "<u4").tobytes() for e in encoded)))


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def encode_words(texts: list[bytes], vocabulary: str) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit numbers.

    For vocabularies whose tokens never span white space: each distinct run
    between ASCII white space is encoded once and remembered.
    """
    encoder = _encoder(vocabulary)
    if len(encoder.known) > _REMEMBERED:
        encoder.known.clear()
    texts, plain = encoder.plain(texts)
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    return joined(words.flatten().cast(pa.large_binary()), np.asarray(words.offsets), lambda distinct: encoder.ids(distinct, plain))


def cut_texts(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts, given out after every few texts, so that a task never holds the ids of a whole batch."""
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for first in range(0, batch.num_rows, _TOGETHER):
            some = batch.slice(first, _TOGETHER)
            rows, piece, start, ids = [], [], [], []
            for row, own in enumerate(encode_words(texts_of(some), vocabulary)):
                own += end
                for number, at in enumerate(range(0, len(own), 4 * capacity)):
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    ids.append(own[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    ``vocabulary`` is the text of a tokenizer file.  Each document ends with
    ``end_id``; only a document longer than ``capacity`` has several pieces.
    A NULL text counts as empty and gives the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, vocabulary, capacity, end_id)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    stock: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        stock.setdefault(n, []).append(i)
    sizes = sum(1 << n for n in stock)  # bit n is set while a piece of length n is unpacked

    def largest(room: int) -> int:
        return (sizes & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    def take(n: int) -> int:
        nonlocal sizes
        i = stock[n].pop()
        if not stock[n]:
            del stock[n]
            sizes ^= 1 << n
        return i

    def put_back(n: int, i: int) -> None:
        nonlocal sizes
        stock.setdefault(n, []).append(i)
        sizes |= 1 << n

    def best_pair(room: int, above: int) -> tuple[int, int] | None:
        best, found = above, None
        a = largest(room - 1)
        while a > 0 and 2 * a > best:
            b = largest(min(a, room - a))
            if b == a and len(stock[a]) < 2:
                b = largest(a - 1)
            if b > 0 and a + b > best:
                best, found = a + b, (a, b)
                if best == room:
                    break
            a = largest(a - 1)
        return found

    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while sizes:
        held, room = [], capacity
        while (n := largest(room)) > 0:
            held.append((n, take(n)))
            room -= n
        if room and sizes and len(held) > 1:
            n, i = held[-1]
            if pair := best_pair(room + n, n):
                held.pop()
                held += [(m, take(m)) for m in pair]
                put_back(n, i)
        at = 0
        for n, i in held:
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def packed_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    carried along, so drop token ids first where only the layout is needed.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    columns = pieces.columns
    groups = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // GROUP_TOKENS
    group = unused_name(columns, "pack")

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(np.asarray(table.column("length")), capacity)
        sequence += table.column(group)[0].as_py() << 32
        return table.select(columns).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece") if c in columns], "length"), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(pack, with_fields(pieces, sequence_id="long", offset="long"))
