"""Phrases of two to four words that occur more often than their parts suggest.

Every task builds an FM-index over the words of its share of the corpus and
enumerates phrases from it: the interval of a phrase, extended to the left by the
words that precede it in the Burrows-Wheeler transform, splits into the intervals
of the longer phrases, and each interval's length is a count.  A longer phrase
keeps the numbers of the two it extends, the one without its first word and the
one without its last.  Counts are summed across the shares.

A phrase can't be frequent if a part of it is not.  So pairs of words are
counted first, by their hashes.  The frequent ones set bits in a filter of fixed
size, and only phrases that consist of pairs in the filter are written out and counted by
their text.  The filter may let others through, never the reverse; as it fills up on
a huge corpus, more phrases are counted, and the result stays the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basecamp.llm.hashing import mix
from basecamp.llm.tables import texts_of
from basecamp.sources.storage import checkpoint_dir

LONGEST = 4
#: Words of one index; a longer text is cut between pieces, where no phrase lies.
SHARE = 2_000_000
#: Bits of the filter, a power of two.
FILTER_BITS = 1 << 27
#: Ranges of hashes in which pairs are exchanged.
RANGES = 4096
#: Parts of a language that are ranked apart first.
PARTS = 64

#: Of each byte: 0 in words, 1 between words, 2 between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words_of(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of a text with A to Z in lower case, and whether each one begins a piece."""
    letters = np.frombuffer(text.translate(_LOWER), np.uint8)
    kind = _KIND[letters]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[kind == 0].tobytes())])
    breaks = np.flatnonzero(kind == 2)
    begins = np.diff(np.searchsorted(breaks, starts), prepend=-1) > 0
    return words, begins


@dataclass
class Phrases:
    """All phrases of one length: counts, and the numbers of the two phrases of one word less that make up each."""

    count: np.ndarray
    first_part: np.ndarray
    rest: np.ndarray
    word: np.ndarray  # the first word


class WordIndex:
    """An FM-index over numbered words, sorted by as many words as the longest phrase has.

    ``words`` are numbers from 1 on; 0 stands between pieces.
    """

    def __init__(self, words: np.ndarray, longest: int):
        text = np.concatenate([[0], words, [0]]).astype(np.int64)
        rank, reach = text, 1
        while reach < longest:
            key = rank * (rank.max() + 1) + np.append(rank[reach:], np.zeros(reach, np.int64))
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            reach *= 2
        order = order if longest > 1 else np.argsort(text, kind="stable")
        self.first = text[order]
        self.before = text[order - 1]
        #: Rows in order of the word before them: row i's place there is where the LF-mapping leads from it.
        self.leads = np.argsort(self.before, kind="stable")
        self.longest = longest

    def phrases(self, allowed=None) -> Iterator[Phrases]:
        """The phrases of each length from 1 on; ``allowed`` says which pairs may be part of longer ones."""
        new = np.diff(self.first, prepend=-1) != 0
        interval = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        valid = self.first[starts] > 0
        count = np.diff(starts, append=len(new))
        number = np.where(valid, np.cumsum(valid) - 1, -1)
        yield Phrases(count[valid], np.zeros(valid.sum(), np.int64), np.zeros(valid.sum(), np.int64), self.first[starts[valid]])
        for length in range(2, self.longest + 1):
            # Extended to the left, the rows of each interval fall into those of the longer phrases.
            rest = interval[self.leads]
            new = (np.diff(self.first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0)
            starts = np.flatnonzero(new)
            first_part, rest = number[interval[starts]], number[rest[starts]]
            valid = (first_part >= 0) & (rest >= 0)
            found = Phrases(np.diff(starts, append=len(new))[valid], first_part[valid], rest[valid], self.first[starts[valid]])
            if length == 2 and allowed is not None:
                fits = allowed(found)
                valid[valid] = fits
                found = Phrases(found.count[fits], found.first_part[fits], found.rest[fits], found.word[fits])
            yield found
            interval = np.cumsum(new) - 1
            number = np.where(valid, np.cumsum(valid) - 1, -1)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, distinct words and numbered words (0 between pieces) of each share of a task's documents."""
    texts: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
            texts.setdefault(lang, []).append(text)
            held += len(text)
            if held > 6 * SHARE:
                yield from _numbered(texts)
                texts, held = {}, 0
    yield from _numbered(texts)


def _numbered(texts: dict[str, list[bytes]]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    for lang, own in texts.items():
        words, begins = words_of(b"\n".join(own))
        cuts = np.flatnonzero(begins)
        start = 0
        while start < len(words):
            within = cuts[(cuts > start) & (cuts <= start + SHARE)] if len(words) - start > SHARE else cuts[:0]
            stop = int(within[-1]) if len(within) else len(words)
            coded = words.slice(start, stop - start).dictionary_encode()
            numbers = np.asarray(coded.indices).astype(np.int64) + 1
            places = np.flatnonzero(begins[start:stop])
            yield lang, coded.dictionary, np.insert(numbers, places, 0)
            start = stop


def _codes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _pair_codes(words: np.ndarray, single: Phrases, pairs: Phrases) -> np.ndarray:
    codes = words[single.word - 1]
    return mix(codes[pairs.first_part] * np.uint64(0x9E3779B97F4A7C15) + codes[pairs.rest])


def _ranged(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Codes and counts with a row for each range of codes, which takes half the space of a row for each code."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order].astype(np.int32)
    offsets = np.searchsorted(codes, np.arange(RANGES + 1, dtype=np.uint64) * ((1 << 32) // RANGES)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)) for values in (codes.view(np.int32), counts)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype=np.int32)), *lists], ["part", "codes", "counts"])


def _frequent_bits(docs: DataFrame, least: int) -> np.ndarray:
    """The filter: a bit is set for every word and pair that occurs ``least`` times or more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _shares(batches):
            single, pairs = WordIndex(numbers, 2).phrases()
            codes = _codes(lang, words)
            for code, found in ((codes[single.word - 1], single), (_pair_codes(codes, single, pairs), pairs)):
                yield _ranged(code.astype(np.uint32), found.count)

    # Half of each hash is enough: phrases that share it are counted together, so none is missed.
    # Each share has every code once, so nothing is gained by adding up before the exchange.
    ranged = docs.mapInArrow(counted, "part int, codes array<int>, counts array<int>").repartition("part")
    single = ranged.select("part", F.inline(F.arrays_zip("codes", "counts"))).toDF("part", "code", "n")
    codes = single.groupBy("part", "code").agg(F.sum("n").alias("n"))
    place = F.pmod("code", F.lit(FILTER_BITS))
    words = codes.where(F.col("n") >= least).groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(code, {FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    table = words.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(table.column("at"))] = np.asarray(table.column("bits"))
    return bits


def _is_set(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (their number) and ``f`` of every phrase of 1 to 4 words that occurs ``least`` times or more.

    The phrase of no words counts all word occurrences of the language.  ``docs``
    has ``text`` and ``lang``; see :func:`collocations`.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    sent = docs.sparkSession.sparkContext.broadcast(_frequent_bits(docs, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, space = sent.value, pa.scalar(" ", pa.large_string())
        for lang, words, numbers in _shares(batches):
            codes = _codes(lang, words)
            known = words.cast(pa.large_string())
            levels = WordIndex(numbers, LONGEST).phrases(lambda pairs: _is_set(bits, _pair_codes(codes, single, pairs)))
            single = next(levels)
            yield _phrase_rows(lang, pa.array([""], pa.large_string()), single.count.sum(keepdims=True))
            texts = known.take(pa.array(single.word - 1))
            frequent = _is_set(bits, codes[single.word - 1])
            yield _phrase_rows(lang, texts.filter(pa.array(frequent)), single.count[frequent])
            for found in levels:
                texts = pc.binary_join_element_wise(known.take(pa.array(found.word - 1)), texts.take(pa.array(found.rest)), space)
                yield _phrase_rows(lang, texts, found.count)

    totals = docs.mapInArrow(counted, "phrase string, n int").groupBy("phrase").agg(F.sum("n").alias("f"))
    phrase = F.substring_index("phrase", "\n", -1)
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    lang = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\n', -1)) - 1)")
    totals = totals.select(lang.alias("lang"), phrase.alias("phrase"), words.alias("words"), "f").where((F.col("f") >= least) | (F.col("words") == 0))
    # Few phrases are left; written down, they serve every step that follows.
    target = f"{checkpoint_dir(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    totals.write.parquet(target)
    return docs.sparkSession.read.parquet(target)


def _phrase_rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Language and phrase go into one text, which makes the rows of the exchange smaller; no phrase has a line break."""
    start, nothing = pa.scalar(f"{lang}\n", pa.large_string()), pa.scalar("", pa.large_string())
    keys = pc.binary_join_element_wise(start, phrases, nothing).cast(pa.string())
    return pa.RecordBatch.from_arrays([keys, pa.array(counts.astype(np.int32))], ["phrase", "n"])


def collocations(counts: DataFrame, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their words belong together.

    ``counts`` is what :func:`phrase_counts` returns.  A phrase cut in two scores
    2,000,000 times its count over the counts of both parts, rounded down; the
    cut with the lowest score counts, the earliest of equal ones.  A phrase
    is left out if a longer one that holds it has ``share`` percent of its count
    or more.  Ties go to the higher count, then to the phrase that comes first in UTF-8
    byte order.

    Texts are in lower case (A to Z) and cut into pieces at ``. , ; : ! ?`` and line
    breaks; phrases lie within pieces.  A NULL text has no words, a NULL language
    counts as ``und``, repeated rows count as often as they occur, and an
    empty table gives none.
    """
    parts = counts.where("words > 0").select("lang", "phrase", "f")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    cut = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    head = F.array_join(F.slice("w", F.lit(1), F.col("k")), " ")
    tail = F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ")
    cut = cut.select("lang", "phrase", "words", "a", "k", head.alias("head"), tail.alias("tail"))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase held by a much longer one is also held by one that is longer by a word and at least as frequent.
    shorter = F.explode(F.array(F.array_join(F.slice("w", F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice("w", F.lit(2), F.col("words") - 1), " ")))
    longer = found.where("words > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longest is null or 100 * cast(longest as decimal(20, 0)) < {share} * cast(a as decimal(20, 0))")
    )
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The first of a language are among the first of its parts, so no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    likely = alone.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = likely.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
