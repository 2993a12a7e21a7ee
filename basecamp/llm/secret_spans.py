"""Secrets in texts: known forms by pattern, random strings by how badly they compress into tokens.

A tokenizer's vocabulary holds what people write, so ordinary words, paths and
names take few tokens for their length.  A random string takes about one token
for every one and a half characters.  Long runs of key characters with fewer
than RATIO characters a token are reported as ``random``, unless they have the
form of a digest, a UUID or a plain number, which are random but no secrets.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basecamp.llm.tables import unused_name, with_fields

#: Kinds of spans in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Strings with fewer characters a token than this count as random.
RATIO = 2.0
#: Shorter runs say too little about their ratio.
SHORTEST = 20

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_RUN = re.compile("[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
#: Digests of the common lengths (128 to 512 bits), UUIDs, and numbers with or without separators.
_HARMLESS = re.compile(
    "(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    "|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9TZ+/_=-]+)",
    re.IGNORECASE | re.ASCII,
)
#: Texts in which no span can lie are told apart by these, without looking for places.
_HINTS = f"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{{32}}|[A-Za-z0-9+/_=-]{{{SHORTEST}}}"
#: How the vocabulary's texts are split before they are encoded.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPAN = "array<struct<kind:string,start:int,end:int>>"


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def spans_of(text: str, encode) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a text, in order of start; ``encode`` gives a string's tokens."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(found)
    for m in _RUN.finditer(text):
        start, end = m.span()
        if any(start < b and a < end for _, a, b in known) or _HARMLESS.fullmatch(m[0]):
            continue
        if len(m[0]) < RATIO * len(encode(m[0])):
            found.append(("random", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (in code points, end exclusive) of every secret.

    ``ranks`` is the content of a tiktoken rank file.  Kinds: ``assign`` (a
    password or the like is given a value of 8 or more characters), ``access``
    (cloud access keys), ``hex`` (32 or more lower-case hexadecimal digits) and
    ``random`` (see above; never where a span of another kind lies).  A NULL or
    empty text has no spans, repeated rows are treated alike, other columns
    stay, and an input column named ``spans`` keeps its name while the new one
    gets an underscore in front.
    """
    name = unused_name(docs.columns, "spans")
    schema = with_fields(docs, **{name: _SPAN})
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            texts = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(texts, _HINTS), False)
            found: list[list] = [[] for _ in range(len(batch))]
            for i in pc.indices_nonzero(likely).to_pylist():
                found[i] = [dict(zip(("kind", "start", "end"), span)) for span in spans_of(texts[i].as_py(), encode)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, name])

    return docs.mapInArrow(scan, schema)


def listed(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of some kinds as text: ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
