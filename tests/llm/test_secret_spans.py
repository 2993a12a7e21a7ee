"""Secrets are found where they lie, and ordinary strings are left alone.

Every credential below is made up for the tests.
"""

import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from basecamp.llm.secret_spans import listed, secret_spans

KEY = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=32))
DIGEST = "9e107d9d372bb6826bd81d3542a419d6"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_each_kind(spark, ranks):
    texts = {
        0: ('é 😀 Token = "abcdefgh12"', "assign:4:23"),
        1: ("password: short api_key=x.y.z-1234", "assign:16:34"),
        2: ("AKIA0123456789AB and AKIA012", "access:0:16"),
        3: (f"sum {DIGEST}", "hex:4:36"),
        4: (f"sum {DIGEST.upper()}", ""),
        5: (f"key {KEY} end", "random:4:36"),
        6: ("550e8400-e29b-41d4-a716-446655440000 and 1234-5678-9012-3456-7890", ""),
        7: ("internationalization_of_things /usr/local/lib/python3/site-packages", ""),
        8: (f"secret={KEY}", "assign:0:39"),
        9: ("toKen=12345678 toKen=12345678", "assign:0:14"),
        10: (None, ""),
        11: ("", ""),
    }
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in texts.items()], "doc_id long, text string, spans string")
    found = secret_spans(docs, ranks)
    assert found.columns == ["doc_id", "text", "spans", "_spans"]
    assert dict(found.select("doc_id", listed(F.col("_spans"))).collect()) == {i: spans for i, (_, spans) in texts.items()}


def test_known_forms_match_plain_patterns(spark, sf_mid, ranks):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    found = dict(secret_spans(docs, ranks).select("doc_id", listed(F.col("spans"), ("assign", "access", "hex"))).collect())
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    total = 0
    for doc_id, text in docs.collect():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(f"({word})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert found[doc_id] == ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        total += len(spans)
    assert total > 0


def test_empty_table(spark, ranks):
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
