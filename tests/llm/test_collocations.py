"""Phrases are counted exactly and ranked by the tightness of their loosest cut."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from basecamp.llm import collocations as module
from basecamp.llm.collocations import collocations, phrase_counts


def _brute_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def _brute(rows, least, top):
    counts, totals = _brute_counts(rows)
    found = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if n >= least and " " in p}
        scored = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {q} " and 100 * n >= 80 * a for q, n in frequent.items() if q != phrase):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        scored.sort()
        found += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(scored[:top], 1)]
    return sorted(found)


def _same(spark, rows, least, top):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(3)
    got = [tuple(r) for r in collocations(phrase_counts(docs, least), top).collect()]
    assert sorted(got) == _brute(rows, least, top)
    return got


def test_odd_texts(spark):
    """Texts made up so that parts, ties and borders of pieces matter."""
    rows = [
        ("New York City is new. York! new york\tcity", "en"), ("A b a b A B a b", "en"), ("éa É éa É\x0béa", None), ("éa É", "und"), ("a b a b", "x\ny"),
        (None, "en"), ("", "fr"), (" \n.", "fr"), ("x\x00y z x\x00y z", "de"), ("new york city", "en"), ("new york city", "en"),
    ]
    assert _same(spark, rows, 2, 5)


def test_whole_documents(spark, sf_mid):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").where("doc_id < 400").collect()]
    assert len(_same(spark, rows, 6, 300)) > 300


def test_small_shares_and_a_full_filter_change_nothing(spark, sf_small, monkeypatch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id < 60").select("text", "lang")
    whole = phrase_counts(docs, 4)
    expected = sorted(map(tuple, whole.collect()))
    counts, totals = _brute_counts(docs.collect())
    brute = [(lang, p, len(p.split(" ")), n) for lang, f in counts.items() for p, n in f.items() if n >= 4]
    assert expected == sorted(brute + [(lang, "", 0, n) for lang, n in totals.items()])
    monkeypatch.setattr(module, "_frequent_bits", lambda docs, least: module.np.full(module.FILTER_BITS // 64, -1, "int64"))
    assert sorted(map(tuple, phrase_counts(docs, 4).collect())) == expected


def test_large_counts_stay_exact(spark):
    big = 4_000_000_000_000_000
    rows = [("en", "", 0, 9 * big), ("en", "a", 1, 2 * big + 1), ("en", "b", 1, 2 * big), ("en", "a b", 2, big)]
    got = collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, f long")).first()
    assert got.score == 2_000_000 * big // (4 * big + 1)


def test_empty_table(spark):
    counts = phrase_counts(spark.createDataFrame([], "text string, lang string"))
    assert collocations(counts).count() == 0 and counts.agg(F.count("f")).first()[0] == 0
