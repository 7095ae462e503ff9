"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle

from eventlens.llm import collocations


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_version(rows, longest, least, overlap, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p in frequent:
            if any(len(q) > len(p) and 100 * f[q] >= overlap * f[p] and inside(p, q) for q in frequent):
                continue
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("texts", [["b a", "a b"], ["a b c"], ["a"], ["a b", "b c", "c a"]])
def test_last_and_first_words_are_no_phrase(spark, texts):
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").coalesce(1)
    assert sorted(map(tuple, collocations.collocations(docs, least=1).collect())) == plain_version([(t, "en") for t in texts], 5, 1, 100, 2000)


def test_equal_digests_of_different_phrases_change_nothing(spark, monkeypatch):
    rows = [(f"w{i % 7} w{i % 5} w{i % 3}", "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    digests = collocations._digests
    coarse = lambda *a: digests(*a) & collocations.np.uint64(7 << 61)  # made up: only eight different digests
    monkeypatch.setattr(collocations, "_digests", coarse)
    cloudpickle.register_pickle_by_value(collocations)
    try:
        got = collocations.collocations(docs, least=20).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(collocations)
    assert sorted(map(tuple, got)) == plain_version(rows, 5, 20, 100, 2000)


def test_texts_of_phrases_are_written_once_however_many_shards_have_them(spark, monkeypatch):
    frames, stored = [], collocations.stored
    monkeypatch.setattr(collocations, "stored", lambda df: frames.append(stored(df)) or frames[-1])
    rows = [("the same few words", "en")] * 400
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = collocations.collocations(docs, shard_bytes=200).collect()
    assert sorted(map(tuple, got)) == plain_version(rows, 5, 100, 100, 2000)
    assert frames[0].count() > 20  # shards
    texts = [r for f in frames for name in ("phrase", "phrases") if name in f.columns for r in f.where(f"{name} is not null").select("*", name).collect()]
    assert 10 <= sum(len(r[-1]) if isinstance(r[-1], list) else 1 for r in texts) <= 2 * 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None)], "text string, lang string")
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


def test_large_products_stay_exact(spark):
    big = spark.createDataFrame([(10**12 + 7, 10**13 + 9)], "a long, n long").select(collocations._times(*(collocations.F.col(c) for c in "an")).alias("x"))
    assert int(big.first().x) == (10**12 + 7) * (10**13 + 9)
