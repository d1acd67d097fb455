"""Weights and draws must equal a direct computation over the words of each text."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from armscope.llm import hashing
from armscope.llm.importance import gram_crcs, resample, shifted

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, shortest, longest):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def test_shifts_cancel_a_prefix():
    rng = random.Random(1)
    heads = [rng.randbytes(rng.randint(0, 40)) for _ in range(200)]
    tails = [rng.randbytes(rng.choice([0, 1, 5, 63, 64, 65, 200, 5000])) for _ in heads]
    before = np.array([crc32(h) for h in heads], np.uint32)
    whole = np.array([crc32(h + t) for h, t in zip(heads, tails)], np.uint32)
    out = whole ^ shifted(before, np.array([len(t) for t in tails], np.int64))
    assert out.tolist() == [crc32(t) for t in tails]


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 3), (2, 2)])
@pytest.mark.parametrize("size", [7, 1 << 22])
def test_gram_crcs(monkeypatch, shortest, longest, size):
    monkeypatch.setattr("armscope.llm.importance.word_lists", lambda text, normal: hashing.word_lists(text, normal, size))
    for text in (None, "", " .,;", "one", "One two, THREE-four  é5 ñandú!\n" * 4, "x" * 300 + " y", "a b", "naïve 日本語 text " * 9):
        found = sorted(int(c) for part in gram_crcs(text, shortest, longest) for c in part)
        assert found == sorted(crc32(g.encode()) for g in grams(text, shortest, longest)), text


def expected(docs, target, shortest, longest, percent, min_words, buckets):
    bucket = lambda g: crc32(g.encode()) % buckets
    s = Counter(bucket(g) for _, t in docs for g in grams(t, shortest, longest))
    t = Counter(bucket(g) for text in target for g in grams(text, shortest, longest))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows, able = {}, []
    for doc, text in docs:
        found = grams(text, shortest, longest)
        weight = sum(gain(bucket(g)) for g in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[doc] = [doc, len(found), weight, score, None]
        if len(grams(text, 1, 1)) >= min_words:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc][4] = rank
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 2)])
def test_equals_direct_computation(spark, shortest, longest):
    rng = random.Random(2)
    words = ["Apple", "pear", "plum", "fig", "ñame", "kiwi", "2024", "lime"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, docs[5][1]), (304, "plum " * 5000)]
    target = ["plum fig", None, "Kiwi, lime; unseen", ""]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    goal = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    out = resample(table, goal, 30, 8, shortest, longest, 97)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == expected(docs, target, shortest, longest, 30, 8, 97)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).collect() == []
    assert [r.rank for r in resample(docs, docs.limit(0), 100, 1).collect()] == [1]
