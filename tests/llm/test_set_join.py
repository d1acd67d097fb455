"""Components against all pairs compared one by one; texts are made up."""

import random
import re

import numpy as np
import pytest

from armscope.llm import set_join
from armscope.llm.components import connected_components
from armscope.llm.hashing import hash_words
from armscope.llm.set_join import drop_near_copies, link_components


def grams(text, n=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def expected(docs, min_pct=90, ngram=3):
    sets = {i: grams(t, ngram) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= min_pct * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_docs():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é"]
    docs = [None, "", " \n", "a", "A", "a b", "a  B", "b a", "a b c"]
    for size in [9, 11, 12, 13, 19, 20, 21, 22, 30, 60, 120, 300]:
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 60))):
                    at = rng.randrange(len(copy))
                    copy[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)]])
                cut = rng.choice([0, 0, 1, size // 12])
                docs.append(" ".join(copy[cut:]))
    return [(3 * i + 1, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("boundary", [None, 0, 12, 18])
def test_equals_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(set_join, "size_boundary", lambda *_: boundary)
    docs = made_docs()
    table = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id long, text string, key string")
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_components(table).collect()}
    assert rows == expected(docs)


@pytest.mark.parametrize("boundary", [None, 8])
def test_lower_threshold_on_longer_shingles(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(set_join, "size_boundary", lambda *_: boundary)
    docs = made_docs()
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_components(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).collect()}
    assert rows == expected(docs, 80, 5) and rows != expected(docs, 90, 5)


def test_half_alike(spark):
    docs = made_docs()
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_components(spark.createDataFrame(docs, "doc_id long, text string"), 3, 50).collect()}
    assert rows == expected(docs, 50) and rows != expected(docs, 80)


def test_sketches_never_reject_a_link():
    rng = np.random.default_rng(9)
    for size in (1, 5, 300, 5000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.append(a[size // 10 :], rng.integers(0, 1 << 63, size // 20, dtype=np.uint64))
        differing = sum(int(x).bit_count() for x in (set_join.parity_sketch(a) ^ set_join.parity_sketch(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))


def test_one_document_of_each_group_stays(spark):
    docs = [(5, "x y z w"), (2, "X y z w"), (9, None), (8, None), (7, "other words here")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id for r in drop_near_copies(table).collect()} == {2, 7, 8, 9}
    assert link_components(table.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    label = {r.node: r.component for r in rows}
    assert all(label[a] == label[b] for a, b in links if a != b)
    assert len({label[i] for i in range(41)}) == 1 and label[0] != label[100] and len(rows) == len(label)


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    texts = ["ab cd  é", None, "", "cd", "x" * 300 + " ab", "\n"]
    whole = hash_words(texts)
    monkeypatch.setattr("armscope.llm.hashing.SLICE_BYTES", 7)
    for a, b in zip(whole, hash_words(texts)):
        assert np.array_equal(a, b)
    assert whole[3].tolist() == [0, 3, 3, 3, 4, 6, 6] and whole[0][1] == whole[0][3] and whole[0][0] == whole[0][5]
