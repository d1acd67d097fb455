"""Packing must keep every token once, in order, and waste little."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from armscope.llm.packing import WordTokenizer, cutting_patterns, pack, pack_documents, sequences, tokenize, valuable_patterns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library():
    library, ours = Tokenizer.from_file(VOCABULARY), WordTokenizer.from_file(VOCABULARY)
    rng = random.Random(1)
    pieces = ["Word", "it's", "don't!", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "é", " ́x", "ΟΔΟΣ", "İ", "ﬁ", "日本", "🙂", "<|endoftext|>", "<|startoftext|>x", "12", "3.5", "-", "\0", "가", "ᄀ", "ᅡ", "H\u0331", "Q.'s", "<|ENDOFTEXT|>"]
    texts = ["", " ", "a" * 3000] + ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(3000)]
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, ours.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [1], ascii(text)
    assert ours.encode([None]) == ours.encode([""])


def test_latin_words_are_remembered_once():
    library, ours = Tokenizer.from_file(VOCABULARY), WordTokenizer.from_file(VOCABULARY)
    ours.encode(["Élève ÉLÈVE, élève***", "“élève”"])
    assert ours._known.keys() == {"élève", ",", "***", "“élève”"}
    letters = [chr(i) for i in range(32, 0x300)] + ["’", "…", "\u2003"]
    texts = [f"{a}{c}{b} {c}" for c in letters for a in ("", "x", "É", ".") for b in ("", "y", "é", ",", "'s")]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [1], ascii(text)


def test_knapsack_is_optimal():
    rng = np.random.default_rng(2)
    for _ in range(20):
        prices = rng.normal(0.2, 0.5, 12)
        value, patterns = valuable_patterns(prices, 12)
        best = {0: 0.0}
        for room in range(1, 13):
            best[room] = max([best[room - 1], *(prices[i - 1] + best[room - i] for i in range(1, room + 1))])
        assert value == pytest.approx(best[12])
        assert (patterns @ np.arange(1, 13) <= 12).all()
        assert (patterns @ prices).max(initial=0) == pytest.approx(value)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_patterns_are_near_the_bound(scale):
    rng = np.random.default_rng(3)
    demand = np.bincount(np.minimum(rng.exponential(15, 20_000).astype(int) + 1, 64), minlength=65)[1:] * scale
    patterns = cutting_patterns(demand)
    used = sum(pattern * repeats for pattern, repeats in patterns)
    lengths = np.arange(1, 65)
    assert (used <= demand).all() and all(pattern @ lengths <= 64 for pattern, _ in patterns)
    assert (demand - used) @ lengths <= 64 * 64  # less than one sequence a length is left over
    assert sum(n for _, n in patterns) <= (demand @ lengths) / 64 * 1.001 + 1


def check_plan(rows, lengths, size):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 0 < r.length <= size and r.doc_tokens == lengths[r.doc_id]
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == lengths.keys()
    for doc, parts in by_doc.items():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [start for start, _ in sorted(parts)] == ends[:-1] and ends[-1] == lengths[doc]
    for parts in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= size
    return 1 - sum(lengths.values()) / (size * len(by_sequence))


@pytest.mark.parametrize("n", [1, 3, 3000])
def test_plan(spark, n):
    rng = random.Random(n)
    lengths = {i: rng.choice([1, 2, 64, 70, 256, 257, 512, 5000, rng.randint(1, 255)]) for i in range(n)}
    rows = [(i, n, bytes(4 * n), [0] * -(-n // 256)) for i, n in lengths.items()]
    tokens = spark.createDataFrame(rows, "doc_id long, doc_tokens long, ids binary, checks array<long>").repartition(3)
    padding = check_plan(pack(tokens, 256, 64).collect(), lengths, 256)
    assert n < 3000 or padding < 0.02


def test_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "same text", "same text", "long " * 5000] + [" ".join(rng.choices(["The", "quick", "fox", "señor"], k=rng.randint(1, 900))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    tokenizer = WordTokenizer.from_file(VOCABULARY)
    ids = tokenizer.encode(texts)
    rows = pack_documents(docs, tokenizer).collect()
    check_plan(rows, {i: len(of) // 4 for i, of in enumerate(ids)}, 2048)
    assert all(r.ids_crc32 == crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) for r in rows)
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
    tokens = tokenize(docs, tokenizer)
    pieces = pack(tokens).collect()
    for row in sequences(tokens, spark.createDataFrame(pieces)).collect():
        own = sorted((p for p in pieces if p.sequence_id == row.sequence_id), key=lambda p: p.offset)
        assert row.ids == b"".join(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)] for p in own)
