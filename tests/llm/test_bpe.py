"""BPE must give the tokenizers library's ids and an exact round trip."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from armscope.llm.bpe import BytePairCodec, encode_texts, round_trip_digests

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")

TEXTS = [
    None, "", " ", "\n\n  x", "Hello world's  12345 tests!", "a" * 5000, "ab" * 3000 + " end",
    "naïve café 東京 🙂🙂   x", "<|endoftext|>a<|endoftext|><|endoftext|> b", "tab\tnew\r\nline \x1c\x1f\x85 z",
    "<|endoftext|", "don't DON'T we'll", "٣٤٥ ½ Ⅷ", "é ​᠎ ﻿",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(PATH)


def test_ids_equal_the_library(codec):
    library = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    letters = "abc DE.\n'st 12é東　" + "etaoin " * 3
    made = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    for text in [t for t in TEXTS if t] + made:
        expected = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == expected, text[:50]
        assert codec.decode(codec.encode(text)) == library.decode(expected, skip_special_tokens=False) == text


def test_frequent_words_stay_remembered():
    codec = BytePairCodec.from_file(PATH, memo_entries=8)
    merged, merge = [], codec._memo.encode
    codec._memo.encode = lambda word: merged.append(word) or merge(word)
    for i in range(500):
        codec.encode(f"the{chr(10)}{i:03}")
    assert merged.count(b"the") == 1 and merged.count(b"007") == 1
    assert len(codec._memo) + len(codec._memo.older) <= 8


def test_digests_per_document(spark, codec):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in round_trip_digests(docs, codec).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].n_tokens == len(codec.encode(text))
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    ids = {r.doc_id: r.token_ids for r in encode_texts(docs, codec).collect()}
    assert ids[0] == [] and ids[4] == codec.encode(TEXTS[4]).tolist()
    assert round_trip_digests(docs.limit(0), codec).count() == 0
