"""Scores of made-up texts: held-out order matters, and sums follow the window table."""

import random

import numpy as np
import pytest

from armscope.llm import masked_lm
from armscope.llm.masked_lm import score_documents


def test_word_order_and_odd_texts(spark):
    rng = random.Random(7)
    subjects, verbs, objects = ["cats", "dogs", "birds"], ["see", "like", "chase"], ["mice", "worms", "balls"]
    sentence = lambda: ["the", rng.choice(subjects), rng.choice(verbs), "a", "few", rng.choice(objects)]
    docs = [(i, " ".join(sum((sentence() for _ in range(20)), []))) for i in range(150)]
    shuffled = docs[0][1].split()
    rng.shuffle(shuffled)
    docs += [(900, " ".join(shuffled)), (901, None), (902, ""), (903, "the"), (904, "the " * 30000)]
    rows = {r.doc_id: r for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(rows) == len(docs)
    ordinary = [rows[i].mean_log_likelihood for i in range(150)]
    assert rows[900].mean_log_likelihood < min(ordinary) - 1
    assert rows[901].n_tokens == 0 and rows[901].log_likelihood == 0 and rows[902].mean_log_likelihood is None
    assert rows[904].n_tokens == 30000 and np.isfinite(rows[904].log_likelihood)


@pytest.mark.parametrize("held", [1, masked_lm.HELD_WORDS])
def test_words_beyond_the_frequent_ones_count_as_themselves(spark, monkeypatch, held):
    monkeypatch.setattr(masked_lm, "HELD_WORDS", held)
    letters = "abcdefghij"
    frequent = " ".join(f"q{a}{b}" for a in letters for b in letters)
    docs = [(i, frequent) for i in range(60)] + [(100 + i, "qaa house qaa") for i in range(40)] + [(200, "qaa mouse qaa"), (200, "qaa mouse qaa"), (201, "qaa louse qaa")]
    rows = {r.doc_id: r for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[100].log_likelihood - rows[201].log_likelihood == pytest.approx(np.log(40))
    assert rows[200].log_likelihood - rows[201].log_likelihood == pytest.approx(np.log(2))


def test_network_approaches_the_counts():
    rng = np.random.default_rng(1)
    counts = np.zeros((masked_lm.TOKENS**2, masked_lm.TOKENS))
    for left in range(8):
        for right in range(8):
            counts[left * masked_lm.TOKENS + right, (left + right) % 5] = rng.integers(50, 90)
    logs = masked_lm.train_network(counts)
    assert np.exp(logs).sum(axis=1) == pytest.approx(1, abs=1e-3)
    assert (counts * logs).sum() / counts.sum() > -0.2
