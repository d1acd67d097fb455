"""Held-out accuracy on the labelled sample tables, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from armscope.llm.quality_model import drop_rejected, estimate_labels, fit, score_documents
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels, sample_rows=2500)
    fitted_on = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2500).select("doc_id")
    held_out = labels.join(fitted_on, "doc_id", "left_anti").dropna()
    rows = held_out.join(score_documents(docs, model), "doc_id").select("quality", "toxic", "junk", "abuse", "kept").collect()
    assert len(rows) > 1000
    assert np.mean([(r.junk < 0.5) == bool(r.quality) for r in rows]) > 0.97
    assert np.mean([(r.abuse >= 0.5) == bool(r.toxic) for r in rows]) > 0.95
    assert np.mean([r.kept for r in rows if r.quality and not r.toxic]) > 0.99


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " \n", 1), (4, "Plain words in a text.", 1), (5, "x", 1)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(4, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit(docs, known)
        assert {r.doc_id: r.kept for r in score_documents(docs, model).collect()} == {1: False, 2: False, 3: False, 4: True, 5: True}
        assert drop_rejected(docs, model).columns == docs.columns


def test_labellers_are_told_apart():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.25
    accuracy = [0.95, 0.8, 0.7, 0.9]
    votes = np.stack([np.where(rng.random(4000) < a, truth, ~truth).astype(int) for a in accuracy], axis=1)
    votes[rng.random(votes.shape) < 0.2] = -1
    estimated, right = estimate_labels(votes)
    assert np.mean((estimated > 0.5) == truth) > 0.93
    assert np.allclose(right.mean(axis=0), accuracy, atol=0.06)
