"""All stages in a row over small tables; texts and the credential are made up for the test."""

import random
import tempfile

import numpy as np

import corpus_pipeline
from armscope.llm.queries import codec

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def tables(spark, texts, benchmark):
    folder = tempfile.mkdtemp(prefix="armscope-pipeline-")
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_clean_documents_stay(spark):
    rng = random.Random(9)
    vocabulary = [a + b for a in ("mor", "tal", "ven", "sil", "dar") for b in ("en", "is", "ot", "ura", "ley", "ack", "ond")]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    texts = [prose(80) for _ in range(40)]
    words = texts[3].split()
    texts.append(" ".join([*words[:40], "changed", *words[41:]]))  # 40: a near copy, 0.88 alike on 5-word shingles
    benchmark = prose(30)
    texts.append(f"{prose(40)} {benchmark}")  # 41
    texts.append(f"{prose(60)} token=Zx81kQ0pLm {prose(10)}")  # 42
    ids = {r.doc_id: codec().decode(np.array(r.token_ids)) for r in corpus_pipeline.run(spark, tables(spark, texts, benchmark)).collect()}
    assert ids.keys() == {*range(40), 42}
    assert "Zx81kQ0pLm" not in ids[42] and "[assign]" in ids[42]
    assert all(ids[i] == texts[i] for i in range(40))


def test_empty_documents(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], "some words")).collect() == []
