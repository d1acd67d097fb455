"""From raw documents to token ids for training a language model.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns all it
keeps, in the columns of the documents table; the last returns token ids. ``data_dir`` holds
the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm import bpe, decontaminate, quality_model, secret_scan, set_join
from armscope.llm.components import stored
from armscope.llm.queries import codec


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier takes for junk or abuse."""
    return quality_model.drop_rejected(docs, quality_model.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group linked by four fifths of their 5-word shingles."""
    return set_join.drop_near_copies(docs, ngram=5, min_pct=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs, codec())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
