"""The operators applied to a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from armscope.llm import (
    bpe,
    decontaminate,
    divergence,
    html_text,
    importance,
    line_quality,
    masked_lm,
    packing,
    passages,
    quality_model,
    secret_scan,
    set_join,
)

VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
# Encoding alone leaves a worker room for more than it has within the corpus pipeline.
ROUND_TRIP_MEMO = 800_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat at an earlier place."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return set_join.link_components(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of each document under a model of the whole corpus."""
    return masked_lm.score_documents(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdict of each document."""
    return line_quality.judge_documents(_table(spark, data_dir, "documents")).drop("kept_chars")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.count_secrets(_table(spark, data_dir, "documents"))


def codec(tokenizer_dir: str | None = None, memo_entries: int = bpe.MEMO_ENTRIES) -> bpe.BytePairCodec:
    """The byte-level vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return bpe.BytePairCodec.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), memo_entries)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of each document."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), codec(memo_entries=ROUND_TRIP_MEMO))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return html_text.extract_text(pages, html_text.fit_labeller(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages inside each document."""
    return decontaminate.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of junk and of abuse for each document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    return quality_model.score_documents(docs, quality_model.fit(docs, _table(spark, data_dir, "labels")))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents weighted by how much their words resemble the benchmark's, and a tenth drawn."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from those of the other sources in its language."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, and the CRC-32
    of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY)
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.WordTokenizer.from_file(path))
