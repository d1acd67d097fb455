"""Documents drawn by how much their words resemble a target collection.

Word n-grams fall into a fixed number of buckets by their CRC-32. A bucket's gain is the log
ratio of its share in the target to its share in the corpus, and a document's weight is the sum
of its n-grams' gains. Weights with random noise from a Gumbel distribution, taken from the
largest down, are a sample without replacement in proportion to importance.

Each text is scanned once: words are joined by one space and the CRC of every prefix is kept.
CRCs are linear over GF(2), so an n-gram's CRC is that of the prefix it ends, with that of the
prefix before it, shifted by the n-gram's length, cancelled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.components import stored
from armscope.llm.hashing import LETTERS_AND_DIGITS, portions, word_lists
from armscope.llm.ranking import numbered

CRC_POLYNOMIAL = 0xEDB88320
BUCKETS = 10_000
DIRECT_BITS = 6  # shifts by fewer than 2^6 bytes take one step


def _byte_steps() -> np.ndarray:
    """What each value of a CRC's lowest byte leaves behind when one zero byte follows."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.uint32(CRC_POLYNOMIAL) * (step & np.uint32(1))
    return step


_STEP = _byte_steps()


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that shift a CRC by 0 to 63 bytes, and by 64, 128, 256... bytes: the images of
    the four bytes of a CRC, whose XOR is the image of the whole."""
    image = np.arange(256, dtype=np.uint32)[None] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    direct = []
    for _ in range(1 << DIRECT_BITS):
        direct.append(image)
        image = (image >> np.uint32(8)) ^ _STEP[image & np.uint32(255)]
    powers = []
    for _ in range(32 - DIRECT_BITS):
        powers.append(image)
        image = _apply(image, image)
    return np.array(direct), powers


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    out = table[0][crcs & np.uint32(255)]
    for i in range(1, 4):
        out ^= table[i][(crcs >> np.uint32(8 * i)) & np.uint32(255)]
    return out


_DIRECT, _POWERS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it counts in the CRC of a text that goes on for ``lengths`` more bytes."""
    low = lengths & ((1 << DIRECT_BITS) - 1)
    flat, base = _DIRECT.reshape(-1), low * 1024
    out = flat[base + (crcs & np.uint32(255))]
    for i in range(1, 4):
        out ^= flat[base + 256 * i + ((crcs >> np.uint32(8 * i)) & np.uint32(255))]
    longest = int(lengths.max(initial=0))
    for bit, table in enumerate(_POWERS, DIRECT_BITS):
        if longest >> bit:
            far = np.flatnonzero(lengths >> bit & 1)
            out[far] = _apply(table, out[far])
    return out


def gram_crcs(text: str | None, shortest: int, longest: int) -> Iterator[np.ndarray]:
    """CRC-32 of every run of ``shortest`` to ``longest`` words, joined by one space."""
    until = np.zeros(1, np.uint32)  # CRC of the prefix that ends with each word, after an empty one
    ends = np.zeros(1, np.int64)  # and the prefix's length
    for words in word_lists(text, LETTERS_AND_DIGITS):
        if not words:
            continue
        pieces = b" ".join(words).replace(b" ", b"\0 ").split(b"\0")
        if ends[-1]:
            pieces[0] = b" " + pieces[0]
        old = len(until)
        running = accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=int(until[-1]))
        until = np.concatenate((until[:-1], np.fromiter(running, np.uint32, len(pieces) + 1)))
        ends = np.concatenate((ends, ends[-1] + np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))))
        # The prefix before a word that has others before it takes in the space between them.
        inner = ends > 0
        after_space = np.where(inner, ~(_STEP[(~until ^ np.uint32(32)) & np.uint32(255)] ^ (~until >> np.uint32(8))), until)
        for size in range(shortest, longest + 1):
            last = np.arange(max(old, size), len(until))
            first = last - size
            yield until[last] ^ shifted(after_space[first], ends[last] - ends[first] - inner[first])
        until, ends = until[-longest - 1 :], ends[-longest - 1 :]


def _buckets(texts, shortest: int, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the text, buckets of a part of its n-grams)."""
    for i, text in enumerate(texts):
        for crcs in gram_crcs(text, shortest, longest):
            yield i, crcs % np.uint32(buckets)


def bucket_counts(docs: DataFrame, shortest: int = 1, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in _buckets(batch["text"], shortest, longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus,
    rounded down; every bucket counts one n-gram more than it has."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(corpus, target)], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, shortest: int = 1, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Weights every document against ``target`` and draws ``percent`` of those long enough.

    ``docs`` has doc_id (unique) and text, ``target`` has text; other columns are ignored.
    Returns one row per document: doc_id, n_features (its n-grams), weight, score (weight and
    noise, which depends on ``seed`` and doc_id only) and rank, from 1 for the highest score; it
    is null where the document is not drawn. Ties go to the smaller doc_id. A null or wordless
    text has no n-grams and weight 0. Empty ``docs`` give no rows; with an empty target, rare
    words weigh most.
    """
    gains = bucket_gains(bucket_counts(docs, shortest, longest, buckets), bucket_counts(target, shortest, longest, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            features, weights = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, found in _buckets(batch["text"], shortest, longest, buckets):
                features[i] += len(found)
                weights[i] += gains[found].sum()
            words = features if (shortest, longest) == (1, 1) else [sum(map(len, word_lists(t, LETTERS_AND_DIGITS))) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": features, "weight": weights, "words": words})

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInPandas(weigh, f"doc_id {kind}, n_features long, weight long, words long")
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / float(1 << 32))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scored")
    able = F.col("words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = numbered(scored.where(able), F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(scored.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))
