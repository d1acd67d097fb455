"""Document scores from a masked language model.

Every word is predicted from the words on both its sides by a small window network, trained
in numpy on the whole corpus; the sum of the log-probabilities is the document's
pseudo-likelihood. Frequent words are tokens of their own, all others share a token with
words of the same shape; such a word has the probability of its token times its exact share of
the token's occurrences, so every word of the corpus counts as itself. With 128 tokens there are
128^3 windows, so the corpus is reduced to exact window counts by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.components import join_spread, stored
from armscope.llm.hashing import hash_words, portions

TOKENS = 128
EDGE = 0  # stands before the first and after the last word
SHAPES = 32
FREQUENT = TOKENS - SHAPES - 1
HIDDEN = 32
HELD_WORDS = 1 << 17  # words whose counts every task holds; those of rarer ones are joined

# What a word ends in: a letter, a digit, closing punctuation or another sign.
_ENDING = np.full(256, 3)
_ENDING[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
_ENDING[48:58] = 1
_ENDING[[ord(c) for c in ".,;:!?"]] = 2


def tokens(texts, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token of every word of some texts, a hash of word and token, and the index of each text's
    first word.

    ``frequent`` holds sorted hashes of words that are tokens of their own. Other words share one
    by ending, capital first letter and length.
    """
    hashes, starts, ends, bounds = hash_words(texts)
    data = np.frombuffer(b"\n".join((t or "").encode("utf-8", "replace") for t in texts), dtype=np.uint8)
    first = data[starts]
    length = np.searchsorted([3, 6, 10], ends - starts, side="left")
    shape = _ENDING[data[ends - 1]] + 4 * ((first >= 65) & (first <= 90)) + 8 * length
    place = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
    known = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), dtype=bool)
    token = np.where(known, 1 + SHAPES + place, 1 + shape).astype(np.int64)
    return token, (hashes + token.astype(np.uint64)).view(np.int64), bounds


def _windows(texts, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's window as one number (left neighbour, right neighbour, the word), then what
    ``tokens`` gives beside the tokens."""
    middle, words, bounds = tokens(texts, frequent)
    left, right = np.roll(middle, 1), np.roll(middle, -1)
    worded = bounds[:-1][np.diff(bounds) > 0]
    left[worded] = EDGE
    right[bounds[1:][np.diff(bounds) > 0] - 1] = EDGE
    return (left * TOKENS + right) * TOKENS + middle, words, bounds


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the corpus's most frequent words, from counts over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            words, n = np.unique(hash_words(batch["text"])[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    counts = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([row.word for row in top], dtype=np.int64).view(np.uint64))


def sharing_words(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(word, n): how often each word that shares its token occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            token, words, _ = tokens(batch["text"], frequent)
            words, n = np.unique(words[token <= SHAPES], return_counts=True)
            yield pd.DataFrame({"word": words, "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def window_counts(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each window occurs in all documents, as (contexts, tokens)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TOKENS**3, dtype=np.int64)
        for batch in portions(batches):
            total += np.bincount(_windows(batch["text"], frequent)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen.astype(np.int32), "n": total[seen]})

    rows = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(TOKENS**3)
    out[rows["cell"].to_numpy(dtype=np.int64)] = rows["n"]  # at most 128^3 rows, whatever the corpus
    return out.reshape(-1, TOKENS)


def train_network(counts: np.ndarray, steps: int = 150, seed: int = 4) -> np.ndarray:
    """Trains the window network on all counted windows; returns log-probabilities of each
    token in each context, with the same layout as ``counts``."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    total = counts.sum(axis=0) + 1
    w = {"left": normal(TOKENS, HIDDEN), "right": normal(TOKENS, HIDDEN), "out": normal(HIDDEN, TOKENS) / 3, "bias": np.log(total / total.sum()).astype(np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    weight = (counts.sum(axis=1, keepdims=True) / max(1, counts.sum())).astype(np.float32)
    target = (counts / max(1, counts.sum())).astype(np.float32)

    def predict():
        hidden = np.tanh(w["left"][:, None] + w["right"][None]).reshape(-1, HIDDEN)
        score = hidden @ w["out"] + w["bias"]
        score -= score.max(axis=1, keepdims=True)
        return hidden, score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1):
        hidden, logs = predict()
        error = np.exp(logs) * weight - target
        below = ((error @ w["out"].T) * (1 - hidden**2)).reshape(TOKENS, TOKENS, HIDDEN)
        slopes = {"left": below.sum(axis=1), "right": below.sum(axis=0), "out": hidden.T @ error, "bias": error.sum(axis=0)}
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            w[name] = w[name] - 0.03 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return predict()[1].astype(np.float32)


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, log_likelihood, mean_log_likelihood) for every document.

    The model is fitted on ``docs`` itself. A text without words has a sum of 0 and no mean.
    """
    frequent = frequent_words(docs)
    counts = window_counts(docs, frequent)
    words = stored(sharing_words(docs, frequent), "words")
    held = words.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow().to_pandas().sort_values("word")
    held_words, held_logs = held["word"].to_numpy(), np.log(held["n"].to_numpy(dtype=float))
    totals = np.log(np.maximum(1, counts.sum(axis=0)))
    shared = docs.sparkSession.sparkContext.broadcast((train_network(counts).ravel(), held_words, held_logs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs, held_words, held_logs = shared.value
        for batch in portions(batches):
            cells, words, bounds = _windows(batch["text"], frequent)
            values, token = logs[cells].astype(np.float64), cells % TOKENS
            sharing = np.flatnonzero(token <= SHAPES)
            place = np.minimum(np.searchsorted(held_words, words[sharing]), max(0, len(held_words) - 1))
            found = held_words[place] == words[sharing]
            values[sharing] -= totals[token[sharing]]
            values[sharing[found]] += held_logs[place[found]]
            rest = sharing[~found]
            cuts = np.searchsorted(rest, bounds)
            sums = np.concatenate((np.zeros(1), np.cumsum(values)))[bounds]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds), "held": np.diff(sums), "rare": [words[rest[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]}
            )

    scored = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, held double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # Decimals add up to the same sum in any order.
    rare = join_spread(scored.select("row", F.explode("rare").alias("word")), words, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log("n").cast("decimal(18,12)")).cast("double").alias("more"))
    scored = scored.drop("rare").join(rare, "row", "left").select("doc_id", "n_tokens", (F.col("held") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
