"""Quality classifier from weak labels.

Overlapping heuristic labellers vote on whether a document is junk or abusive; human labels,
where there are any, are one more labeller. Expectation-maximisation estimates how often each
labeller is right, and with that the probability of each document's true label. A linear
scorer over hashed features learns from these probabilities and judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.decontaminate import _NORMAL as LETTERS_ONLY
from armscope.llm.hashing import hash_words, mixed, portions

SAMPLE_ROWS = 12_000
FEATURE_BITS = 20
PREFIXES = (None, 5, 7)  # whole words, and word beginnings in bytes
# Words that insult people.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Shares that describe a text's shape: capitals, symbols, exclamation marks, column separators
# (all of characters), and words that equal the one before.
SHAPES = ("capitals", "symbols", "bangs", "bars", "repeats")
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[65:91] = 1
_KIND[[ord(c) for c in "#$%&*<>"]] = 2
_KIND[ord("!")] = 3
_KIND[ord("|")] = 4
# (shape, share from which a labeller votes junk, share up to which it votes good)
SHAPE_LABELLERS = (("capitals", 0.5, 0.2), ("symbols", 0.05, 0.01), ("bangs", 0.05, 0.01), ("bars", 0.04, 0.01), ("repeats", 0.3, 0.05))


def features(texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(hashed features, shapes, insulted) of each text; features are distinct and sorted."""
    shapes = np.zeros((len(texts), len(SHAPES)))
    parts = []
    for prefix in PREFIXES:
        hashes, _, _, bounds = hash_words(texts, LETTERS_ONLY, prefix)
        parts.append((mixed(hashes + np.uint64(prefix or 0)), bounds))
        if prefix is None:
            insulted = np.array([np.isin(hashes[a:b], _insult_hashes()).any() for a, b in zip(bounds[:-1], bounds[1:])], dtype=bool)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                shapes[i, 4] = np.mean(hashes[a + 1 : b] == hashes[a : b - 1]) if b - a > 1 else 0
    low = np.uint64((1 << FEATURE_BITS) - 1)
    out = []
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        shapes[i, :4] = np.bincount(_KIND[data], minlength=5)[1:] / max(1, len(data))
        steps = np.ceil(shapes[i] * 20).astype(np.uint64) + np.arange(1, 6, dtype=np.uint64) * np.uint64(1000)
        found = np.concatenate([mixed(steps), *(h[b[i] : b[i + 1]] for h, b in parts)])
        out.append(np.unique((found & low).astype(np.int32)))
    return out, shapes, insulted


def _insult_hashes() -> np.ndarray:
    return hash_words([" ".join(INSULTS)])[0]


def estimate_labels(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over labellers' votes (rows: documents; 1, 0, or -1 for none).

    Returns the probability that each document's true label is 1, and each labeller's chance
    to be right on documents of label 0 and 1.
    """
    said, yes = votes >= 0, votes == 1
    right = np.tile([[0.9], [0.7]], votes.shape[1])
    share = 0.2
    for _ in range(rounds):
        odds = np.log(share / (1 - share))
        of_one = np.where(yes, np.log(right[1]), np.log(1 - right[1]))
        of_zero = np.where(yes, np.log(1 - right[0]), np.log(right[0]))
        truth = 1 / (1 + np.exp(-np.clip(odds + ((of_one - of_zero) * said).sum(axis=1), -50, 50)))
        weight = np.stack([1 - truth, truth])
        agreed = np.stack([weight[0] @ (said & ~yes), weight[1] @ yes])
        right = np.clip((agreed + 1) / (weight @ said + 2), 0.005, 0.995)
        share = np.clip(truth.mean(), 0.01, 0.99) if len(truth) else share
    return truth, right


def _tally(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """For each feature, the summed weights of the documents that have it."""
    total = np.zeros(1 << FEATURE_BITS)
    for at in range(0, len(rows), 500):
        part = rows[at : at + 500]
        each = np.repeat(weights[at : at + 500].astype(float), [len(r) for r in part])
        total += np.bincount(np.concatenate(part), weights=each, minlength=len(total))
    return total


def telling_votes(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """A labeller learnt from human labels: it votes 1 for documents with a feature that hardly
    occurs outside those labelled 1. It covers languages that no word list does."""
    counts = [_tally(rows, labels == label) for label in (0, 1)]
    telling = (counts[1] >= 6) & (counts[1] > 9 * counts[0])
    return np.array([telling[r].any() for r in rows], dtype=int)


def fit_scorer(rows: list[np.ndarray], truth: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights of a logistic scorer over distinct features, and its constant.

    Only features that tell the labels apart clearly get a weight, so that the many ordinary
    words of a long text don't add up.
    """
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not rows:
        return weights, -5.0
    count, ones = _tally(rows, np.ones(len(rows))), _tally(rows, truth)
    share = np.clip(truth.mean(), 0.001, 0.999)
    clear = (ones - count * share) / np.sqrt(np.maximum(count, 1) * share * (1 - share))
    chosen = (clear > 4) & (ones > 0.6 * count) & (count >= 4)
    kept = [r[chosen[r]] for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in kept])
    feature = np.concatenate(kept)
    w, constant = np.zeros(len(weights)), float(np.log(share / (1 - share)))
    speed, slow = np.zeros(len(weights)), 0.0
    for _ in range(steps):
        score = np.bincount(owner, weights=w[feature], minlength=len(rows)) + constant
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
        slope = np.bincount(feature, weights=error[owner], minlength=len(weights)) + 0.02 * w
        speed = 0.9 * speed + slope / np.maximum(np.minimum(count, 50), 1)
        slow = 0.9 * slow + error.mean()
        w -= 0.5 * speed
        constant -= slow
    return w.astype(np.float32), constant


@dataclass(frozen=True)
class QualityModel:
    """Linear scorers of junk and of abuse, with the estimated accuracies of their labellers."""

    junk: tuple[np.ndarray, float]
    abuse: tuple[np.ndarray, float]
    junk_labellers: np.ndarray
    abuse_labellers: np.ndarray

    def score(self, texts) -> np.ndarray:
        """Probabilities of junk and abuse, a column each."""
        raw = []
        for part in portions([pd.DataFrame({"text": texts})]):
            rows, _, _ = features(part["text"])
            raw += [[w[r].sum() + constant for w, constant in (self.junk, self.abuse)] for r in rows]
        return 1 / (1 + np.exp(-np.clip(np.array(raw).reshape(-1, 2), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id, quality (1 good, 0 junk) and toxic (1 abusive); a null is no vote.
    Without labelled documents the model keeps everything that has words.
    """
    chosen = labels.select("doc_id", "quality", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            found, shapes, insulted = features(batch["text"])
            yield pd.DataFrame({"found": found, "shapes": list(shapes), "insulted": insulted, "quality": batch["quality"], "toxic": batch["toxic"]})

    schema = "found array<int>, shapes array<double>, insulted boolean, quality double, toxic double"
    table = rows.mapInPandas(describe, schema).toArrow()
    lists = table["found"].combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    found = np.split(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)[:-1]) if len(table) else []
    sample = table.drop_columns(["found"]).to_pandas()
    shapes = np.array(sample["shapes"].tolist()).reshape(-1, len(SHAPES))
    vote = lambda column: np.nan_to_num(column.to_numpy(dtype=float), nan=-1).astype(int)
    by_shape = [np.select([shapes[:, SHAPES.index(s)] >= high, shapes[:, SHAPES.index(s)] <= low], [1, 0], -1) for s, high, low in SHAPE_LABELLERS]
    quality, toxic = vote(sample["quality"]), vote(sample["toxic"])
    junk, junk_labellers = estimate_labels(np.stack([np.where(quality < 0, -1, 1 - quality), *by_shape], axis=1))
    insulted = sample["insulted"].to_numpy(dtype=bool).astype(int)
    abuse, abuse_labellers = estimate_labels(np.stack([toxic, insulted, telling_votes(found, toxic)], axis=1))
    return QualityModel(fit_scorer(found, junk), fit_scorer(found, abuse), junk_labellers, abuse_labellers)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, junk, abuse, kept) for every document: the two probabilities, and whether both
    are under a half. A text without words is not kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            scores = shared.value.score(batch["text"])
            worded = np.array([bool(t and t.strip()) for t in batch["text"]], dtype=bool)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "junk": scores[:, 0], "abuse": scores[:, 1], "kept": worded & (scores < 0.5).all(axis=1)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, junk double, abuse double, kept boolean")


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without the documents that the model rejects; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        worded = np.array([bool(t and t.strip()) for t in texts], dtype=bool)
        return pd.Series(worded & (shared.value.score(texts) < 0.5).all(axis=1))

    return docs.where(kept("text"))
