"""Passages that repeat across documents.

Two kinds of units are compared. Paragraphs (lines of a text) find near copies: MinHash bands,
tuned for recall, pick those that may have one, and their exact Jaccard similarity decides.
Windows of thirty words that begin at words chosen by content find exact copies wherever they
were pasted, also inside a paragraph or across several. Connected components of alike units
keep one occurrence; the others are joined where they overlap and reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.components import join_spread, may_match, stored
from armscope.llm.hashing import hash_words, mixed, portions
from armscope.llm.set_join import link_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MIN_RECALL = 0.99
PARAGRAPH_WORDS = 25
# Every exact copy of WINDOW_WORDS + ANCHOR_REACH - 1 words holds a window that starts alike in
# both places.
WINDOW_WORDS = 30
ANCHOR_REACH = 20


def tune_bands(similarity: float, recall: float, unlike: float = 0.2, chance: float = 0.2) -> tuple[int, int]:
    """(bands, rows a band) that find pairs of this similarity with the wanted probability.

    Every band is a row to shuffle, so the fewest bands win whose keys bring pairs of
    similarity ``unlike`` together with no more than ``chance``.
    """
    rows = 0
    while True:
        rows += 1
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if 1 - (1 - unlike**rows) ** bands <= chance:
            return bands, rows


def _sliding(combine, values: np.ndarray, size: int) -> np.ndarray:
    """``combine`` (minimum or maximum) over every run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values = combine(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return combine(values[: len(values) - rest], values[rest:]) if rest else values


def units(texts, windows: bool = True) -> dict[str, np.ndarray]:
    """Paragraphs of 25 or more words, then windows if wanted, of some texts, as arrays.

    ``text`` is the text's index, ``start`` and ``end`` are bytes of it, ``word`` and
    ``end_word`` count its words, and ``content`` is a hash of the unit's words. ``shingles``
    holds the shingle hashes of the paragraphs, one after another from ``begins`` on.
    """
    hashes, starts, ends, bounds = hash_words(texts)
    n = len(hashes)
    padded = np.concatenate((hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)))
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0xD6E8FEB86659FD93) + padded[k : k + n]
    total = mixed(total)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(total + np.uint64(9)), dtype=np.uint64)))

    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    offsets = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    breaks = np.flatnonzero(np.frombuffer(b"\n".join(encoded), dtype=np.uint8) == 10)
    first = np.flatnonzero(np.diff(np.searchsorted(breaks, starts), prepend=-1))
    last = np.append(first[1:], n)[: len(first)]
    long = last - first >= PARAGRAPH_WORDS
    first, last = first[long], last[long]
    sizes = last - first - SHINGLE_WORDS + 1
    begins = np.cumsum(sizes) - sizes
    shingles = total[np.repeat(first - begins, sizes) + np.arange(sizes.sum())]

    # A window starts at each shingle that is the smallest of some ANCHOR_REACH neighbours.
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    anchors = np.empty(0, np.int64)
    if windows and n >= WINDOW_WORDS:
        smallest = _sliding(np.minimum, total, ANCHOR_REACH)
        place = np.arange(n)
        smallest[place[: len(smallest)] + ANCHOR_REACH + SHINGLE_WORDS - 1 > text_end[: len(smallest)]] = 0
        edge = np.zeros(ANCHOR_REACH - 1, np.uint64)
        chosen = _sliding(np.maximum, np.concatenate((edge, smallest, edge)), ANCHOR_REACH) == total
        anchors = np.flatnonzero(chosen & (place + WINDOW_WORDS <= text_end))
    first, last = np.concatenate((first, anchors)), np.concatenate((last, anchors + WINDOW_WORDS))
    text = np.searchsorted(bounds, first, side="right") - 1
    content = mixed(sums[last - SHINGLE_WORDS + 1] - sums[first] + (last - first).astype(np.uint64))
    return {
        "text": text, "start": starts[first] - offsets[text], "end": ends[last - 1] - offsets[text], "word": first - bounds[text],
        "end_word": last - bounds[text], "content": content.view(np.int64), "shingles": shingles, "begins": begins,
    }


def _alike_groups(paragraphs: DataFrame, min_pct: int) -> DataFrame:
    """(content, group) of the paragraphs (content, text) that are linked by similarity.

    They are joined on their rarest shingles, not compared key by key: thousands of variants
    of one text share a key though few of them are alike.
    """
    named = link_components(paragraphs.withColumnRenamed("content", "doc_id"), SHINGLE_WORDS, min_pct)
    linked = stored(named.where("doc_id != component_id").select(F.col("doc_id").alias("content"), F.col("component_id").alias("group")), "alike")
    return linked.union(linked.select(F.col("group").alias("content"), "group").distinct())


def repeated_passages(docs: DataFrame, similarity: float = MIN_SIMILARITY, recall: float = MIN_RECALL) -> DataFrame:
    """Passages that also occur, exactly or nearly, at an earlier place, and can be removed.

    ``docs`` has doc_id (a unique integer) and text; other columns are ignored. Returns one row
    per passage: doc_id, start_byte and end_byte (of the text in UTF-8, end exclusive), n_words,
    and kept_doc_id, the first document that keeps some of it. Documents without such passages,
    with a null text among them, have no row, and an empty table gives none.

    Exact copies of 49 or more words are always found, though up to 19 words at either end may
    be left out. Paragraphs of 25 or more words are found as near copies from ``similarity`` on
    (Jaccard, 5-word shingles; whole hundredths) with a probability of at least ``recall``.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = tune_bands(similarity, recall)
    salts = np.random.default_rng(5).integers(1, 1 << 63, size=(bands, rows), dtype=np.uint64) | np.uint64(1)

    def offer(batches: Iterator[pd.DataFrame], windows: bool = True) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            found = units(batch["text"], windows)
            content, ids, n = found["content"], batch["doc_id"].to_numpy()[found["text"]], len(found["begins"])
            keys = [content[n:]]  # windows meet only their equals
            for band in range(bands if n else 0):
                key = np.full(n, band, np.uint64)
                for salt in salts[band]:
                    key = mixed(key * np.uint64(31) + np.minimum.reduceat(found["shingles"] * salt, found["begins"]))
                keys.append(key.view(np.int64))
            again = lambda x: np.concatenate((x[n:], np.tile(x[:n], bands)))
            yield pd.DataFrame({"key": np.concatenate(keys), "content": again(content), "doc_id": again(ids)})

    schema = "key long, content long, doc_id long"
    offers = docs.mapInPandas(offer, schema)
    keys = offers.groupBy("key").agg(F.min("content").alias("first"), F.max("content").alias("last"), F.count("*").alias("n")).where("n > 1")
    keys = stored(keys, "keys")
    exact = keys.where("first = last").select(F.col("first").alias("content")).distinct()

    # Unlike contents under one key, which only paragraphs have.
    mixed_keys = keys.where("first != last").select("key")
    offers = docs.mapInPandas(partial(offer, windows=False), schema)
    members = join_spread(may_match(offers, mixed_keys, "key"), mixed_keys, "key").groupBy("key", "content")
    members = members.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).groupBy("content")
    members = stored(members.agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")), "met")

    def paragraphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            found = units(batch["text"], windows=False)
            n = len(found["begins"])
            encoded = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
            places = zip(found["text"][:n], found["start"][:n], found["end"][:n])
            texts = [encoded[i][start:end].decode() for i, start, end in places]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[found["text"][:n]], "content": found["content"][:n], "text": texts})

    # Each content's text is taken from one document; only such paragraphs are moved.
    source = ["doc_id", "content"]
    met = may_match(docs, members, "doc_id").mapInPandas(paragraphs, "doc_id long, content long, text string")
    met = may_match(met, members, *source).join(members.select(source), source).dropDuplicates(source)
    met = stored(met.select("content", "text"), "paragraphs")
    groups = _alike_groups(met, round(100 * similarity))
    often = members.where("n > 1").select("content")
    groups = exact.union(often).distinct().join(groups, "content", "full").withColumn("group", F.coalesce("group", "content"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            found = units(batch["text"])
            columns = {c: found[c] for c in ("content", "start", "end", "word", "end_word")}
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[found["text"]], **columns})

    placed = docs.mapInPandas(place, "doc_id long, content long, start int, end int, word int, end_word int")
    placed = stored(join_spread(placed, groups, "content").drop("content"), "placed")
    kept = placed.groupBy("group").agg(F.min(F.struct("doc_id", "word", "end_word")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = join_spread(placed, kept, "group").where("doc_id != kept.doc_id or word >= kept.end_word")
    # Units that overlap or touch form one passage. A document's units are bounded by its text.
    in_text = Window.partitionBy("doc_id").orderBy("word", "end_word")
    reached = F.max("end_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = copies.withColumn("opens", F.when(F.col("word") <= reached, 0).otherwise(1))
    runs = opens.withColumn("run", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run")
    return runs.agg(
        F.min("start").alias("start_byte"), F.max("end").alias("end_byte"),
        (F.max("end_word") - F.min("word")).cast("long").alias("n_words"),
        F.min("kept.doc_id").alias("kept_doc_id"),
    ).drop("run")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages that ``repeated_passages`` reports; all rows stay."""
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start_byte", "end_byte"))).alias("_cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        def clean(text, spans):
            if text is None or spans is None or not len(spans):
                return text
            data, out, at = text.encode("utf-8", "replace"), [], 0
            for span in spans:
                out.append(data[at : span["start_byte"]])
                at = span["end_byte"]
            return b"".join([*out, data[at:]]).decode("utf-8")

        return pd.Series([clean(t, c) for t, c in zip(texts, cuts)], dtype=object)

    return docs.join(cuts, "doc_id", "left").withColumn("text", cut("text", "_cuts")).drop("_cuts")
