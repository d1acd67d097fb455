"""How the words of each source diverge from those of the other sources in its language.

Every task folds whole documents into stripes: a term with the number of documents that hold
it and its occurrences by source. A task hands over its stripes whenever they pass a size limit,
Spark merges them by term, and the merged stripes directly give each pair of sources its
divergence and each source its most typical terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.components import stored
from armscope.llm.hashing import LETTERS, word_lists

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
STRIPE_ENTRIES = 1_000_000
CELLS = 1_000_000  # counts of terms by source that one group of terms holds
_STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"


class Stripes:
    """Terms of the documents that one task has folded so far."""

    def __init__(self) -> None:
        self.documents: dict[str, Counter] = defaultdict(Counter)
        self.counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def add(self, lang: str, source: str, text: str | None) -> None:
        counts, seen = self.counts[lang, source], set()
        for words in word_lists(text, LETTERS):
            counts.update(words)
            seen.update(words)
        self.documents[lang].update(seen)

    def __len__(self) -> int:
        return sum(map(len, self.counts.values()))

    def rows(self) -> Iterator[pd.DataFrame]:
        """All stripes, and for each language one without a term that lists its sources."""
        for lang, documents in self.documents.items():
            by_source = [(source, counts) for (of, source), counts in self.counts.items() if of == lang]
            names, numbers = {b"": [s for s, _ in by_source]}, {b"": [0] * len(by_source)}
            for source, counts in by_source:
                for term, n in counts.items():
                    names.setdefault(term, []).append(source)
                    numbers.setdefault(term, []).append(n)
            terms = list(names)
            for at in range(0, len(terms), 20_000):
                part = terms[at : at + 20_000]
                yield pd.DataFrame(
                    {"lang": lang, "term": [t.decode() for t in part], "documents": [documents[t] for t in part], "sources": [names[t] for t in part], "counts": [numbers[t] for t in part]}
                )


def term_stripes(docs: DataFrame, entries: int = STRIPE_ENTRIES) -> DataFrame:
    """(lang, term, documents, sources, counts) of each term, and of the empty term, which every
    source of the language has with count 0. ``entries`` bounds what a task keeps in memory."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stripes, since = Stripes(), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                stripes.add(lang, source, text)
                since += len(text or "") + 1
                if since > 4 * entries:  # looks at the size once in so many characters
                    since = 0
                    if len(stripes) > entries:
                        yield from stripes.rows()
                        stripes = Stripes()
        yield from stripes.rows()

    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    # Both groupings keep the one distribution by language and term.
    single = plain.mapInPandas(fold, _STRIPE).repartition("lang", "term").select("lang", "term", "documents", F.posexplode(F.arrays_zip("sources", "counts")).alias("at", "of"))
    once = F.when(F.col("at") == 0, F.col("documents")).otherwise(0)
    summed = single.groupBy("lang", "term", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("n"), F.sum(once).alias("documents"))
    return summed.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("stripe"))


def share(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact for counts up to 10^15."""
    rest, whole = counts + SMOOTHING, totals + SMOOTHING * terms
    out, rest = np.divmod(rest, whole)
    for _ in range(3):  # long division, three decimal digits at a time
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _divergences(stripes: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """What some terms of a language add to the divergence of its sources, and each source's
    most typical ones among these terms."""
    names, totals = sources["source"].tolist(), sources["total"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(stripes), len(names)), np.int64)
    for row, stripe in enumerate(stripes["stripe"]):
        for entry in stripe:
            counts[row, place[entry["source"]]] = entry["n"]
    terms = int(sources["terms"].iloc[0])
    shares = share(counts, totals[None], terms)
    overall = share(counts.sum(axis=1), totals.sum(), terms)
    texts, found = stripes["term"].to_numpy(), []
    for i, name in enumerate(names):
        apart = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        found.append((name, "pair", [n for n in names if n != name], np.delete(apart, i)))
        typical = np.flatnonzero((counts[:, i] > 0) & (shares[:, i] > overall))
        value = shares[typical, i] - overall[typical]
        best = np.lexsort((texts[typical], -value))[:TOP_TERMS]
        found.append((name, "term", texts[typical[best]], value[best]))
    return pd.DataFrame(
        {
            "lang": sources["lang"].iloc[0], "source": np.repeat([f[0] for f in found], [len(f[3]) for f in found]),
            "part": np.repeat([f[1] for f in found], [len(f[3]) for f in found]), "item": np.concatenate([np.asarray(f[2], object) for f in found]),
            "value": np.concatenate([f[3] for f in found]),
        }
    )


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, entries: int = STRIPE_ENTRIES, cells: int = CELLS) -> DataFrame:
    """Compares the words of every source with those of the other sources of its language.

    ``docs`` has text, lang and source; other columns are ignored. A term is a run of letters,
    A-Z in lower case; terms in at least ``min_documents`` documents of the language count. A
    term's share is its smoothed frequency in thousand millionths. Returns lang, source, part,
    item, value and rank (from 1, by value from the largest, then by item). In part ``pair`` the
    items are the other sources and the value is the summed difference of all shares; in part
    ``term`` they are the 50 terms whose share exceeds the language's the most. Null texts have
    no terms, and null languages and sources are named ''. A language without common terms gives
    its pairs with value 0; an empty table gives no rows.
    """
    stripes = stored(term_stripes(docs, entries).where((F.col("documents") >= min_documents) | (F.col("term") == "")), "stripes")
    common = stripes.where("term != ''")
    counted = stripes.select("lang", "term", F.explode("stripe").alias("of")).groupBy("lang", F.col("of.source").alias("source")).agg(F.sum("of.n").alias("total"))
    terms = common.groupBy("lang").agg(F.count("*").alias("terms"))
    # Terms are dealt into groups with a bounded number of counts each; every group gets the
    # totals of its language's sources, of which the result holds each pair.
    whole = Window.partitionBy("lang")
    totals = counted.join(terms, "lang", "left").fillna(0, ["terms"])
    totals = totals.withColumn("groups", F.ceil(F.col("terms") * F.count("*").over(whole) / cells) + 1)
    totals = stored(totals, "totals")
    sizes = totals.groupBy("lang").agg(F.max("groups").alias("dealt_to"))
    dealt = common.join(sizes, "lang").select("lang", "term", "stripe", F.pmod(F.xxhash64("term"), "dealt_to").alias("group"))
    copies = totals.where("terms > 0").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    schema = "lang string, source string, part string, item string, value long"

    def emit(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _divergences(left, right) if len(left) else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

    partial = dealt.groupBy("lang", "group").cogroup(copies.groupBy("lang", "group")).applyInPandas(emit, schema)
    partial = stored(partial, "partial")
    other = totals.select("lang", F.col("source").alias("item"))
    silent = totals.where("terms = 0").join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = partial.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = pairs.union(silent).union(partial.where("part = 'term'"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return ranked.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
