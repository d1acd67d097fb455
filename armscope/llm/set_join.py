"""Exact Jaccard join of documents on word n-grams, size-aware.

Small sets are joined by enumerating fixed-size subsets: up to a size that depends on the
threshold, two sets link only if they are equal or one is the other and one element more, so a
set of n elements offers itself and its n subsets of n - 1. Large sets are joined over inverted
lists: each offers its rarest elements, as many as any partner must share at least one of.
The boundary between the two is where enumeration stops being cheaper than reading lists.

Groups of near copies are not expanded into all pairs. Each list links its members to one
representative first; then only members that are still in different components are compared.
No link between different components is lost, so components are exact.

Pairs are first judged by short sketches, which never reject a link, so that whole sets are
built and moved only for the few pairs that are left.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.components import connected_components, join_spread, may_match, stored
from armscope.llm.hashing import hash_words, mixed, portions, shingle_hashes

NGRAM = 3
MIN_PCT = 90
# Element frequencies are kept in 2^22 counters, whatever the input: they only decide the
# order in which elements are offered, never the result.
COUNTER_BITS = 22
COUNTERS_PER_SLICE = 4096
# Members of a list that all others are compared with before any two that are still apart.
OTHERS_FIRST = 64
SKETCH = [f"sketch_{i}" for i in range(8)]


def gram_set(words: np.ndarray, size: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams."""
    return np.unique(shingle_hashes(words, size))


def _sets(texts, ngram: int) -> Iterator[np.ndarray]:
    hashes, _, _, bounds = hash_words(texts)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield gram_set(hashes[start:end], ngram)


def _fingerprint(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """512 bits as eight integers: each tells whether the elements that fall on it are odd in
    number. Two sets differ in at least as many elements as their sketches differ in bits."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def element_frequencies(docs: DataFrame, ngram: int) -> np.ndarray:
    """Approximate number of documents that hold an element, by the low bits of its hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in portions(batches):
            for grams in _sets(batch["text"], ngram):
                counts[(grams & np.uint64(len(counts) - 1)).astype(np.int64)] += 1
        slices = counts.reshape(-1, COUNTERS_PER_SLICE)
        yield pd.DataFrame({"slice": range(len(slices)), "counts": [zlib.compress(s.tobytes(), 1) for s in slices]})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(zlib.decompress(c), dtype=np.uint32).astype(np.uint64) for c in part["counts"])
        return pd.DataFrame({"slice": part["slice"][:1], "counts": [np.minimum(counts, 0xFFFFFFFF).astype(np.uint32).tobytes()]})

    schema = "slice int, counts binary"
    summed = docs.select("text").mapInPandas(count, schema).groupBy("slice").applyInPandas(total, schema)
    out = np.zeros((1 << COUNTER_BITS) // COUNTERS_PER_SLICE * COUNTERS_PER_SLICE, dtype=np.uint32)
    for row in summed.collect():  # 2^22 counters at any input size
        out[row.slice * COUNTERS_PER_SLICE :][:COUNTERS_PER_SLICE] = np.frombuffer(row.counts, dtype=np.uint32)
    return out


def largest_small_set(min_pct: int) -> int:
    """The largest size at which two linked sets differ by one element at most: with two
    differences, their union must have 200 / (100 - min_pct) elements or more."""
    return -(-200 // max(1, 100 - min_pct)) - 2


def size_boundary(frequencies: np.ndarray, min_pct: int) -> int:
    """The largest set size for which enumerating subsets costs less than reading lists.

    A set of n elements has n + 1 subsets to offer; otherwise it offers a few elements, whose
    lists are as long as the mean frequency over all occurrences.
    """
    counts = frequencies.astype(np.float64)
    mean_list = (counts**2).sum() / max(1.0, counts.sum())
    cheap = [n for n in range(1, largest_small_set(min_pct) + 1) if n + 1 <= _offered(n, min_pct) * mean_list]
    return max(cheap, default=0)


def _offered(size: int, min_pct: int) -> int:
    return size - -(-size * min_pct // 100) + 1


def _keys(grams: np.ndarray, levels: np.ndarray, boundary: int, min_pct: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set offers to the join, and how many rarer elements precede each key."""
    size, keys, places = len(grams), [], []
    if size <= boundary:
        scrambled = mixed(grams + np.uint64(1))
        whole = scrambled.sum(dtype=np.uint64)
        fewer = whole - scrambled if 100 * (size - 1) >= min_pct * size else scrambled[:0]
        keys.append(mixed(np.append(fewer, whole)))
        places.append(np.zeros(len(keys[0]), dtype=np.int32))
    if 100 * size >= min_pct * (boundary + 1):  # a partner may be above the boundary
        level = levels[(grams & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
        ranked = np.sort(level << np.uint64(56) | grams >> np.uint64(8))[: _offered(size, min_pct)]
        keys.append(ranked)
        places.append(np.arange(len(ranked), dtype=np.int32))
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def _offers(docs: DataFrame, levels: Broadcast, boundary: int, ngram: int, min_pct: int) -> DataFrame:
    """(key, set_id, size, place): what each different set offers, once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in portions(batches):
            parts = []
            for grams in _sets(batch["text"], ngram):
                if len(grams) and (name := _fingerprint(grams)) not in seen:
                    seen.add(name)
                    parts.append((name, len(grams), *_keys(grams, levels.value, boundary, min_pct)))
            if parts:
                repeat = lambda i: np.repeat(np.array([p[i] for p in parts], dtype=np.int64), [len(p[2]) for p in parts])
                yield pd.DataFrame(
                    {"key": np.concatenate([p[2] for p in parts]), "set_id": repeat(0), "size": repeat(1).astype(np.int32), "place": np.concatenate([p[3] for p in parts])}
                )

    return docs.select("text").mapInPandas(run, "key long, set_id long, size int, place int")


def _may_link(a: str, b: str, min_pct: int) -> Column:
    """Whether sizes and places leave room for a link: elements that one set ranks before the
    first shared one are missing in the other, so all of them count as differences."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    most_shared = F.least(size_a - F.col(f"{a}place"), size_b - F.col(f"{b}place"))
    return (100 + min_pct) * most_shared >= min_pct * (size_a + size_b)


def _may_differ(differences: Column, size: Column, min_pct: int) -> Column:
    """Whether a set of this size can link to any set from which it differs in so many elements."""
    largest_pair = size * (100 + min_pct) / min_pct  # its own size and that of the largest partner
    return differences * (100 + min_pct) <= largest_pair * (100 - min_pct) + 1e-6


def link_components(docs: DataFrame, ngram: int = NGRAM, min_pct: int = MIN_PCT) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word n-grams.

    ``docs`` has doc_id (a unique integer) and text. A-Z count as a-z. Returns one row per
    document: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id
    reachable over links with 100 * intersection >= min_pct * union. A text of fewer words
    than an n-gram is one element; a text without words links with nothing.
    The lower ``min_pct``, the more elements each document offers to the join.
    """
    if not 1 <= min_pct <= 100:
        raise ValueError("min_pct must lie between 1 and 100")
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = [(len(g), _fingerprint(g), *parity_sketch(g)) for g in _sets(batch["text"], ngram)]
            out = pd.DataFrame(sets, columns=["n_shingles", "set_id", *SKETCH])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    signed = stored(docs.mapInPandas(sign, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{c} long" for c in SKETCH)), "signed")
    # One document and the sketch of each different set.
    different = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", *SKETCH)))
    different = stored(different, "different")
    first_docs = different.select("set_id", "doc_id")
    frequencies = element_frequencies(docs, ngram)
    levels = context.broadcast(np.minimum(255, 8 * np.log2(np.maximum(frequencies, 1))).astype(np.uint8))
    offers = _offers(docs, levels, size_boundary(frequencies, min_pct), ngram, min_pct)

    # Keys that different sets offer. A tag orders a key's sets by place and tells them apart.
    tag = F.shiftleft(F.least("place", F.lit(2047)).cast("long"), 52).bitwiseOR(F.col("set_id").bitwiseAND(F.lit((1 << 52) - 1)))
    tagged = offers.withColumn("tag", tag)
    shared = stored(tagged.groupBy("key").agg(F.min("tag").alias("first"), F.max("tag").alias("last")).where("first != last").drop("last"), "shared")
    # A partner ranks a shared element no earlier than the list's first set does; if even that
    # leaves too many differences, the member has no partner in the list.
    possible = (F.col("tag") == F.col("first")) | _may_differ(F.col("place") + F.shiftright("first", 52), F.col("size"), min_pct)
    lists = stored(offers.join(shared, "key").withColumn("tag", tag).where(possible).distinct(), "lists")
    heads = lists.where("tag = first").select("key", *(F.col(c).alias(f"rep_{c}") for c in ("set_id", "size", "place")))
    followers = stored(join_spread(lists.where("tag != first").drop("tag", "first"), heads, "key"), "followers")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = list(_sets(batch["text"], ngram))
            yield pd.DataFrame({"set_id": [_fingerprint(g) for g in sets], "grams": [g.astype(np.uint32).view(np.int32) for g in sets]})

    def verified(pairs: DataFrame) -> DataFrame:
        known = lambda c: different.select(F.col("set_id").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("doc_id", "n_shingles", *SKETCH)))
        sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
        apart = sum(F.bit_count(F.col(f"{x}_a").bitwiseXOR(F.col(f"{x}_b"))) for x in SKETCH)
        close = join_spread(join_spread(pairs, known("a"), "a"), known("b"), "b").where((100 + min_pct) * apart <= (100 - min_pct) * sizes)
        close = stored(close.select("a", "b", "doc_id_a", "doc_id_b", sizes.alias("sizes")), "close")
        wanted = stored(close.select(F.col("doc_id_a").alias("doc_id")).union(close.select("doc_id_b")).distinct(), "wanted")
        # 32 bits tell the elements of two sets apart.
        sets = stored(may_match(docs, wanted, "doc_id").join(wanted, "doc_id").mapInPandas(grams, "set_id long, grams array<int>"), "sets")
        side = lambda c: sets.select(F.col("set_id").alias(c), F.col("grams").alias(f"grams_{c}"))
        both = close.join(side("a"), "a").join(side("b"), "b")
        return both.where((100 + min_pct) * F.size(F.array_intersect("grams_a", "grams_b")) >= min_pct * F.col("sizes")).select("a", "b")

    # Each set is compared with the representative that it shares its rarest element with.
    near = followers.where(_may_link("", "rep_", min_pct))
    nearest = near.groupBy(F.col("set_id").alias("a")).agg(F.min_by("rep_set_id", F.struct(F.col("place") + F.col("rep_place"), "rep_set_id")).alias("b"))
    links = stored(verified(stored(nearest, "nearest")), "links")
    groups = stored(connected_components(links), "groups")

    # Members of one list that are still apart: first each is compared with a few others, which
    # joins most of a large group, then all whose components still differ.
    members = followers.select("key", "set_id", "size", "place").union(followers.select("key", "rep_set_id", "rep_size", "rep_place").distinct())
    for few in (True, False):
        placed = join_spread(members, groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        placed = stored(placed, "placed")
        apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
        placed = stored(join_spread(placed, apart, "key"), "apart")
        chosen = placed
        if few:
            slot = F.pmod(F.xxhash64("set_id"), F.lit(OTHERS_FIRST)).alias("slot")
            chosen = placed.groupBy("key", slot).agg(F.min(F.struct("set_id", "size", "place", "component")).alias("one")).select("key", "one.*")
        side = lambda p, df: df.select("key", *(F.col(c).alias(f"{p}{c}") for c in ("set_id", "size", "place", "component")))
        across = side("a_", placed).join(side("b_", chosen), "key").where("a_component != b_component" if few else "a_component < b_component")
        ends = F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b")
        across = across.where(_may_link("a_", "b_", min_pct)).select(*ends).distinct()
        pairs = stored(across if few else across.join(pairs, ["a", "b"], "left_anti"), "pairs")
        links = stored(links.union(verified(pairs)), "links")
        groups = connected_components(links)
        members = placed.drop("component")
    groups = groups.withColumnsRenamed({"node": "set_id"})

    named = first_docs.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = join_spread(named.drop("doc_id"), smallest, "component").select("set_id", "component_id")
    return join_spread(signed.drop(*SKETCH), names, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, ngram: int = NGRAM, min_pct: int = MIN_PCT) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id."""
    kept = link_components(docs, ngram, min_pct).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
