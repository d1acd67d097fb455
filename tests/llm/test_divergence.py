"""Divergences must equal a direct computation with Python's integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from armscope.llm.divergence import share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(counter):
            total = sum(counter[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // total for t in kept}

        all_shares, of = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in of.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in of.items() if other != source]
            terms = [(all_shares[t] - p[t], t) for t in kept if groups[source][t] and p[t] > all_shares[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def documents(seed):
    rng = random.Random(seed)
    words = [a + b for a in ("Ab", "ñu", "xo", "日", "QI") for b in ("", "a", "E", "iz", "ük", "tt", "oo", "sä", "vv", "pl", "rm", "ns", "cd")]
    docs = []
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None, "rare"]), rng.choice(["s1", "s1", "s1", "s2", "", None, "ß"])
        docs.append((" ".join(rng.choices(words, k=rng.randint(0, 25))) + rng.choice(["", ".", "9x", "\n"]), lang, source))
    return docs + [(None, "en", "silent"), ("", "lone", "only"), ("word", "two", "a"), ("word", "two", "b"), ("ab " * 9000, "en", "long")] + docs[:5]


@pytest.mark.parametrize("entries, cells", [(1_000_000, 1_000_000), (20, 40)])
def test_equals_direct_computation(spark, entries, cells):
    docs = documents(entries)
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int").repartition(4)
    out = source_divergence(table, 12, entries, cells)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, out.collect())) == expected(docs, 12)


def test_shares_are_exact_for_large_counts():
    rng = random.Random(4)
    totals = [rng.randint(1, 10 ** rng.randint(1, 15)) for _ in range(500)]
    counts = [rng.randint(0, t) for t in totals]
    found = share(np.array(counts), np.array(totals), 7)
    assert found.tolist() == [1 + 10**9 * (c + 5) // (t + 35) for c, t in zip(counts, totals)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).collect() == []
