"""Window hits must equal those of a direct search over word lists. All texts are made up."""

import hashlib
import random
import re

import armscope.llm.decontaminate as decontaminate
from armscope.llm.decontaminate import contamination_report, drop_contaminated, find_contamination, original_spans


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    w = words(text)
    hit, found = set(), set()
    for item, t in items:
        q = words(t)
        for i in range(max(1, len(q) - 12) if q else 0):
            part = q[i : i + 13]
            for at in range(len(w) - len(part) + 1):
                if w[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    ids = ",".join(sorted(found))
    return len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)


def made_rows():
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(["the", "Of", "été", "a1", "x-y", "B.", "東京"], k=n))
    items = [(i, text(rng.choice([3, 8, 13, 14, 30]))) for i in range(30)] + [(30, None), (None, "the of"), (31, ""), (32, "... !"), (3, "extra words of item three")]
    docs = [(i, text(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "") + "! " + text(rng.randint(0, 900))) for i in range(60)]
    return items, docs + [(60, None), (61, ""), (62, "?!"), (63, "the" * 50000)]


def test_equals_direct_search(spark, monkeypatch):
    items, docs = made_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, items string")
    want = {i: expected(t, [x for x in items if x[0] is not None]) for i, t in docs}
    for block in (decontaminate.BLOCK_BYTES, 300):  # one automaton, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        assert {r.doc_id: tuple(r)[1:] for r in contamination_report(table, benchmark).collect()} == want
        kept = {r.doc_id for r in drop_contaminated(table, benchmark).collect()}
        assert kept == {i for i, w in want.items() if not w[-1]}


def test_spans_point_into_the_original(spark):
    text = "É! Not this; The QUICK,brown fox -- été."
    assert [text[a:b] for a, b in original_spans(text, [(3, 6)])] == ["The QUICK,brown"]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "the quick brown?")], "item_id long, text string")
    (row,) = find_contamination(docs, benchmark).collect()
    assert [text[s.start : s.end] for s in row.spans] == ["The QUICK,brown"] and row["items"] == ["7"]
    assert find_contamination(docs, benchmark.limit(0)).first().spans == []
