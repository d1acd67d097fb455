"""Passages pasted into made-up documents must be found, and nothing else."""

import random

from armscope.llm import passages, set_join
from armscope.llm.components import join_spread, stored
from armscope.llm.passages import remove_passages, repeated_passages, tune_bands, units


def prose(rng, n_words, ends=True):
    words = []
    while len(words) < n_words:
        n = rng.choice([1, 3, 7, 9, 12, 18])
        words += [rng.choice("bcdfgl") + rng.choice("aeiou") + str(rng.randint(0, 999)) for _ in range(n)]
        words[-1] += "." if ends else ""
    return words[:n_words]


def test_exact_passages_anywhere(spark):
    """Fifty words are found wherever they are pasted, with or without sentence ends."""
    rng = random.Random(8)
    passages = [prose(rng, 50, ends=k % 2 == 0) for k in range(10)]
    docs = []
    for i in range(60):
        words = prose(rng, rng.randint(60, 300), ends=i % 3 > 0)
        at = rng.randint(0, len(words))
        if i % 2 == 0:
            words[at:at] = passages[i // 2 % 10]
        docs.append((i, " ".join(words[:at]) + rng.choice([" ", "\n"]) + " ".join(words[at:]), "k"))
    docs += [(70, None, "k"), (71, "", "k"), (72, "short.", "k"), (73, "é " * 30 + "end.", "k"), (74, "é " * 30 + "end.", "k")]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    rows = repeated_passages(table).collect()
    assert {r.doc_id for r in rows} == {*range(20, 60, 2), 74}
    text = dict((d[0], d[1]) for d in docs)
    for r in rows:
        found = text[r.doc_id].encode()[r.start_byte : r.end_byte].decode().split()
        assert len(found) == r.n_words >= 30
        if r.doc_id < 70:
            assert r.kept_doc_id == r.doc_id % 20 and " ".join(found) in " ".join(passages[r.doc_id // 2 % 10])
    cleaned = {r.doc_id: r.text for r in remove_passages(table, repeated_passages(table)).collect()}
    assert len(cleaned) == len(docs) and cleaned[70] is None and cleaned[0] == text[0] and cleaned[74] == ""
    assert repeated_passages(table.limit(0)).count() == 0


def test_near_copies_of_paragraphs_match_a_direct_search(spark):
    """Edited paragraphs, compared with all pairs; each family also shares its first words."""
    rng = random.Random(3)
    docs, paragraphs = [], {}
    for family in range(30):
        base = prose(rng, 80)
        for variant in range(6):
            words = list(base)
            for _ in range(rng.choice([1, 2, 4, 9]) if variant else 0):
                words[rng.randrange(12, 80)] = f"edit{rng.randint(0, 10**6)}"
            paragraphs[len(docs)] = {tuple(words[i : i + 5]) for i in range(76)}
            docs.append((len(docs), " ".join(prose(rng, 40)) + "\n" + " ".join(words) + "\n" + " ".join(prose(rng, 10))))
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    wanted = {b for b in paragraphs if any(alike(paragraphs[a], paragraphs[b]) for a in range(b // 6 * 6, b))}
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(wanted) > 30 and len(found & wanted) >= 0.95 * len(wanted)


def test_many_unlike_variants_of_one_paragraph(spark, monkeypatch):
    """Variants that share most band keys, but few of them alike, aren't compared in all pairs."""
    rng = random.Random(12)
    base, variants = prose(rng, 90), 300
    docs = [(i, " ".join(f"own{i}x{k}" if k % 18 == i % 18 else w for k, w in enumerate(base))) for i in range(variants)]
    docs.append((variants, docs[7][1].replace(base[-1], "changed")))
    compared = []

    def counted(df, purpose):
        table = stored(df, purpose)
        if purpose in ("nearest", "pairs"):
            compared.append(table.count())
        return table

    monkeypatch.setattr(set_join, "stored", counted)
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept_doc_id) for r in rows if r.n_words == 90] == [(variants, 7)]
    assert 0 < sum(compared) < 5 * variants


def test_only_paragraphs_that_may_have_a_near_copy_are_moved(spark, monkeypatch):
    """Two hundred unrelated documents and one edited copy: the others' keys stay out of the join."""
    rng = random.Random(15)
    docs = [(i, " ".join(prose(rng, 80))) for i in range(200)]
    docs.append((200, docs[7][1].rsplit(" ", 1)[0] + " changed"))
    moved = []

    def counted(left, right, key, how="inner"):
        if key == "key":
            moved.append(left.count())
        return join_spread(left, right, key, how)

    monkeypatch.setattr(passages, "join_spread", counted)
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_words, r.kept_doc_id) for r in rows] == [(200, 80, 7)]
    assert len(moved) == 1 and 2 <= moved[0] <= 40


def test_one_changed_word_in_a_paragraph(spark):
    rng = random.Random(4)
    words = prose(rng, 60)
    edited = words[:29] + ["changed"] + words[30:]
    rows = repeated_passages(spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_words, r.kept_doc_id) for r in rows] == [(2, 60, 1)]


def test_very_long_and_repetitive_texts(spark):
    rng = random.Random(6)
    long = " ".join(prose(rng, 200_000, ends=False))
    table = spark.createDataFrame([(1, long), (2, "x " + long), (3, "same " * 5000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages(table).collect()}
    assert rows.keys() == {2, 3} and rows[2].n_words > 199_900
    assert rows[3].kept_doc_id == 3 and rows[3].start_byte > 0


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.9):
        bands, rows = tune_bands(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99


def test_units_do_not_depend_on_neighbouring_texts():
    rng = random.Random(1)
    texts = [" ".join(prose(rng, n)) for n in (80, 10, 200, 29, 31)]
    together = units(texts)
    for i, text in enumerate(texts):
        alone = units([text])
        assert list(together["content"][together["text"] == i]) == list(alone["content"])
