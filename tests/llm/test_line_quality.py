"""Document counts against plain Python, and line rules on lines made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from armscope.llm.line_quality import clean_lines, judge_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeat = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat), failed)


def test_counts(spark):
    rng = random.Random(2)
    words = ["a", "bé", "🙂", "c#", "d|", "\xa0", "e<f>"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a b c a b c", "x x x x x x", "a\n\na\r\na\n", "z " * 70000]
    texts += ["".join(w + rng.choice([" ", "\n", "\t ", "  ", "\x0b"]) for w in rng.choices(words[: rng.randint(2, 47)], k=rng.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: tuple(r)[1:7] for r in judge_documents(docs).collect()}
    assert rows == {i: expected(t) for i, t in enumerate(texts)}
    assert judge_documents(docs.limit(0)).count() == 0


def test_line_rules(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    cases = {
        prose: True,
        prose + "\nHome | News | Sport | About | Contact": True,
        "\n".join(f"link{i} | menu{i} | item{i} | more{i} | tail{i}" for i in range(30)): False,
        " ".join(f"W{i}***" for i in range(80)): False,
        " ".join(f"BUY{i}!!" for i in range(80)): False,
        "\n".join(f"button {i}" for i in range(60)): False,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.kept for r in judge_documents(docs).orderBy("doc_id").collect()] == list(cases.values())
    cleaned = [r[0] for r in docs.orderBy("doc_id").select(clean_lines(F.col("text"))).collect()]
    assert cleaned[1] == prose and cleaned[2] == ""
