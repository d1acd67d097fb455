"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

Benchmark items (questions and answers) are normalised to words and cut into windows of 13
consecutive words; an item of fewer words is one window. All windows go into one automaton,
and each document's normalised text is scanned once. Hits are mapped back to the document's
words, and on request to code points of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# Benchmark text that one automaton may hold: about 60 bytes of memory a window character.
BLOCK_BYTES = 2_000_000

# ASCII letters and digits form words, A-Z in lower case, as do all other non-ASCII
# characters; everything else is a gap. Works byte by byte, since UTF-8 keeps ASCII apart.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class WindowIndex:
    """The automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        owners: dict[str, set[int]] = {}
        sizes: dict[str, int] = {}
        self.items = [item for item, _ in items]
        for i, (_, text) in enumerate(items):
            words = normalised_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                part = words[at : at + window]
                key = f" {b' '.join(part).decode('latin-1')} "
                owners.setdefault(key, set()).add(i)
                sizes[key] = len(part)
        self.automaton = ahocorasick.Automaton()
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), sizes[key], tuple(ids)))
        self.empty = not owners
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, the word ranges that windows cover (merged, end exclusive), and
        the items they belong to."""
        words = normalised_words(text)
        if self.empty or not words:
            return len(words), [], set()
        line = f" {b' '.join(words).decode('latin-1')} "
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        gaps = None
        for last, (length, size, owners) in self.automaton.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
            first = int(np.searchsorted(gaps, last - length + 1))
            items.update(owners)
            ranges.append((first, first + size))
        return len(words), merged(ranges), {self.items[i] for i in items}


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, word_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges of ``text`` as code-point ranges of the original, end exclusive."""
    data = text.encode("utf-8", "replace")
    inside = np.frombuffer(data.translate(_NORMAL), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edges[::2], edges[1::2]
    place = lambda byte: len(data[:byte].decode("utf-8", "ignore"))
    return [(place(starts[a]), place(ends[b - 1])) for a, b in word_ranges]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).distinct().toLocalIterator():
        if row[0] is None or not row[1]:
            continue
        if block and size + len(row[1]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per document: (id, n_words, word_ranges, items, spans). ``word_ranges``
    are the words inside any window's occurrence, ``spans`` the same places as code points of
    the text, ``items`` the benchmark items found. Null texts and ids of the benchmark are
    ignored; a document without words has no hit. A benchmark too large for one automaton is
    scanned for in blocks, whose hits are then joined per document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    place = "array<struct<start: int, end: int>>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    context = docs.sparkSession.sparkContext
    pairs = lambda ranges: [{"start": int(a), "end": int(b)} for a, b in ranges]

    def scanned(block: list[tuple[str, str]]) -> DataFrame:
        shared = context.broadcast(WindowIndex(block, window))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = [shared.value.scan(text) for text in batch["text"]]
                yield pd.DataFrame(
                    {
                        "id": batch["id"],
                        "n_words": [n for n, _, _ in out],
                        "word_ranges": [pairs(ranges) for _, ranges, _ in out],
                        "items": [sorted(items) for _, _, items in out],
                        "spans": [pairs(original_spans(t, r)) if r else [] for t, (_, r, _) in zip(batch["text"], out)],
                    }
                )

        return rows.mapInPandas(run, f"id {kind}, n_words long, word_ranges {place}, items array<string>, spans {place}")

    parts = [scanned(block) for block in _blocks(benchmark, "item_id", "text")]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part.where(F.size("items") > 0))
        joined = lambda c: _merge_ranges(F.flatten(F.collect_list(c))).alias(c)
        found = found.groupBy("id").agg(
            F.max("n_words").alias("n_words"), joined("word_ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), joined("spans"),
        )
    return found.withColumnRenamed("id", id_col)


def _merge_ranges(ranges):
    """Column of ranges, merged where they touch or overlap."""
    start = lambda r: F.element_at(r, -1)["end"]
    return F.aggregate(
        F.array_sort(ranges),
        F.slice(ranges, 1, 0),
        lambda done, r: F.when((F.size(done) == 0) | (start(done) < r["start"]), F.concat(done, F.array(r))).otherwise(
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(start(done), r["end"]).alias("end"))),
            )
        ),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found with the SHA-256 of
    their sorted, comma-joined ids, and whether it counts as contaminated (hit words are at
    least a twentieth of all)."""
    hit = F.aggregate("word_ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``contamination_report`` calls contaminated; all
    their columns stay as they are."""
    parts = [docs.sparkSession.sparkContext.broadcast(WindowIndex(block)) for block in _blocks(benchmark, "item_id", "text")]

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        def judge(text):
            ranges: list[tuple[int, int]] = []
            for part in parts:
                n_words, found, _ = part.value.scan(text)
                ranges += found
            hit = sum(end - start for start, end in merged(ranges))
            return not hit or 20 * hit < n_words

        return texts.map(judge).astype(bool)

    return docs.where(clean(F.col(text_col)))
