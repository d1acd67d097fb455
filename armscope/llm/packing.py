"""Documents packed into training sequences of fixed length with little padding.

Every document's tokens are cut into pieces of at most a sequence's length. Which lengths share
a sequence is a cutting-stock problem over the histogram of piece lengths: a linear program whose
columns, the patterns, are generated as needed by a knapsack over its prices. Each pattern is
repeated a whole number of times and handed to the pieces by their rank among those of their
length. The few pieces that rounding leaves over are joined and cut at sequence ends.

Tokens are written once and stay where they are; the packing is an index of their pieces.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from armscope.llm.components import stored
from armscope.llm.hashing import portions
from armscope.llm.ranking import numbered

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Lengths are told apart in steps of a 512th of a sequence, so the program has 512 rows at most.
STEPS = 512
MEMO_ENTRIES = 1_000_000
MEMO_CHARS = 32
# Runs of Latin letters, unless an accent or another letter may follow, and what else stands
# between white space.
_PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])|[^ \t-\r]+").findall
_PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+").fullmatch
# Letters that may change together with their neighbours; Latin ones and typographic marks don't.
_COMPOSING = re.compile(r"[^\x00-\u02ff\u2000-\u206f]").search
NEAR_OPTIMAL = 1e-4  # how far the number of sequences may lie above the program's lower bound
MOST_ROUNDS = 2_000


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of whole texts by a vocabulary that never joins characters across white space.

    Words between ASCII white space are encoded by the tokenizers library and remembered; so that
    fewer differ, what follows a word's letters is set apart and Latin texts are put in lower case,
    as the vocabulary does anyway. Words of such letters alone need no more of that and go straight
    to the vocabulary's merges.
    """

    def __init__(self, definition: str, end_token: int = END_TOKEN):
        self.definition, self.end_token = definition, end_token
        self._start()

    @classmethod
    def from_file(cls, path: str, end_token: int = END_TOKEN) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_token)

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self._library = Tokenizer.from_str(self.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._merges = Tokenizer(self._library.model)
        self._merges.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}

    def __getstate__(self):
        return self.definition, self.end_token

    def __setstate__(self, state):
        self.definition, self.end_token = state
        self._start()

    @staticmethod
    def _words(text: str | None) -> list[str]:
        text = text or ""
        if "<|" not in text and not _COMPOSING(text):  # the names of special tokens keep their case
            text = text.lower()
        return _PIECES(text)

    def encode(self, texts) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, with the end token last."""
        words, known = [self._words(text) for text in texts], self._known
        if len(known) > MEMO_ENTRIES:
            known.clear()
        missing = set(chain.from_iterable(words)).difference(known)
        plain = [w for w in missing if _PLAIN_WORD(w)]
        for library, some in ((self._merges, plain), (self._library, list(missing.difference(plain)))):
            encoded = library.encode_batch_fast(some, add_special_tokens=False)
            known.update((w, pack_ids(e.ids)) for w, e in zip(some, encoded))
        end = pack_ids([self.end_token])
        out = [b"".join([*map(known.__getitem__, text), end]) for text in words]
        for word in missing:
            if len(word) > MEMO_CHARS:
                del known[word]
        return out


def valuable_patterns(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The value of the best multiset of items of length 1, 2, 3... that fits, and for each item
    with a price the best multiset that holds it, one a row."""
    sizes = np.flatnonzero(prices > 0) + 1
    gains = prices[sizes - 1]
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        worth = gains[: fitting[room]] + value[room - sizes[: fitting[room]]]
        best = worth.argmax() if len(worth) else 0
        if len(worth) and worth[best] > value[room - 1]:
            value[room], last[room] = worth[best], sizes[best]
        else:
            value[room] = value[room - 1]
    patterns = np.zeros((len(sizes), len(prices)), np.int64)
    for row, size in enumerate(sizes):
        patterns[row, size - 1], room = 1, capacity - size
        while room:
            if last[room]:
                patterns[row, last[room] - 1] += 1
            room -= max(1, last[room])
    return value[capacity], patterns


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(pattern, repeats): how many items of each length 1 to ``len(demand)`` share a sequence
    of that many steps, never more in total than there are.

    Solves the linear program by column generation and rounds down; what a few further repeats
    can still fill is added.
    """
    capacity, rows = len(demand), np.flatnonzero(demand)
    if not len(rows):
        return []
    wanted = demand[rows].astype(float)
    # The first basis fills sequences with the longest items at hand. Each pattern is repeated
    # until an item runs out, so there are as many patterns as items, and they are independent.
    patterns, left = np.zeros((capacity, len(rows)), np.int64), wanted.copy()
    for column in range(len(rows)):
        room = capacity
        for at in np.flatnonzero(left)[::-1]:
            patterns[rows[at], column], room = divmod(room, rows[at] + 1)
        ratio = np.where(patterns[rows, column] > 0, left / np.maximum(patterns[rows, column], 1), np.inf)
        gone = int(ratio.argmin())
        left = np.maximum(left - ratio[gone] * patterns[rows, column], 1e-9 * (left > 0))
        left[gone] = 0
    held = np.linalg.inv(patterns[rows])
    amounts = np.maximum(held @ wanted, 0)
    prices = np.zeros(capacity)
    for _ in range(MOST_ROUNDS):
        prices[rows] = held.sum(axis=0)
        value, offered = valuable_patterns(prices, capacity)
        if value <= 1 + NEAR_OPTIMAL:
            break
        for _ in range(len(rows)):  # patterns enter the basis while one of them is worth more than a sequence
            worth = offered[:, rows] @ held.sum(axis=0)
            best = int(worth.argmax())
            if worth[best] <= 1 + NEAR_OPTIMAL:
                break
            step = held @ offered[best, rows]
            steps = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
            leaving = int(steps.argmin())
            row = held[leaving] / step[leaving]
            held -= np.outer(step, row)
            held[leaving] = row
            amounts = np.maximum(held @ wanted, 0)
            patterns[:, leaving] = offered[best]
    left, used = demand.astype(np.int64).copy(), []
    for at in np.argsort(-(amounts % 1), kind="stable"):
        used.append([patterns[:, at], int(amounts[at])])
        left -= patterns[:, at] * used[-1][1]
    for entry in used:  # rounding errors of very large demands, then what still fits
        while (left < 0).any() and entry[1] and (entry[0][left < 0] > 0).any():
            entry[1] -= 1
            left += entry[0]
    for entry in used:
        more = int((left[entry[0] > 0] // entry[0][entry[0] > 0]).min())
        entry[1] += more
        left -= entry[0] * more
    return [(pattern, repeats) for pattern, repeats in used if repeats]


class Slots:
    """Where the pieces of each length go: slots of a length are numbered through all patterns."""

    def __init__(self, patterns: list[tuple[np.ndarray, int]], steps: int):
        self.sequences = sum(repeats for _, repeats in patterns)
        self.of_length = []
        first = np.cumsum([0, *(repeats for _, repeats in patterns)])
        for length in range(steps):
            runs = [(first[p], repeats, copy) for p, (pattern, repeats) in enumerate(patterns) for copy in range(pattern[length])]
            starts = np.cumsum([0, *(r[1] for r in runs)])
            self.of_length.append((starts, np.array(runs, np.int64).reshape(-1, 3)))

    def place(self, step: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of the piece with this rank among those of its length, or -1 where no
        slot is left, and its order within the sequence."""
        sequence, order = np.full(len(step), -1, np.int64), np.zeros(len(step), np.int64)
        for length in np.unique(step):
            starts, runs = self.of_length[length - 1]
            rows = np.flatnonzero((step == length) & (rank < starts[-1]))
            run = np.searchsorted(starts, rank[rows], side="right") - 1
            sequence[rows] = runs[run, 0] + rank[rows] - starts[run]
            order[rows] = length * 10_000 + runs[run, 2]
        return sequence, order


def _pieces_crc32(ids: bytes, pieces: Iterator[tuple[int, int]]) -> list[int]:
    return [crc32(ids[4 * start : 4 * (start + length)]) for start, length in pieces]


def tokenize(docs: DataFrame, tokenizer: WordTokenizer, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Writes the tokens of all documents: (doc_id, doc_tokens, ids, checks), the ids as
    little-endian unsigned 32-bit integers, and a CRC-32 for every ``size`` of them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            ids = shared.value.encode(batch["text"])
            checks = [_pieces_crc32(i, ((at, size) for at in range(0, len(i) // 4, size))) for i in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "doc_tokens": [len(i) // 4 for i in ids], "ids": ids, "checks": checks})

    return stored(docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, doc_tokens long, ids binary, checks array<long>"), "tokens")


def pack(tokens: DataFrame, size: int = SEQUENCE_TOKENS, steps: int = STEPS) -> DataFrame:
    """Assigns the documents that ``tokenize`` wrote to sequences of at most ``size`` tokens, a
    multiple of ``steps``.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (of the piece's ids, for whoever reads them), doc_tokens, sequence_id and offset
    within the sequence. Every token lies in one piece, and the pieces of a sequence follow each
    other without a gap. Sequences that fall short of ``size`` are to be padded.
    """
    unit = size // steps
    pieces = tokens.select("doc_id", "doc_tokens", F.posexplode("checks").alias("start", "ids_crc32")).withColumn("start", F.col("start").cast("long") * size)
    pieces = pieces.withColumn("length", F.least(F.lit(size), F.col("doc_tokens") - F.col("start")))
    pieces = pieces.withColumn("step", F.ceil(F.col("length") / unit).cast("int"))
    ranked = numbered(pieces, F.desc("step"), F.asc("doc_id"), F.asc("start"))
    demand = np.zeros(steps, np.int64)
    for row in ranked.groupBy("step").count().collect():  # one row per step
        demand[row.step - 1] = row["count"]
    before = demand[::-1].cumsum()[::-1] - demand  # pieces of longer steps come first
    slots = Slots(cutting_patterns(demand), steps)

    @F.pandas_udf("sequence long, place long")
    def placed(step: pd.Series, position: pd.Series) -> pd.DataFrame:
        step = step.to_numpy()
        sequence, order = slots.place(step, position.to_numpy() - before[step - 1])
        return pd.DataFrame({"sequence": sequence, "place": order})

    dealt = stored(ranked.withColumn("slot", placed("step", "position")), "dealt")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    inside = Window.partitionBy("slot.sequence").orderBy("slot.place").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.where("slot.sequence >= 0").withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).withColumn("sequence_id", F.col("slot.sequence"))
    # Rounding leaves less than one sequence for each step: a bounded number of pieces, joined
    # in one task and cut where sequences end.
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    line = dealt.where("slot.sequence < 0").withColumn("at", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    until = F.col("at") + F.col("length")
    cut = line.withColumn("window", F.explode(F.sequence(F.floor(F.col("at") / size), F.floor((until - 1) / size))))
    low, high = F.greatest("at", F.col("window") * size), F.least(until, (F.col("window") + 1) * size)
    rest = cut.select(
        "doc_id", (F.col("start") + low - F.col("at")).alias("start"), (high - low).alias("length"), (F.col("window") + slots.sequences).alias("sequence_id"), (low % size).alias("offset")
    )
    by_document = stored(rest.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("parts")), "cut")

    @F.pandas_udf("array<long>")
    def checked(ids: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([_pieces_crc32(i, ((p["start"], p["length"]) for p in of)) for i, of in zip(ids, parts)])

    found = tokens.select("doc_id", "doc_tokens", "ids").join(F.broadcast(by_document), "doc_id")
    part = found.withColumn("part", F.explode(F.arrays_zip("parts", checked("ids", "parts").alias("ids_crc32"))))
    rest = part.select("doc_id", "doc_tokens", "part.parts.*", "part.ids_crc32")
    return whole.select(columns).union(rest.select(columns))


def sequences(tokens: DataFrame, pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of every packed sequence, not padded."""
    own = F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    parts = tokens.select("doc_id", "ids").join(pieces, "doc_id").select("sequence_id", F.struct("offset", own.alias("ids")).alias("part"))
    joined = F.aggregate(F.array_sort(F.collect_list("part")), F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: WordTokenizer, size: int = SEQUENCE_TOKENS, steps: int = STEPS) -> DataFrame:
    """Tokenizes and packs all documents; returns the pieces that ``pack`` gives.

    ``docs`` has doc_id (unique, not null) and text; other columns are ignored. Each document ends
    with the end token, which is all that an empty or null text has. Empty ``docs`` give no rows.
    """
    return pack(tokenize(docs, tokenizer, size), size, steps)
