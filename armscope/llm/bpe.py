"""Byte-level BPE encoding and decoding.

A pre-token is merged with a priority queue of merge ranks over a doubly linked list of
symbols. A queue entry whose pair has changed since it was pushed is stale and skipped, so a
pre-token of n bytes takes O(n log n) steps however long it is. Decoding concatenates the
vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.hashing import portions

# How byte-level vocabularies split a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens whose ids a worker remembers: about 20 MB for each 100,000.
MEMO_ENTRIES = 100_000
MEMO_CHARS = 32


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in plain else spare))
        spare += byte not in plain
    return letters


class _Memo(dict):
    """Packed ids of pre-tokens; computes what is missing and keeps the short ones.

    When half of the entries are used, they become the older half and replace the one before;
    what is met again moves back. So frequent pre-tokens stay however many rare ones pass.
    """

    def __init__(self, encode, entries: int):
        self.encode, self.half, self.older = encode, max(1, entries // 2), {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or self.encode(word.encode("utf-8", "replace"))
        if len(word) <= MEMO_CHARS:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed


class BytePairCodec:
    """Encoder and decoder of one vocabulary; can be sent to executors.

    ``memo_entries`` pre-tokens are remembered with their ids: more take memory and save time.
    """

    def __init__(self, tokens: list[bytes], merges: dict[int, tuple[int, int]], specials: dict[str, int], memo_entries: int = MEMO_ENTRIES):
        self.tokens, self.merges, self.specials, self.memo_entries = tokens, merges, specials, memo_entries
        self._prepare()

    @classmethod
    def from_file(cls, path: str, memo_entries: int = MEMO_ENTRIES) -> BytePairCodec:
        """Reads a tokenizer file (JSON with ``model.vocab`` and ``model.merges``)."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, added = spec["model"]["vocab"], spec["added_tokens"]
        to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
        for text, token in vocab.items():
            tokens[token] = bytes(to_byte[letter] for letter in text)
        for special in added:
            tokens[special["id"]] = special["content"].encode()
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        return cls(tokens, merges, {t["content"]: t["id"] for t in added}, memo_entries)

    def _prepare(self) -> None:
        single = {token: i for i, token in enumerate(self.tokens) if len(token) == 1}
        self._byte_ids = [single[bytes([b])] for b in range(256)]
        self._split = regex.compile(PRE_TOKENS).findall
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split if self.specials else None
        self._memo = _Memo(self._merge, self.memo_entries)

    def __getstate__(self):
        return self.tokens, self.merges, self.specials, self.memo_entries

    def __setstate__(self, state):
        self.tokens, self.merges, self.specials, self.memo_entries = state
        self._prepare()

    @staticmethod
    def _pack(*ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, word: bytes) -> bytes:
        """Little-endian 32-bit ids of one pre-token."""
        ids = [self._byte_ids[b] for b in word]
        n, merges = len(ids), self.merges
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get(ids[i] << 32 | ids[i + 1]):
                queue.append(found[0] * n + i)  # lowest rank first, then leftmost
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = following[i]
            if ids[i] < 0 or j >= n:
                continue
            found = merges.get(ids[i] << 32 | ids[j])
            if not found or found[0] != rank:
                continue  # stale: one side has been merged since
            ids[i], ids[j] = found[1], -1
            k = following[i] = following[j]
            if k < n:
                previous[k] = i
                if found := merges.get(ids[i] << 32 | ids[k]):
                    heapq.heappush(queue, found[0] * n + i)
            h = previous[i]
            if h >= 0 and (found := merges.get(ids[h] << 32 | ids[i])):
                heapq.heappush(queue, found[0] * n + h)
        return self._pack(*[i for i in ids if i >= 0])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it get their own id."""
        if not text:
            return np.empty(0, dtype="<u4")
        parts = self._special_split(text) if self._special_split else [text]
        packed = []
        for part in parts:
            if part in self.specials:
                packed.append(self._pack(self.specials[part]))
            else:
                packed += map(self._memo.__getitem__, self._split(part))
        return np.frombuffer(b"".join(packed), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, codec: BytePairCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as (id, token_ids array<int>): one row per document; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            ids = [shared.value.encode(text).astype("int32") for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "token_ids": ids})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, codec: BytePairCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes each document and digests both results.

    Returns (id, n_tokens, ids_sha256, decoded_sha256): the ids as little-endian unsigned
    32-bit integers, the decoded text as UTF-8. A null text counts as empty. Only digests
    leave the task, so a very long text costs no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                ids = codec.encode(text)
                decoded = codec.decode(ids).encode("utf-8")
                out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, digests, texts = zip(*out) if out else ((), (), ())
            yield pd.DataFrame({"id": batch["id"], "n_tokens": counts, "ids_sha256": digests, "decoded_sha256": texts})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)
