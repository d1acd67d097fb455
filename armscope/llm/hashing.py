"""Word and shingle hashes of many texts at once, as numpy array operations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

SLICE_BYTES = 1 << 18
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_SALTS = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
# What text is normalised to, byte by byte: A-Z in lower case, other ASCII characters outside
# the named ones as gaps, everything beyond ASCII as it is.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
LETTERS_AND_DIGITS = bytes(b if 48 <= b <= 57 else LETTERS[b] for b in range(256))


def portions(batches: Iterator[pd.DataFrame], chars: int = 3_000_000) -> Iterator[pd.DataFrame]:
    """The rows of Arrow batches in parts of about so many characters of ``text``, or one row:
    memory for arrays per word stays the same however long the texts are."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum().to_numpy(dtype=float) // chars
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for start, end in zip(edges[:-1], edges[1:]):
            if end > start:
                yield batch.iloc[start:end].reset_index(drop=True)


def word_lists(text: str | None, normal: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text after normalisation, in lists from about ``size`` characters each, so
    that a very long text never has all its words in memory. A null text has none."""
    at = 0
    while text and at < len(text):
        end = at + size
        while end < len(text) and (text[end] > "\x7f" or normal[ord(text[end])] != 32):
            end += 1
        yield text[at:end].encode("utf-8", "replace").translate(normal).split()
        at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def hash_words(texts, bytes_as: bytes = _LOWER, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (runs of other than ASCII white space) of some texts.

    Returns (hashes, starts, ends, bounds): a hash and a byte range for each word, and the
    index of each text's first word, with the total at the end. Ranges count from the first
    byte of the texts' UTF-8 joined by one line feed. ``lower`` folds A-Z. A null text has no
    words. Works in slices, so memory beyond the text is bounded unless one word is huge.
    """
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    data = b"\n".join(encoded).translate(bytes_as)
    whole = np.frombuffer(data, dtype=np.uint8)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(whole):
        stop = min(at + SLICE_BYTES, len(whole))
        if stop < len(whole):
            gaps = np.flatnonzero(~_IS_WORD[whole[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:  # one word fills the slice: take all of it
                while stop < len(whole) and _IS_WORD[whole[stop]]:
                    stop += 1
        part = whole[at:stop]
        edges = np.flatnonzero(np.diff(_IS_WORD[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        up, down = _powers(max(SLICE_BYTES, len(part)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_SALTS[part] * up[: len(part)], dtype=np.uint64)))
        until = last if prefix is None else np.minimum(last, first + prefix)
        hashes.append(mixed((sums[until] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    starts = join(starts, np.int64)
    offsets = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, of the whole sequence if it has fewer, in order."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return mixed(total)
