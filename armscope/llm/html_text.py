"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes its sequence of leaf blocks, each with the path of tags, classes and ids above
it and its words. A bidirectional LSTM, written and trained in numpy, reads the whole
sequence both ways and decides for every block whether it belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.hashing import hash_words, mixed

SAMPLE_PAGES = 300
PATH_BUCKETS = 256
WORD_SIZE = 8
HIDDEN = 16
INPUT = PATH_BUCKETS + WORD_SIZE + 2
UNREAD = {"script", "style", "template", "noscript", "svg", "iframe", "object", "textarea", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An open element of these ends where the next of its kind, or any block in the case of p, begins.
ENDED_BY_NEXT = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
# Names of tags, classes and ids around text that is, or is not, part of the article.
ARTICLE = [["article"], ["main"], ["div", "content"], ["div", "post"], ["div", "entry"], ["section", "story"], ["div"], []]
OTHER = [
    ["nav"], ["header"], ["footer"], ["aside"], ["form"], ["title"], ["button"], ["div", "menu"], ["ul", "nav"], ["div", "breadcrumb"],
    ["div", "header"], ["div", "footer"], ["div", "sidebar"], ["div", "ad"], ["div", "ads"], ["div", "advert"], ["div", "advertisement"],
    ["div", "banner"], ["div", "promo"], ["div", "sponsored"], ["div", "notice"], ["div", "cookie"], ["div", "consent"], ["div", "popup"],
    ["div", "newsletter"], ["div", "subscribe"], ["div", "share"], ["div", "social"], ["div", "related"], ["div", "comments"],
    ["section", "comments"], ["div", "comment"], ["ol", "comment", "list"], ["div", "reply"], ["div", "disqus"], ["div", "login"],
]
_OTHER_NAMES = {name for names in OTHER for name in names} - {"div", "ul", "ol", "section", "list"}


class _Blocks(HTMLParser):
    """Collects (path names, text) of each leaf block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.unread = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(dict.fromkeys(name for _, names in self.open for name in names)), text))
        self.parts = []

    def _pop(self, tag: str) -> None:
        while self.open:
            name, _ = self.open.pop()
            self.unread -= name in UNREAD
            if name == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            above = [name for name, _ in self.open]
            for ended in {tag} & ENDED_BY_NEXT | {"p"}:
                # Only within the nearest element that may hold blocks of its own.
                last = next((i for i in range(len(above) - 1, -1, -1) if above[i] not in INLINE), -1)
                if last >= 0 and above[last] == ended:
                    self._pop(ended)
                    above = [name for name, _ in self.open]
        if tag not in VOID:
            named = [v for k, v in attrs if k in ("class", "id", "role") and v]
            words = re.findall(r"[a-z]+", " ".join(named).lower()) if named else []
            self.open.append((tag, (tag, *words[:12])))
            self.unread += tag in UNREAD

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if any(name == tag for name, _ in self.open):
            self._pop(tag)

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(path names, text) of each block, in page order, white space folded."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def _bucket(name: str) -> int:
    return int(mixed(np.array([int.from_bytes(name.encode()[:8], "little") + len(name)], dtype=np.uint64))[0] % PATH_BUCKETS)


_VECTORS = np.random.default_rng(8).normal(0, 1, (1024, WORD_SIZE)).astype(np.float32)


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        weights = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"out": weights(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"x{way}": 0.3 * weights(INPUT, 4 * HIDDEN) * INPUT**0.5 / 4, f"h{way}": weights(HIDDEN, 4 * HIDDEN), f"b{way}": np.zeros(4 * HIDDEN, np.float32)}
        self.buckets: dict[str, int] = {}

    def inputs(self, blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        """Tag-path and hashed-word vector of each block of a page."""
        x = np.zeros((len(blocks), INPUT), dtype=np.float32)
        for i, (path, text) in enumerate(blocks):
            for name in path:
                if name not in self.buckets:
                    self.buckets[name] = _bucket(name)
                x[i, self.buckets[name]] = 1
            x[i, -1] = np.log1p(len(text)) / 5
            x[i, -2] = text[-1] in ".!?…"
        hashes, _, _, bounds = hash_words([text for _, text in blocks])
        if len(hashes):
            sums = np.add.reduceat(_VECTORS[(hashes % np.uint64(1024)).astype(np.int64)], bounds[:-1])
            x[:, PATH_BUCKETS : PATH_BUCKETS + WORD_SIZE] = sums / np.sqrt(np.diff(bounds))[:, None] / 4
        return x

    def _run(self, x: np.ndarray, way: str):
        """Hidden states (steps, pages, HIDDEN) and what the backward pass needs."""
        w = self.weights
        drive = (x.reshape(-1, INPUT) @ w[f"x{way}"] + w[f"b{way}"]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = [], []
        for step in drive:
            z = step + h @ w[f"h{way}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states.append(h)
            kept.append((i, f, o, g, squashed, *before))
        return np.stack(states), kept

    def _learn(self, x: np.ndarray, way: str, kept: list, slope: np.ndarray, out: dict) -> None:
        w = self.weights[f"h{way}"]
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        out[f"h{way}"] = np.zeros_like(w)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, squashed, h, c = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
            out[f"h{way}"] += h.T @ dz[t]
            dh, dc = dz[t] @ w.T, dc * f
        out[f"x{way}"] = x.reshape(-1, INPUT).T @ dz.reshape(-1, 4 * HIDDEN)
        out[f"b{way}"] = dz.sum(axis=(0, 1))

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, and the order that turns each round in place."""
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), INPUT), np.float32)
        turned = np.tile(np.arange(steps)[:, None], len(pages))
        for k, page in enumerate(pages):
            x[: len(page), k] = page
            turned[: len(page), k] = np.arange(len(page))[::-1]
        return x, turned

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Log-odds that each block is part of the article."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        while order:
            width = max(1, min(len(order), 40_000 // len(pages[order[-1]])))
            batch, order = order[-width:], order[:-width]
            score, _ = self._forward([pages[k] for k in batch])
            for j, k in enumerate(batch):
                out[k] = score[: len(pages[k]), j]
        return out

    def _forward(self, pages: list[np.ndarray]):
        x, turned = self._padded(pages)
        column = np.arange(len(pages))
        there, kept_there = self._run(x, "f")
        back, kept_back = self._run(x[turned, column], "b")
        both = np.concatenate((there, back[turned, column]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (x, turned, column, kept_there, kept_back, both)

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 24, seed: int = 2) -> None:
        """Adam over batches of pages, on the mean log-loss of their blocks."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for round_ in range(rounds):
            rate = 0.01 * (1 - round_ / rounds)
            # Pages of similar length share a batch.
            order = sorted(range(len(pages)), key=lambda k: len(pages[k]) * rng.uniform(0.8, 1.25))
            batches = [order[i : i + batch] for i in range(0, len(order), batch)]
            for chosen in (batches[i] for i in rng.permutation(len(batches))):
                score, (x, turned, column, kept_there, kept_back, both) = self._forward([pages[k] for k in chosen])
                error = np.zeros_like(score)
                for j, k in enumerate(chosen):
                    n = len(pages[k])
                    error[:n, j] = 1 / (1 + np.exp(-np.clip(score[:n, j], -30, 30))) - labels[k]
                error /= max(1, sum(len(pages[k]) for k in chosen))
                slopes = {"out": np.einsum("tb,tbh->h", error, both), "bias": error.sum(keepdims=True)[0]}
                above = error[:, :, None] * self.weights["out"]
                self._learn(x, "f", kept_there, above[:, :, :HIDDEN], slopes)
                self._learn(x[turned, column], "b", kept_back, above[:, :, HIDDEN:][turned, column], slopes)
                step += 1
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    fitted = mean[name] / (1 - 0.9**step), square[name] / (1 - 0.99**step)
                    self.weights[name] = (self.weights[name] - rate * fitted[0] / (np.sqrt(fitted[1]) + 1e-7)).astype(np.float32)


def training_pages(sample: list[list[tuple[tuple[str, ...], str]]], seed: int = 3):
    """Pages with labelled blocks, made of real ones.

    In a real page, blocks under ``article`` or ``main`` and under none of the names of page
    furniture are the article. Each page also appears with its article in another container,
    and with sections of furniture that hold ordinary prose added around and inside it.
    """
    rng = np.random.default_rng(seed)
    pages, labels = [], []
    prose = [text for blocks in sample for path, text in blocks if "article" in path or "main" in path] or ["text"]
    for blocks in sample:
        real = [bool({"article", "main"} & {*path}) and not _OTHER_NAMES & {*path} for path, _ in blocks]
        if not any(real):
            continue
        pages.append(blocks)
        labels.append(real)
        for _ in range(5):
            container = tuple(ARTICLE[rng.integers(len(ARTICLE))])
            made, truth = [], []

            def furniture(inside: tuple[str, ...]):
                names = OTHER[rng.integers(len(OTHER))]
                for _ in range(rng.integers(1, 5)):
                    made.append((("html", "body", *inside, *names, *(["p"] if rng.random() < 0.6 else [])), prose[rng.integers(len(prose))]))
                    truth.append(False)

            for (path, text), is_text in zip(blocks, real):
                if rng.random() < 0.08:
                    furniture(container if is_text else ())
                if rng.random() < 0.3:
                    text = " ".join(text.split()[: rng.integers(1, 9)])
                made.append((tuple(n for n in path if n not in ("article", "main")) + container if is_text else path, text))
                truth.append(is_text)
            furniture(container if rng.random() < 0.5 else ())
            pages.append(made)
            labels.append(truth)
    return pages, [np.array(truth, dtype=np.float32) for truth in labels]


def fit_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Trains on at most ``sample_pages`` pages, chosen by a hash of their id."""
    usable = pages.where("length(html) between 1 and 20000")
    chosen = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = usable.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id").collect()
    made, labels = training_pages([page_blocks(row.html) for row in sample])
    labeller = BlockLabeller()
    if made:
        labeller.train([labeller.inputs(blocks) for blocks in made], labels)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """(page_id, url, text, n_chars): the article of each page, one row per page.

    Blocks that the labeller takes for the article are joined by one space in page order. A
    null or textless page gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                blocks = [page_blocks(html) for html in part["html"]]
                scores = shared.value.scores([shared.value.inputs(b) for b in blocks])
                texts = [" ".join(text for (_, text), s in zip(b, score) if s > 0) for b, score in zip(blocks, scores)]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")
