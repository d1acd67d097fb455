"""Secrets found by one combined automaton.

Every rule's regex is parsed, compiled by subset construction together with all others into
one deterministic automaton, minimised, and laid out as a transition array over byte
classes. A text is scanned once, byte by byte, for all rules at a time. Where a rule
completes, two small automata of that rule alone, built the same way, give the match's first
and last byte: the reversed one walks left, the forward one right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` ends in a run or an optional part that matches greedily; a
    match counts if it has ``min_length`` characters, and its last run ``min_value`` characters.
    ``cut`` gives how much of a match belongs to the secret, where counting characters in the
    pattern would multiply the automaton's states."""

    kind: str
    pattern: str
    min_length: int = 1
    min_value: int = 1
    cut: Callable[[bytes], int] = len


def _either_case(words: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in words)


BASE_RULES = (
    Rule("assign", "(" + _either_case("password|passwd|secret|token|api_?key") + r""")["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", min_value=6),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24),
)
_KEY_LABEL = r"\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"
# Between the lines of a key: white space, line feeds written as \n, and quotes and signs of source code.
_KEY_GAP = r"""[\x09-\x0d\x20"'+,>#*]|\\[nrt]"""
# Up to the END marker, whatever stands before it. A key that is cut off goes on over headers
# and runs of base64 characters, and is then cut where these stop being lines of a key.
_KEY_BODY = (
    r"((-?-?-?-?[\x00-,.-\xff])*-----END" + _KEY_LABEL
    + f"|(({_KEY_GAP})+[A-Z][A-Za-z-]+:\\x20[\\x20-\\x7e]+)*(({_KEY_GAP})+[A-Za-z0-9+/]+=*)+)?"
)
_KEY_LINES = re.compile(
    rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    + rb"((?:(?:G)++[A-Z][A-Za-z-]++: (?:(?!\\[nr])[\x20-\x7e])++)*+(?:(?:G)++[A-Za-z0-9+/]{16,}+=*+)++(?:(?:G)++[A-Za-z0-9+/]++=++)?)?".replace(b"G", _KEY_GAP.encode())
)


def _key_length(match: bytes) -> int:
    """A whole key, or as much of one without END marker as has lines of 16 characters or more,
    and one last line padded with ``=``."""
    return len(match) if b"-----END" in match else _KEY_LINES.match(match).end()


# Published token formats of common services.
SERVICE_RULES = (
    Rule("private_key", "-----BEGIN" + _KEY_LABEL + _KEY_BODY, cut=_key_length),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("google", "AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
)
DEFAULT_RULES = BASE_RULES + SERVICE_RULES


def parse(pattern: str):
    """The syntax tree of a regex made of literals, ``\\x..`` and other escapes, sets, groups,
    ``|``, ``?``, ``*`` and ``+``: ("set", bytes), ("cat", items), ("alt", items),
    ("opt" | "star" | "plus", item)."""
    at = 0

    def char() -> int:
        nonlocal at
        if pattern[at] != "\\":
            at += 1
            return ord(pattern[at - 1])
        if pattern[at + 1] == "x":
            at += 4
            return int(pattern[at - 2 : at], 16)
        at += 2
        return ord(pattern[at - 1])

    def atom():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            tree = either()
            at += 1
            return tree
        if pattern[at] != "[":
            return "set", frozenset([char()])
        at += 1
        members: set[int] = set()
        while pattern[at] != "]":
            low = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                members.update(range(low, char() + 1))
            else:
                members.add(low)
        at += 1
        return "set", frozenset(members)

    def sequence():
        nonlocal at
        items = []
        while at < len(pattern) and pattern[at] not in "|)":
            item = atom()
            while at < len(pattern) and pattern[at] in "?*+":
                item = {"?": "opt", "*": "star", "+": "plus"}[pattern[at]], item
                at += 1
            items.append(item)
        return "cat", items

    def either():
        nonlocal at
        items = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            items.append(sequence())
        return "alt", items

    return either()


def _reverse(tree):
    kind, body = tree
    if kind == "set":
        return tree
    if kind in ("cat", "alt"):
        return kind, [_reverse(x) for x in (reversed(body) if kind == "cat" else body)]
    return kind, _reverse(body)


def _first_completion(tree):
    """The tree with its last greedy run cut to one byte, and without an optional end: it
    completes as soon as the rule can."""
    kind, body = tree
    if kind == "plus":
        return body
    if kind == "cat":
        while len(body) > 1 and body[-1][0] in ("opt", "star"):
            body = body[:-1]
        return kind, [*body[:-1], _first_completion(body[-1])]
    return (kind, [_first_completion(x) for x in body]) if kind == "alt" else tree


MOST_STATES = 20_000


class Automaton:
    """A minimal deterministic automaton of several patterns. Patterns that need more than
    ``MOST_STATES`` states before minimisation are refused, since subset construction can grow
    exponentially, for instance with repeat counts after an ambiguous part.

    ``table[state + byte_class[byte]]`` is the next state, already multiplied by the number of
    classes; states from ``accepting`` on complete the rules in ``hits[state]``.
    """

    def __init__(self, trees: list, anywhere: bool):
        edges: list[list[tuple[frozenset, int]]] = []
        empty: list[list[int]] = []

        def state() -> int:
            edges.append([])
            empty.append([])
            return len(edges) - 1

        def build(tree, start: int) -> int:
            kind, body = tree
            if kind == "set":
                edges[start].append((body, end := state()))
                return end
            if kind == "cat":
                for item in body:
                    start = build(item, start)
                return start
            end = state()
            if kind == "alt":
                for item in body:
                    empty[start].append(branch := state())
                    empty[build(item, branch)].append(end)
                return end
            empty[start].append(inner := state())
            last = build(body, inner)
            empty[last].append(end)
            if kind in ("star", "plus"):
                empty[last].append(inner)
            if kind in ("star", "opt"):
                empty[start].append(end)
            return end

        root = state()
        finals = {}
        for rule, tree in enumerate(trees):
            empty[root].append(start := state())
            finals[build(tree, start)] = rule
        if anywhere:
            edges[root].append((frozenset(range(256)), root))

        def closure(states) -> frozenset:
            seen, todo = set(states), list(states)
            while todo:
                for s in empty[todo.pop()]:
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(seen)

        sets = {members for outgoing in edges for members, _ in outgoing}
        groups: dict[tuple, int] = {}
        self.byte_class = bytes(groups.setdefault(tuple(b in s for s in sets), len(groups)) for b in range(256))
        sample = {c: b for b, c in reversed(list(enumerate(self.byte_class)))}
        width = len(groups)
        # Subset construction.
        order = [closure([root])]
        index, moves = {order[0]: 0}, []
        for current in order:
            row = []
            for c in range(width):
                target = closure({t for s in current for members, t in edges[s] if sample[c] in members})
                if target not in index:
                    if len(order) >= MOST_STATES:
                        raise ValueError(f"the patterns need more than {MOST_STATES} states")
                    index[target] = len(order)
                    order.append(target)
                row.append(index[target])
            moves.append(row)
        accepts = [tuple(sorted(finals[s] for s in subset if s in finals)) for subset in order]
        # Minimisation: split classes of states until members of a class move alike.
        block = [sorted(set(accepts)).index(a) for a in accepts]
        while True:
            keys: dict[tuple, int] = {}
            finer = [keys.setdefault((block[s], *(block[t] for t in row)), len(keys)) for s, row in enumerate(moves)]
            if len(keys) == len(set(block)):
                break
            block = finer
        # Accepting states go last, so that one comparison finds them.
        first = {}
        for s, b in enumerate(block):
            first.setdefault(b, s)
        ranked = sorted(first, key=lambda b: (bool(accepts[first[b]]), first[b]))
        place = {b: i * width for i, b in enumerate(ranked)}
        self.table = [place[block[t]] for b in ranked for t in moves[first[b]]]
        self.start = place[block[0]]
        self.accepting = next((place[b] for b in ranked if accepts[first[b]]), len(self.table))
        self.hits = {place[b]: accepts[first[b]] for b in ranked if accepts[first[b]]}
        dead = [b for b in ranked if not accepts[first[b]] and all(block[t] == b for t in moves[first[b]])]
        self.dead = place[dead[0]] if dead and not anywhere else -1


class SecretScanner:
    """Finds the leftmost, non-overlapping matches of each rule in whole texts."""

    def __init__(self, rules: tuple[Rule, ...] = DEFAULT_RULES):
        self.rules = rules
        trees = [parse(rule.pattern) for rule in rules]
        # A rule that is a single run (hexadecimal digits) completes at its least length, so
        # that ordinary words don't stop the scan.
        runs = [len(t[1]) == 1 and len(t[1][0][1]) == 1 and t[1][0][1][0][0] == "plus" for t in trees]
        first = [_first_completion(t) for t in trees]
        for i, single in enumerate(runs):
            if single:
                first[i] = "cat", [trees[i][1][0][1][0][1]] * rules[i].min_length
        self.scan = Automaton(first, anywhere=True)
        self.backward = [Automaton([_reverse(t)], anywhere=False) for t in first]
        self.forward = [Automaton([t], anywhere=False) for t in trees]

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) of every secret, in code points, by start and then rule order."""
        if not text:
            return []
        data = text.encode("utf-8", "replace")
        table, accepting, state = self.scan.table, self.scan.accepting, self.scan.start
        found = []
        done = [0] * len(self.rules)  # first byte after each rule's last match
        for at, c in enumerate(data.translate(self.scan.byte_class)):
            state = table[state + c]
            if state >= accepting:
                for r in self.scan.hits[state]:
                    if at >= done[r]:
                        self._resolve(r, data, at + 1, done, found)
        found.sort()
        if not text.isascii():
            place = at = 0
            marks = {}
            for b in sorted({b for start, end, _ in found for b in (start, end)}):
                place, at = place + len(data[at:b].decode("utf-8")), b
                marks[b] = place
            found = [(marks[start], marks[end], r) for start, end, r in found]
        return [(start, end, self.rules[r].kind) for start, end, r in found]

    def _resolve(self, r: int, data: bytes, end: int, done: list[int], found: list) -> None:
        rule, back, ahead = self.rules[r], self.backward[r], self.forward[r]
        start, best = end, None
        state = back.start
        while start > done[r]:  # the farthest start from which the rule completes here
            state = back.table[state + back.byte_class[data[start - 1]]]
            if state == back.dead:
                break
            start -= 1
            if state >= back.accepting:
                best = start
        if best is None:
            return  # it would begin inside the rule's last match
        state, start, stop, value = ahead.start, best, best, 0
        for at in range(start, len(data)):
            state = ahead.table[state + ahead.byte_class[data[at]]]
            if state == ahead.dead:
                break
            if state >= ahead.accepting:
                value, stop = value or at, at + 1
        stop = start + rule.cut(data[start:stop])
        done[r] = stop
        if stop - start >= rule.min_length and stop - value >= rule.min_value:
            found.append((start, stop, r))


def _digest(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each document: (id, spans array<struct<start, end, kind>>), one row per
    document. Positions are code points, the end exclusive. A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in shared.value.spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, spans array<struct<start: int, end: int, kind: string>>").withColumnRenamed("id", id_col)


def count_secrets(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Per document: how many of each base kind, the SHA-256 of their list, and all spans.

    ``spans`` lists kind:start:end by start and then rule order, comma-joined; the digest
    covers the base kinds alone.
    """
    found = find_secrets(docs, rules)
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[kind]``; overlapping secrets give
    one mark. All rows and columns stay; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def clean(text):
            if text is None:
                return None
            parts, at = [], 0
            for start, end, kind in shared.value.spans(text):
                if start >= at:
                    parts += text[at:start], f"[{kind}]"
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean)

    return docs.withColumn(text_col, masked(F.col(text_col)))
