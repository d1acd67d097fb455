"""Line-first quality rules, in DataFrame functions only.

Each line of a document is judged on its own: by its punctuation, as navigation and as
boilerplate. Failing lines go, and a document that loses too much of its text goes as a
whole. Document-wide counts (words, symbols, repeated lines and words) are computed first and
reject what is too short or mostly repetition. Everything works within a row, so nothing is
shuffled and no group can grow too large.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Windows of words are told apart by a hash whose low bits are replaced by the position.
POSITION_BITS = 24


# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of service", "terms of use", "cookie policy", "cookie settings",
    "accept cookies", "enable javascript", "lorem ipsum", "subscribe to our newsletter", "click here",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules.

    A line fails as navigation with ``max_separators`` menu separators; as badly punctuated
    with over ``max_symbol_pct`` symbols or exclamation marks per 100 characters, or without
    closing punctuation when it has fewer than ``min_open_chars`` characters; and as
    boilerplate when it holds a phrase of ``boilerplate``. A document keeps its place if
    passing lines hold at least ``min_kept_pct`` of its characters.
    """

    max_separators: int = 3
    max_symbol_pct: int = 5
    min_open_chars: int = 25
    min_kept_pct: int = 50
    boilerplate: tuple[str, ...] = BOILERPLATE


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of characters that are not ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more, first included."""
    mask = (1 << POSITION_BITS) - 1

    def of_hashes(hashes: Column) -> Column:
        tagged = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))
        repeated = _let(F.sort_array(tagged), lambda ordered: of_sorted(hashes, ordered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeated)

    def of_sorted(hashes: Column, ordered: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.lit(mask)).cast("int")

        def alike(x: Column, other: Column) -> Column:
            near = F.shiftright(x, POSITION_BITS) == F.shiftright(other, POSITION_BITS)
            return F.coalesce(near & (F.get(hashes, place(x)) == F.get(hashes, place(other))), F.lit(False))

        twice = F.filter(ordered, lambda x, j: alike(x, F.get(ordered, j + 1)) | alike(x, F.get(ordered, j - 1)))
        return _let(F.sort_array(F.transform(twice, place)), covered)

    def covered(starts: Column) -> Column:
        gap = lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda n, x: n + x)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _let(windows, of_hashes).cast("long")


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line that has words stays."""
    marks = F.regexp_replace(line, r"[^|»›•#*$%&<>!]+", "")

    def by_marks(found: Column) -> Column:
        separators = F.length(found) - F.length(F.translate(found, "|»›•", ""))
        return (separators < rules.max_separators) & (100 * (F.length(found) - separators) <= rules.max_symbol_pct * F.length(line))

    closed = F.right(F.rtrim(line, F.lit(BLANKS + "\"'”’»)]")), F.lit(1)).isin(*".!?…:;。！？")
    furniture = _let(F.lower(line), lambda low: reduce(Column.__or__, (low.contains(phrase) for phrase in rules.boilerplate)))
    return ((F.length(line) >= rules.min_open_chars) | closed) & _let(marks, by_marks) & ~furniture


def clean_lines(text: Column, rules: LineRules = LineRules()) -> Column:
    """The text without its failing lines; blank lines stay. Null stays null."""
    blank = lambda line: F.length(F.btrim(line, F.lit(BLANKS))) == 0
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: blank(line) | line_passes(line, rules)), "\n")


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of each document, one row each.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words, base_failed (under 50 words, or over half of them
    in repeated windows), kept_chars (characters on lines that pass) and kept. A null text
    counts as empty and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    passing = lambda ls: F.aggregate(
        F.filter(ls, lambda line: line_passes(line, rules)), F.lit(0).cast("long"), lambda n, line: n + F.length(line)
    )
    by_line = lambda ls: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        passing(ls).alias("kept_chars"),
        F.aggregate(ls, F.lit(0).cast("long"), lambda n, line: n + F.length(line)).alias("line_chars"),
    )
    by_word = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_window_words(words).alias("n_repeat_words"),
    )
    counted = docs.select(F.col(id_col), F.col(text_col).alias("text")).select(
        id_col,
        _let(word_list(text), by_word).alias("w"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, by_line).alias("l"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.select(id_col, "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.kept_chars", "l.line_chars")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("kept_chars") >= rules.min_kept_pct * F.col("line_chars")))
        .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_chars")
    )
