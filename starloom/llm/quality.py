"""Heuristic quality rules over text, as plain Spark expressions.

Measures of a text are derived first; ``RULES`` is a table of thresholds over
their ratios, compiled into one projection. No Python runs on the executors.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_documents

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of the languages kept. A text in any of them has some,
#: one in another language may have none and fail: give the words of all wanted ones.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "with"),
    "fr": ("le", "la", "les", "de", "des", "et", "un", "une", "que", "dans"),
    "de": ("der", "die", "das", "und", "von", "zu", "mit", "ist", "ein"),
    "es": ("el", "los", "las", "del", "y", "en", "por", "con", "para", "una"),
}

#: Rule name, measure, over which other measure it is taken, least and greatest
#: ratio allowed. A text whose divisor is 0 has ratio 0.
RULES: tuple[tuple[str, str, str, float | None, float | None], ...] = (
    ("word_length", "word_chars", "n_words", 2.0, 12.0),
    ("symbols", "n_symbols", "n_words", None, 0.1),
    ("shouted", "n_marks", "n_words", None, 0.3),
    ("stop_words", "n_stop_words", "n_words", 0.02, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    ("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)
MIN_WORDS = 50


def _without(text: Column | str, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_windows(words: str) -> Column:
    """Windows of three words as (hash, position), sorted, so that equal windows
    are neighbours."""
    windows = F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))


def _positions_of_repeats(windows: str) -> Column:
    """Positions of the windows that occur more than once, ascending."""
    def repeated(window: Column, i: Column) -> Column:
        same = (window["hash"] == F.get(windows, i - 1)["hash"]) | (window["hash"] == F.get(windows, i + 1)["hash"])
        return F.when(same, window["at"])

    return F.array_sort(F.filter(F.transform(windows, repeated), lambda at: at.isNotNull()))


def _covered(positions: str) -> Column:
    """Words that windows of three at these positions cover, each counted once."""
    def new_words(at: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - at, F.lit(3)))

    return F.aggregate(F.transform(positions, new_words), F.lit(0), lambda total, n: total + n)


def measure(docs: DataFrame, text_col: str = "text", stop_words: Mapping[str, Sequence[str]] = STOP_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``, so none can clash) and ``measures``, a
    struct of long counts: n_words, word_chars, n_symbols, n_marks (``!`` and
    the symbols), n_stop_words, n_lines (with a word), n_dup_lines (equal to an
    earlier one) and n_repeat_words (in windows of three words that occur twice
    or more). A NULL text counts as an empty one: every measure is 0.

    Each step refers to the one before several times, so the steps must stay
    apart. ``measures`` also has ``position``, a number of its own for each row:
    Spark moves no filter below a projection with such a number, and so repeats
    no step inside the next.
    """
    split = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row", "text",
        F.array_remove(F.split(F.translate("text", WHITE_SPACE[1:], " " * 5), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    repeats = (split.withColumn("windows", _repeated_windows("words"))
               .withColumn("positions", _positions_of_repeats("windows")))
    stop = F.filter("words", lambda word: F.lower(word).isin(*sorted({w for words in stop_words.values() for w in words})))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(_without("text", WHITE_SPACE)),
        "n_symbols": F.length("text") - F.length(_without("text", SYMBOLS)),
        "n_marks": F.length("text") - F.length(_without("text", SYMBOLS + "!")),
        "n_stop_words": F.size(stop),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _covered("positions"),
    }
    return repeats.select("row", F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.monotonically_increasing_id().alias("position")).alias("measures"))


def base_failed(measures: str = "measures") -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    n = F.col(f"{measures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > 50 * n)


def broken_rules(measures: str = "measures", rules=RULES) -> Column:
    """Names of the rules that a text breaks, in the table's order."""
    def broken(name: str, over: str, by: str, least: float | None, most: float | None) -> Column:
        top, bottom = F.col(f"{measures}.{over}"), F.col(f"{measures}.{by}")
        ratio = F.when(bottom > 0, top / bottom).otherwise(0.0)
        outside = [ratio < least] if least is not None else []
        outside += [ratio > most] if most is not None else []
        return F.when(reduce(operator.or_, outside), F.lit(name))

    return F.array_compact(F.array(*(broken(*rule) for rule in rules)))


def keep_good(docs: DataFrame, text_col: str = "text", stop_words: Mapping[str, Sequence[str]] = STOP_WORDS) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the threshold table,
    with all their columns. NULL and empty texts are too short and go, and so do
    texts in languages that ``stop_words`` (words by language) does not cover."""
    return measure(docs, text_col, stop_words).where(~base_failed() & (F.size(broken_rules()) == 0)).select("row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures, whether the base rules fail it, the
    verdict and the broken rules of the table."""
    docs = measure(read_documents(spark, data_dir).select("doc_id", "text")).withColumn("broken", broken_rules())
    return docs.select(
        "row.doc_id",
        *(F.col(f"measures.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed().alias("base_failed"),
        (~base_failed() & (F.size("broken") == 0)).alias("kept"),
        F.col("broken").alias("broken_rules"))
