"""Heuristic quality rules, run as a cascade in the order that rejects most per second."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageland.llm.tables import SPACE, text_of, written

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_SHARE = 0.03
MAX_REPEATED_LINE_SHARE = 0.5
MAX_CAPITAL_SHARE = 0.5
WORD_LENGTHS = (2.0, 25.0)
SAMPLE_ROWS = 2000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def repeated_lines(text: Column) -> Column:
    return let(worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(text_words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, its hash followed by its place, so that a sort of plain
    numbers brings equal windows together. At least 44 bits of the hash remain in a text of up
    to a million words.
    """
    shift = lambda name, value, bits: F.call_function(name, value, bits)

    def covered(found: Column, place_bits: Column) -> Column:
        window = lambda x: shift("shiftright", x, place_bits)
        again = F.filter(
            found,
            lambda x, i: F.coalesce(window(x) == window(F.get(found, i - 1)), F.lit(False))
            | F.coalesce(window(x) == window(F.get(found, i + 1)), F.lit(False)),
        )
        place_mask = shift("shiftleft", F.lit(1).cast("long"), place_bits) - 1
        places = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(place_mask)))
        new_words = lambda p: F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.get(p, i + 1) - x))
        return let(places, lambda p: F.aggregate(new_words(p), F.lit(0).cast("long"), lambda total, n: total + n))

    def of(w: Column) -> Column:
        place_bits = F.length(F.bin(F.size(w)))
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        numbered = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: shift("shiftleft", window(i), place_bits).bitwiseOR(i.cast("long")),
        )
        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(F.sort_array(numbered), lambda found: covered(found, place_bits)))

    return let(text_words, of)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts of the whole text that the base rules use."""
    text = text_of()
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    return split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def text_rules() -> dict[str, Column]:
    """Further rules on a column named text; each is true for a text to reject."""
    text = F.col("text")
    mean_length = let(words(text), lambda w: F.length(F.array_join(w, "")) / F.greatest(F.size(w), F.lit(1)))
    return {
        "symbols": symbol_count(text) > MAX_SYMBOL_SHARE * F.length(text),
        "repeated_lines": let(worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)) > MAX_REPEATED_LINE_SHARE * F.size(lines)),
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_SHARE * F.length(text),
        "word_length": ~mean_length.between(*WORD_LENGTHS),
    }


def cheapest_first(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, by rejected texts per second on a sample of about sample_rows texts.

    The order changes how long the cascade takes, not which texts it keeps.
    """
    rows = docs.count()
    share = min(1.0, sample_rows / max(rows, 1))
    sample = written(docs.select(text_of().alias("text")).sample(share, seed=1), "rule-sample")
    rates = {}
    for name, rule in rules.items():
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        rates[name] = rejected / (time.monotonic() - began)
    return sorted(rules, key=rates.get, reverse=True)


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True unless a rule rejects the text; the rules after the first that does aren't run."""
    verdict = F.when(F.lit(False), F.lit(False))
    for name in order:
        verdict = verdict.when(rules[name], F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (fewer than 50 words, or over half of them in repeated windows) and kept: false where the
    base rules fail, else the verdict of the cascade. Null text has no words and fails. Each
    row is judged by itself; other columns are ignored.
    """
    rules = text_rules()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = cascade(rules, cheapest_first(docs, rules))
    return measures(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(kept).alias("kept"),
    )
