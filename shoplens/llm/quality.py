"""Heuristic text quality filters: threshold rules compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoplens.llm.frames import with_struct_fields


class Rule(NamedTuple):
    """A quality rule that passes when ``signal`` is between ``low`` and ``high``, inclusive."""

    signal: str
    low: float = 0
    high: float = float("inf")


BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=3, high=12),
    Rule("symbol_ratio", high=0.15),
    Rule("capital_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.03),
    Rule("dup_line_ratio", high=0.7),
)

# The most frequent function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on was with as be this by at are from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
    de la le et les des en un du une que est pour qui dans par sur au pas avec il ne ce
    de la que el en y los del se las por un para con no una su al es lo como más o
""".split()

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]+"


def judge_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts computed over the full ``text``, ``failed_rules`` (as signal names) and a ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals``, ``n_stop_words`` (lowercase or capitalized),
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a
    trigram that occurs more than once in the text). Null text is treated as empty, and a ratio with a zero
    denominator is 0.

    Args:
        rules: thresholds on those counts, or on ``mean_word_length``, ``symbol_ratio``, ``stop_word_ratio`` and
            ``repeat_word_ratio`` (per word), ``capital_ratio`` (per character) or ``dup_line_ratio`` (per line).
        stop_words: should cover every language to keep, since text in other languages fails the stop-word rule.
    """
    return with_struct_fields(documents, _evaluate_rules(rules, stop_words))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the documents that pass :func:`judge_quality`, without adding columns."""
    return documents.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Iterable[str]) -> Column:
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    tokenized = struct(
        regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0).alias("words"),
        lines.alias("lines"),
    )
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counters: dict[str, Callable[[Column], Column]] = {
        "n_words": lambda doc: size(doc["words"]),
        "word_chars": lambda doc: length(concat_ws("", doc["words"])),
        "n_symbols": lambda _: _count_matching_chars(text, _SYMBOLS),
        "n_capitals": lambda _: _count_matching_chars(text, r"\p{Lu}+"),
        "n_stop_words": lambda doc: size(
            F.filter(doc["words"], lambda word: word.isin(stop_word_forms))
        ),
        "n_lines": lambda doc: size(doc["lines"]),
        "n_dup_lines": lambda doc: size(doc["lines"])
        - size(array_distinct(doc["lines"])),
        "n_repeat_words": lambda doc: _count_repeated_words(doc["words"]),
    }

    def compute_counts(doc: Column) -> Column:
        return struct(
            *(
                counter(doc).cast("long").alias(name)
                for name, counter in counters.items()
            )
        )

    def apply_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in counters} | _compute_ratios(counts)
        if unknown := {rule.signal for rule in rules} - signals.keys():
            raise ValueError(
                f"no such signals: {sorted(unknown)}; there are {sorted(signals)}"
            )
        checks = (
            when(~signals[rule.signal].between(rule.low, rule.high), rule.signal)
            for rule in rules
        )
        failed = array_compact(array(*checks).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return _let(_let(tokenized, compute_counts), apply_rules)


def _compute_ratios(counts: Column) -> dict[str, Column]:
    ratio_fields = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "capital_ratio": ("n_capitals", "word_chars"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
    }
    return {
        name: zeroifnull(try_divide(counts[num], counts[denom]))
        for name, (num, denom) in ratio_fields.items()
    }


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in ``O(n log n)`` time.

    Trigrams are first sorted as packed integers, with the hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are then sorted as strings.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(3)]

    def decode_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(position)).alias("run"),
            position.alias("position"),
        )

    positions = sequence(lit(0), size(words) - 3)
    packed_keys = transform(
        positions, lambda pos: shiftleft(xxhash64(*trigram_at(pos)), 31).bitwiseOR(pos)
    )
    candidates = transform(
        _keep_duplicates(packed_keys, lambda packed: shiftright(packed, 31)),
        decode_trigram,
    )
    repeat_starts = _keep_duplicates(candidates, lambda candidate: candidate["run"])[
        "position"
    ]
    covered = array_distinct(
        flatten(transform(repeat_starts, lambda pos: array(pos, pos + 1, pos + 2)))
    )
    return when(size(words) > 3, size(covered)).otherwise(0)


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` occurs more than once. Elements must sort by that key first."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: (key(value) == key(get(ordered, i - 1)))
            | (key(value) == key(get(ordered, i + 1))),
        )

    return _let(sort_array(values), filter_adjacent_duplicates)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]
