"""Heuristic quality rules, defined as thresholds and compiled into a single projection.

The rules follow those published for the Gopher corpus (Rae et al., 2021). Words are split on ASCII
whitespace and lines on line feeds. Blank lines are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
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
)

from tallyhouse.errors import UsageError
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import let
from tallyhouse.llm.vocabulary import ALL_STOP_WORDS

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on one of `COUNT_COLUMNS` or on its ratio to another. 0/0 passes."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.count not in COUNT_COLUMNS or self.per not in (*COUNT_COLUMNS, None):
            raise UsageError(
                f"rule {self.name} must use counts out of {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the `counts` struct violates this threshold."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce((value < self.at_least) | (value > self.at_most), lit(False))


BASE_THRESHOLDS = (
    Threshold("length", "n_words", at_least=50),
    Threshold("repetition", "n_repeat_words", per="n_words", at_most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", at_least=0.05),
    Threshold("capitals", "n_capitals", per="word_chars", at_most=0.2),
    Threshold("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `failed_rules` (rule names) and `kept` (true if no rule failed).

    All counts are zero for null or empty text. Texts of any length are evaluated in full, in
    O(n log n) time. Rows are evaluated independently, existing columns with these names are
    replaced, and empty input produces empty output. Pass custom `stop_words` for languages other
    than the four covered by `vocabulary`.
    """

    def with_failed_rules(counts: Column) -> Column:
        return counts.withField("failed_rules", _failed_rules(counts, thresholds))

    evaluation = let(_quality_counts(stop_words), with_failed_rules).alias("verdict")
    rows = docs.drop(*COUNT_COLUMNS, "failed_rules", "kept").select(
        struct("*").alias("row"), evaluation
    )
    return rows.select(
        "row.*", "verdict.*", (size("verdict.failed_rules") == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule in `evaluate_quality`, unchanged."""
    failed_rules = let(
        _quality_counts(stop_words), lambda counts: _failed_rules(counts, thresholds)
    )
    return docs.filter(size(failed_rules) == 0)


def _failed_rules(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    names = array(*(when(rule.is_broken(counts), rule.name) for rule in thresholds))
    return array_compact(names.cast("array<string>"))


def _quality_counts(stop_words: Sequence[str]) -> Column:
    text = text_or_empty()

    def compute_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_trigrams(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: compute_counts(words, lines)),
    )


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to narrow the candidates, then by text."""

    def get_trigram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(3)]

    def build_sort_key(position: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(position)).cast("bigint"), 32) + position

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    keys = transform(sequence(lit(0), size(words) - 3), build_sort_key)
    candidates = _filter_shared_prefixes(keys, lambda key: shiftright(key, 32))
    repeated = _filter_shared_prefixes(
        transform(candidates, decode_key), lambda trigram: trigram.words
    )
    covered = transform(
        repeated, lambda trigram: sequence(trigram.place, trigram.place + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_shared_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep values that share a prefix with another. The prefix must be their leading sort key."""

    def filter_adjacent_matches(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (
                get_prefix(value) == get_prefix(get(sorted_values, i - 1))
            )
            | (get_prefix(value) == get_prefix(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_matches)
