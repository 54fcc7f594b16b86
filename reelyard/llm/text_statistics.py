"""Counts that describe a text's quality, as native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import bind
from reelyard.llm.columns import NOT_SPACE, text_or_empty, split_words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def text_counts(text: Column | str) -> Column:
    """A struct of the bigint `COUNTS`, which are all zero for a null text.

    ``n_lines`` counts the lines that have a word, and ``n_dup_lines`` those of them that equal an earlier line.
    ``n_repeat_words`` counts the words in any three-word window that occurs twice or more, the first time included.
    The work per text is that of sorting its words.
    """
    text = text_or_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOLS)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _repeated_word_count(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit("[0-9]")),
        )
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in zip(COUNTS, values)]
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return bind(
        split_words(text),
        lambda words: bind(worded_lines, lambda lines: counts(words, lines)),
    )


def _repeated_word_count(words: Column) -> Column:
    """Windows are first sorted as plain numbers, hash above position. Only those that share a hash are compared."""

    def window_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(REPEAT_WINDOW)]

    def numbered(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_at(position)), 32) + position

    def spelled(number: Column) -> Column:
        position = number.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(position)).alias("words"),
            position.alias("position"),
        )

    numbers = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), numbered)
    suspects = _items_with_duplicate_key(
        numbers, lambda number: F.shiftright(number, 32)
    )
    repeats = _items_with_duplicate_key(
        F.transform(suspects, spelled), lambda window: window["words"]
    )
    covered = F.transform(
        repeats["position"],
        lambda position: F.sequence(position, position + REPEAT_WINDOW - 1),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting the items must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_equal(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(ordered, index - 1))) | (
                key(item) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, has_equal)

    return bind(F.sort_array(items), beside_an_equal)
