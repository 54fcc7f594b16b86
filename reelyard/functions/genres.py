"""Helpers for genre lists, which are stored as pipe-delimited strings and processed as arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import look_up
from reelyard.functions.text import is_present, match_key, strip
from reelyard.vocabulary import UNKNOWN

SEPARATOR = "|"


def split_tags(text: Column | str, separators: str = SEPARATOR) -> Column:
    """Split a delimited string into trimmed, non-empty tags, preserving order and duplicates."""
    return F.array_remove(
        F.transform(F.split(text, f"[{separators}]"), lambda tag: strip(tag)), ""
    )


def split_feed_tags(text: Column | str) -> Column:
    """Split a feed's tag list on commas or pipes."""
    return split_tags(text, "," + SEPARATOR)


def strip_list_syntax(text: Column | str) -> Column:
    """``['Drama', 'Crime']`` as ``Drama, Crime``."""
    return F.regexp_replace(text, r"['\[\]]", "")


def map_tags(
    tags: Column, rules: Mapping[str, str], *, ignore_case: bool = False
) -> Column:
    """Map tags to distinct genres in order of first appearance. Unmapped tags are dropped."""

    def look_up_genre(tag: Column) -> Column:
        return (
            look_up(lowercase_rule_keys(rules), match_key(tag))
            if ignore_case
            else look_up(rules, tag)
        )

    return F.array_distinct(F.array_compact(F.transform(tags, look_up_genre)))


def lowercase_rule_keys(rules: Mapping[str, str]) -> dict[str, str]:
    """Lowercase the rule keys. On a key collision, keep the genre that sorts first."""
    sorted_rules = sorted(rules.items(), key=lambda rule: rule[1], reverse=True)
    return {term.lower(): genre for term, genre in sorted_rules}


def join_genres(genres: Column) -> Column:
    """Join a genre array into a pipe-delimited string, or return null if it is empty."""
    return F.nullif(F.array_join(genres, SEPARATOR), F.lit(""))


def standardize_genres(
    tags: Column, rules: Mapping[str, str], *, ignore_case: bool = False
) -> Column:
    """Map tags to a pipe-delimited genre string, or "Unknown" if none match."""
    return F.coalesce(
        join_genres(map_tags(tags, rules, ignore_case=ignore_case)), F.lit(UNKNOWN)
    )


def primary_genre(genres: Column | str) -> Column:
    """Return the first entry of a genre string, even if blank, or "Unknown" if the string is null or empty."""
    return F.when(
        is_present(genres), strip(F.substring_index(genres, SEPARATOR, 1))
    ).otherwise(UNKNOWN)
