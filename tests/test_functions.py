"""Example-based tests for row-level rules."""

import pytest

from reelyard.functions import text
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.tables import read_table

RULES = GenreRules.default()


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"

    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(0x10000) if chr(code).isspace()
    } - set(separators)


def test_default_genre_rules_match_sample_data(spark, sample_dir):
    assert GenreRules.from_table(read_table(spark, sample_dir, "genre_terms")) == RULES


def test_genre_standardization_is_idempotent():
    assert all(RULES.repair[genre] == genre for genre in RULES.repair.values())
