"""The genre vocabulary that the jobs are configured with."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame

MAX_TERMS = 10_000


@dataclass(frozen=True)
class GenreRules:
    """Genre lists and tag mappings. They compile to column expressions, so applying them needs no join or shuffle."""

    standard: tuple[str, ...]  # canonical genres used in reports
    on_pages: tuple[str, ...]  # genres accepted from detail pages
    repair: dict[str, str]  # tag -> standard genre, for scraped titles
    feed: dict[str, str]  # tag -> standard genre, for third-party feeds

    @classmethod
    def from_table(cls, genre_terms: DataFrame) -> "GenreRules":
        terms = genre_terms.take(MAX_TERMS + 1)
        if len(terms) > MAX_TERMS:
            raise ValueError(
                f"genre_terms is a hand-kept vocabulary and may hold at most {MAX_TERMS} terms"
            )
        return cls._from_terms([row.asDict() for row in terms])

    @classmethod
    def default(cls) -> "GenreRules":
        """Load the vocabulary bundled with the package."""
        lines = (
            resources.files("reelyard")
            .joinpath("genre_terms.csv")
            .read_text("utf-8")
            .splitlines()
        )
        records = csv.DictReader(line for line in lines if not line.startswith("#"))
        literals = {"": None, "true": True, "false": False}
        return cls._from_terms(
            [
                {name: literals.get(text, text) for name, text in row.items()}
                for row in records
            ]
        )

    @classmethod
    def _from_terms(cls, terms: Sequence[Mapping]) -> "GenreRules":
        return cls(
            standard=tuple(sorted(row["term"] for row in terms if row["is_standard"])),
            on_pages=tuple(
                sorted(row["term"] for row in terms if row["is_page_genre"])
            ),
            repair={
                row["term"]: row["repair_genre"]
                for row in terms
                if row["repair_genre"] is not None
            },
            feed={
                row["term"]: row["feed_genre"]
                for row in terms
                if row["feed_genre"] is not None
            },
        )
