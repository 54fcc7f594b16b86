"""Directory layout for job outputs."""

from pyspark.sql import SparkSession

from reelyard.sources.scratch import temporary_folder


class Workspace:
    """Paths under one output root. Each ``.csv`` dataset is written as a directory but can be read from a single file.

    Disable ``multi_line`` if no CSV field contains a line break, so that large files can be split across tasks.
    """

    def __init__(self, root: str, multi_line: bool = True):
        self.root = root
        self.multi_line = multi_line
        self.raw_movies = f"{root}/raw/movies.csv"
        self.raw_shows = f"{root}/raw/shows.csv"
        self.raw_offers = f"{root}/raw/offers.csv"
        self.cleaned_titles = f"{root}/cleaned/titles.csv"
        self.cleaned_offers = f"{root}/cleaned/offers.csv"
        self.cleaned_genres = f"{root}/cleaned/genres.csv"
        self.rejected_titles = f"{root}/quarantine/rejected_titles"
        self.catalog = f"{root}/catalog"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in the shared checkpoint directory that exists for the lifetime of the application."""
        return cls(temporary_folder(spark).path)

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
