"""Input loading and workspace setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.build import LandedSource
from reelyard.plans.clean import RawBatch
from reelyard.plans.lookup import LookupResponses
from reelyard.plans.workspace import Workspace
from reelyard.schemas import CATALOG_TABLES
from reelyard.sources.catalog import Catalog
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.tables import has_table, read_table


def get_workspace(spark: SparkSession, output_dir: str | None) -> Workspace:
    return Workspace(output_dir) if output_dir else Workspace.temporary(spark)


def copy_catalog(spark: SparkSession, data_dir: str, output_dir: str | None) -> Catalog:
    return Catalog.copy_of(spark, data_dir, get_workspace(spark, output_dir).catalog)


def read_catalog_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CATALOG_TABLES}


def load_genre_rules(spark: SparkSession, data_dir: str | None) -> GenreRules:
    """Load genre rules from the genre_terms table in ``data_dir``, or use the defaults if it is missing."""
    if not (data_dir and has_table(spark, data_dir, "genre_terms")):
        return GenreRules.default()
    return GenreRules.from_table(read_table(spark, data_dir, "genre_terms"))


def load_raw_batch(spark: SparkSession, data_dir: str) -> RawBatch:
    return RawBatch(
        read_table(spark, data_dir, "raw_titles"),
        read_table(spark, data_dir, "raw_offers"),
    )


def responses(spark: SparkSession, data_dir: str | None) -> LookupResponses | None:
    """Load the landed search and provider responses, or return None if either table is missing."""
    table_names = ["search_responses", "provider_responses"]
    if not (data_dir and all(has_table(spark, data_dir, name) for name in table_names)):
        return None
    return LookupResponses(*[read_table(spark, data_dir, name) for name in table_names])


def load_landed_source(spark: SparkSession, data_dir: str) -> LandedSource:
    return LandedSource(
        read_table(spark, data_dir, "site_pages"),
        responses(spark, data_dir),
        load_genre_rules(spark, data_dir),
    )
