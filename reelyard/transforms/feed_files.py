"""Parse third-party catalog files, whose headers vary between deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import with_pushdown_barrier
from reelyard.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from reelyard.functions.platforms import file_platform
from reelyard.functions.text import match_key, missing_to_null
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.sizing import (
    repartition_small_input,
    materialize_for_size_stats,
)

SCORED = "scored"
LISTED = "listed"
UNRECOGNIZED = "unknown"

# Maps each feed record field to its header names in the (scored, listed) formats.
FIELD_NAMES = {
    "feed_id": ("id", "show_id"),
    "title": ("title", "title"),
    "type": ("type", "type"),
    "release_year": ("release_year", "release_year"),
    "certificate": ("age_certification", "rating"),
    "runtime": ("runtime", None),
    "genres": ("genres", "listed_in"),
    "imdb_score": ("imdb_score", None),
    "imdb_votes": ("imdb_votes", None),
}


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` and detected ``format``, and infer a missing ``platform`` from the file name."""
    header_names = F.transform(
        split_fields(first_record("content")), lambda name: match_key(unquote(name))
    )
    platform_columns = ["platform"] if "platform" in files.columns else []
    file_format = (
        F.when(F.array_contains("header", "imdb_score"), SCORED)
        .when(F.array_contains("header", "listed_in"), LISTED)
        .otherwise(UNRECOGNIZED)
    )
    return files.withColumn("header", F.coalesce(header_names, F.array())).withColumns(
        {
            "platform": F.coalesce(*platform_columns, file_platform("file_name")),
            "format": file_format,
        }
    )


def filter_unrecognized(files: DataFrame) -> DataFrame:
    """Return the files that match neither supported format."""
    return classify_files(files).filter(F.col("format") == UNRECOGNIZED)


def scan_records(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Parse recognized files into one row of string fields per record, keeping the file metadata columns.

    Records are split from the file content unless ``records`` is provided (see `deliveries.Deliveries`).
    """
    metadata_columns = [
        *(name for name in files.columns if name not in ("content", "platform")),
        "platform",
        "format",
    ]
    classified = classify_files(files).withColumn("places", _field_indices())
    is_recognized = F.col("format") != UNRECOGNIZED
    if records is None:
        indexed_records = F.posexplode(
            F.when(is_recognized, split_records("content"))
        ).alias("record_no", "record")
        lines = repartition_small_input(
            classified.select(*metadata_columns, "places", indexed_records).filter(
                F.col("record_no") > 0
            )
        )
    else:
        file_metadata = materialize_for_size_stats(
            classified.filter(is_recognized).select(*metadata_columns, "places")
        )
        lines = skew_aware_join(records, file_metadata, ["file_id"])
    return (
        lines.withColumn("fields", with_pushdown_barrier(split_fields("record")))
        .withColumn(
            "values",
            with_pushdown_barrier(
                F.transform("places", lambda index: unquote(F.get("fields", index)))
            ),
        )
        .select(*metadata_columns, "record_no", *_field_columns())
    )


def _field_indices() -> Column:
    """Return an array of header indices for `FIELD_NAMES`. Missing fields have a negative or null index."""

    def get_header_index(scored_name: str, listed_name: str | None) -> Column:
        name = F.when(F.col("format") == SCORED, scored_name).otherwise(
            F.lit(listed_name)
        )
        return (F.array_position("header", name) - 1).cast("int")

    return F.array(*[get_header_index(*names) for names in FIELD_NAMES.values()])


def _field_columns() -> list[Column]:
    return [
        missing_to_null(F.col("values")[index]).alias(name)
        for index, name in enumerate(FIELD_NAMES)
    ]
