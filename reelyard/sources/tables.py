"""Read and write Parquet tables, where ``<name>.parquet`` is a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.schemas import TABLES
from reelyard.sources.files import SharedPath

# Split a large backlog into several micro-batches so that an interruption does not lose all progress.
_BYTES_PER_BATCH = 2**40


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return SharedPath(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet output at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream with the declared schema."""
    path = table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return spark.readStream.schema(TABLES[name]).options(**rate_limit).parquet(path)
