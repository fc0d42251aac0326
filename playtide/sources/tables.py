"""Read and write Parquet tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from playtide.schemas import TABLE_SCHEMAS
from playtide.sources import storage, versions


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``; it may be a file or a folder of files."""
    return f"{folder}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    storage.require_path(spark, path, "table")
    return spark.read.parquet(storage.escape_glob(path))


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables with its declared schema."""
    path = table_path(folder, name)
    storage.require_path(spark, path, "table")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(storage.escape_glob(path))


def scan_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several of the standard tables."""
    return [scan_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read one of the standard tables as a streaming file source."""
    path = table_path(folder, name)
    storage.require_path(spark, path, "table")
    pattern = storage.escape_glob(path)
    if storage.is_file(spark, path):
        # The file source only accepts folders and globs, so use a glob matching just this file.
        pattern = table_path(storage.escape_glob(folder), f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to ``folder`` and read it back. The table must not already exist."""
    path = table_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))


def replace_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a table as the next version of ``output`` and read it back."""
    with versions.new_version(df.sparkSession, output) as folder:
        return write_table(df, folder, name)
