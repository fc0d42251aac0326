"""A content-addressed archive of WARC records.

Payloads are deduplicated by SHA-256 across records and crawls. Headers are stored separately,
byte for byte, with their payload's digest, and joining the two on that digest reconstructs
the original records. Digests are always computed from the payload bytes on write and
verified on restore.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from playtide.sources import storage, versions


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))


def _parts(spark: SparkSession, archive_path: str, table: str) -> list[str]:
    committed_versions = versions.list_committed_versions(spark, archive_path)
    return [
        storage.escape_glob(f"{version_dir}/{table}")
        for version_dir in committed_versions
    ]


def read_payloads(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the deduplicated ``(digest, payload)`` rows."""
    paths = _parts(spark, archive_path, "payloads")
    return spark.read.schema("digest binary, payload binary").parquet(*paths)


def read_headers(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read ``(record, digest)`` rows, where ``record`` is a struct of all non-payload columns."""
    versions.get_current_version(spark, archive_path)
    return spark.read.option("mergeSchema", True).parquet(
        *_parts(spark, archive_path, "headers")
    )


def store_records(records: DataFrame, archive_path: str) -> None:
    """Atomically append ``(header, payload)`` rows to the archive at ``archive_path``.

    Null payloads are stored as empty, and duplicate rows are preserved. Any other columns,
    regardless of name, are stored with the headers. Concurrent writers are not supported.
    """
    spark = records.sparkSession
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    headers = records.select(
        struct("*").dropFields("payload").alias("record"),
        _payload_digest().alias("digest"),
    )
    payloads = records.select(
        _payload_digest().alias("digest"), "payload"
    ).dropDuplicates(["digest"])
    new_payloads = payloads.join(
        read_payloads(spark, archive_path), "digest", "left_anti"
    )
    with versions.new_part(spark, archive_path) as version_dir, storage.workspace(
        spark
    ):
        new_payloads.write.parquet(f"{version_dir}/payloads", compression="zstd")
        headers.write.parquet(f"{version_dir}/headers", compression="zstd")


def restore_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """Reconstruct all archived records. A missing or corrupted payload fails the job."""
    error_message = concat(
        lit("missing or altered payload with SHA-256 "), lower(F.hex("digest"))
    )
    digest_matches = _payload_digest() == col("digest")
    payload = when(digest_matches, col("payload")).otherwise(raise_error(error_message))
    return (
        read_headers(spark, archive_path)
        .join(read_payloads(spark, archive_path), "digest", "left")
        .select("record.*", payload.alias("payload"))
    )
