"""Predefined queries over a directory with ``documents``, ``pages`` and ``benchmark`` tables.

Each ``*_SQL`` constant is an independent DuckDB reference implementation of a query's leading
columns.
"""

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from playtide.errors import MissingConfigError
from playtide.llm import archive, suffix_dedup, warc
from playtide.llm.decontamination import find_contamination
from playtide.llm.documents import text_or_empty
from playtide.llm.jaccard import group_near_duplicates
from playtide.llm.line_dedup import remove_duplicate_lines
from playtide.llm.packing import pack_pieces
from playtide.llm.quality import assess_quality
from playtide.llm.substring_dedup import remove_repeated_units
from playtide.llm.tokens import tokenize_pieces
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import scan_parquet, table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def scan(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return scan_parquet(spark, table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, data_dir, "documents").select("doc_id", "text")


def _format_findings(findings: Column) -> Column:
    entries = transform(
        findings,
        lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
    )
    return array_join(entries, ",")


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding.kind.isin(*kinds))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings."""
    texts_df = _read_texts(spark, data_dir)
    return suffix_dedup.remove_repeated_substrings(
        texts_df, suffix_dedup.build_index_in_batches(texts_df)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    placed AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id)
                  END AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
           refers_to
    FROM placed
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through the archive and return each page's WARC record metadata."""
    archive_dir = create_scratch_folder(spark, "archive")
    now = datetime.datetime.now(datetime.UTC)
    archive.store_records(
        warc.build_capture_records(scan(spark, data_dir, "pages"), now), archive_dir
    )
    return warc.describe_captures(archive.restore_records(spark, archive_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ from it by one word."""
    return remove_duplicate_lines(_read_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.8 on five-word shingles."""
    return group_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching items and positions."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), scan(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contaminated", "matches")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines and sentences that occur earlier in the corpus."""
    return remove_repeated_units(
        _read_texts(spark, data_dir), units=("line", "sentence")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter flags and repetition coverage."""
    quality_df = assess_quality(_read_texts(spark, data_dir)).drop("text")
    return quality_df.select(
        *sorted(quality_df.columns, key=lambda name: name.endswith("_coverage"))
    )


def build_packing_manifest(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement in 4,096-token sequences, with a checksum replacing its token ids."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingConfigError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces_df = tokenize_pieces(
        documents_df, os.path.join(tokenizer_dir, TOKENIZER_FILE)
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(_read_texts(spark, data_dir))
