"""Collection job: extract the raw history CSV from fetched ranking and game pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from playtide.functions.links import DEFAULT_SITE
from playtide.jobs.actions import write_report, run_concurrently
from playtide.operators import collection, extraction
from playtide.schemas import RAW_RECORD_SCHEMA
from playtide.sources.history_csv import records_path, write_csv
from playtide.sources.storage import small_python_batches, staged
from playtide.sources.tables import write_table
from playtide.sources.versions import new_version


@dataclass(frozen=True)
class CollectionResult:
    """Outputs of a collection job, read back from storage.

    ``ranked_records`` is None unless the job ran with a ``limit``.
    """

    records: DataFrame
    ranked_records: DataFrame | None
    failed_listings: DataFrame
    rejected_rows: DataFrame
    report: dict[str, int]


def run_collection(
    ranking_pages: DataFrame,
    game_pages: DataFrame,
    output: str,
    limit: int | None = None,
    site: str = DEFAULT_SITE,
) -> CollectionResult:
    """Write the history of all listed games, or of the first ``limit``, as a five-column CSV.

    Listings with no page and rows with unparseable counts do not fail the job; they are
    written alongside the CSV as ``failed_listings`` and ``rejected_rows``.
    """
    spark = game_pages.sparkSession
    selected_listings = collection.limit_ranking(
        extraction.extract_listings(ranking_pages), limit
    )
    with (
        small_python_batches(spark),
        staged(selected_listings) as listings,
        new_version(spark, output) as version_dir,
    ):
        with staged(collection.join_pages(listings, game_pages, site)) as joined_df:
            result = _write(joined_df, listings.columns, version_dir)
        write_report(
            spark, version_dir, result.report | {"csv": records_path(version_dir)}
        )
    return result


def _write(
    df: DataFrame, listing_columns: list[str], version_dir: str
) -> CollectionResult:
    accepted_df = extraction.select_accepted_rows(df, *listing_columns).drop(
        *collection.LIST_ORDER
    )
    rejected_df = extraction.rejected_rows(df, *listing_columns, "row_pos", "cells")
    failed_df = df.filter(~col("has_page")).select(*listing_columns, "url")
    is_ranked = "rank" in listing_columns
    outputs = run_concurrently(
        df.sparkSession,
        lambda: write_csv(accepted_df.select(*RAW_RECORD_SCHEMA.names), version_dir),
        lambda: (
            write_table(accepted_df, version_dir, "ranked_records")
            if is_ranked
            else None
        ),
        lambda: write_table(failed_df, version_dir, "failed_listings"),
        lambda: write_table(rejected_df, version_dir, "rejected_rows"),
        lambda: _count_rows(df),
    )
    return CollectionResult(*outputs)


def _count_rows(df: DataFrame) -> dict[str, int]:
    counts = df.agg(
        count_if(coalesce("row_pos", lit(0)) == 0).alias("listings"),
        count_if(~col("has_page")).alias("failed_listings"),
        count_if(col("row_status") == "accepted").alias("records"),
        count_if(col("row_status") == "rejected").alias("rejected_rows"),
    )
    return counts.first().asDict()
