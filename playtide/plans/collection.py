"""Queries over the fetched ranking and game pages."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.chain import Chain
from playtide.jobs.collect import run_collection
from playtide.operators import collection, extraction
from playtide.plans.inputs import LOAD_DATE
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import replace_table, scan_table, scan_tables

TRIAL_GAMES = 5


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_listings(scan_table(spark, data_dir, "ranking_pages"))


def _load_game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "game_pages")


def collect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the records written to the raw history CSV."""
    page_dfs = scan_tables(spark, data_dir, "ranking_pages", "game_pages")
    return run_collection(*page_dfs, create_scratch_folder(spark, "raw-csv")).records


def collect_history_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the first five listings into a separate CSV and return the records with ranks."""
    page_dfs = scan_tables(spark, data_dir, "ranking_pages", "game_pages")
    return run_collection(
        *page_dfs, create_scratch_folder(spark, "trial-csv"), TRIAL_GAMES
    ).ranked_records


def pages_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect, clean, load and forecast pipeline and return the test set metrics."""
    return Chain(
        spark, data_dir, create_scratch_folder(spark, "chain"), LOAD_DATE
    ).run()


def extract_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the games from the ranking pages and rank them in listing order."""
    ranking_df = collection.rank_listings(_load_listings(spark, data_dir))
    return ranking_df.select("rank", "listing_id", "appid", "game_name")


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the history table rows from each successful fetch as cleaned cell text."""
    return extraction.extract_table_rows(_load_game_pages(spark, data_dir))


def rejected_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history rows with unparseable player counts to a quarantine table and return it."""
    rejected_df = extraction.rejected_page_rows(_load_game_pages(spark, data_dir))
    return replace_table(
        rejected_df, create_scratch_folder(spark, "quarantine"), "rejected_rows"
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records collected per listing, including listings with no records."""
    ranking_df = collection.rank_listings(_load_listings(spark, data_dir))
    return collection.build_ingest_report(ranking_df, _load_game_pages(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records in collection order."""
    ranking_df = collection.rank_listings(_load_listings(spark, data_dir))
    return collection.preview_rows(ranking_df, _load_game_pages(spark, data_dir))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed games with no successful fetch, to retry when the crawl resumes."""
    return collection.failed_fetches(
        _load_listings(spark, data_dir), _load_game_pages(spark, data_dir)
    )
