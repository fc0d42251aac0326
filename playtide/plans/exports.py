"""Queries over a snapshot of the CSV export directory."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.chart import run_game_charts
from playtide.jobs.clean import run_cleaning
from playtide.jobs.load import read_exports, run_export_load
from playtide.operators import quality
from playtide.plans.inputs import LOAD_DATE
from playtide.sources.exports import ExportTables
from playtide.sources.history_csv import bad_lines
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import scan_table, scan_tables

RAW_EXPORT = "players_top_with_names.csv"


def _load_exports(spark: SparkSession, data_dir: str) -> ExportTables:
    return ExportTables(*scan_tables(spark, data_dir, "export_files", "export_lines"))


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw and cleaned exports into one typed table, quarantining malformed lines."""
    return read_exports(
        spark, _load_exports(spark, data_dir), create_scratch_folder(spark, "exports")
    ).records


def bad_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed export lines (not a record, header or blank line) for manual repair."""
    return bad_lines(_load_exports(spark, data_dir).scan_all())


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, header, valid and malformed lines per export, and flag the file to load."""
    return quality.export_file_audit(_load_exports(spark, data_dir))


def clean_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw export and return the records written to the cleaned CSV."""
    lines = _load_exports(spark, data_dir).scan(RAW_EXPORT)
    return run_cleaning(
        spark, lines, create_scratch_folder(spark, "cleaned-csv")
    ).records


def load_newest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on the latest matching export and return the resulting history table."""
    store_dir = create_scratch_folder(spark, "store")
    return run_export_load(
        spark, _load_exports(spark, data_dir), store_dir, LOAD_DATE
    ).history


def chart_named_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the raw export's watchlist games and return samples, chart lines and missing names."""
    lines = _load_exports(spark, data_dir).scan(RAW_EXPORT)
    watchlist_df = scan_table(spark, data_dir, "watchlist")
    return run_game_charts(
        spark, lines, create_scratch_folder(spark, "charts"), watchlist_df
    ).sections()
