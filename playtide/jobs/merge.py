"""Merge jobs: upsert newly collected rows into the stored history and game names."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from playtide.jobs.actions import write_report, run_concurrently
from playtide.jobs.load import get_latest_top_games, open_store
from playtide.operators import merging, views
from playtide.schemas import TABLE_SCHEMAS, require_columns
from playtide.sources.storage import staged
from playtide.sources.tables import (
    replace_table,
    scan_parquet,
    scan_table,
    table_path,
    write_table,
)
from playtide.sources.versions import new_version, resolve_path


@dataclass(frozen=True)
class MergeResult:
    """Outputs of a merge job, read back from storage, and a report of row counts per action."""

    history: DataFrame
    rows_without_year: DataFrame
    report: dict


def run_history_merge(
    history: DataFrame, raw_df: DataFrame, output: str, as_of: datetime.date
) -> MergeResult:
    """Upsert ``raw_df`` into ``history`` and write the result as a new version of ``output``.

    ``history`` may be the current version of the same output; it is not modified.
    """
    with new_version(history.sparkSession, output) as version_dir:
        result = _write_history(history, raw_df, version_dir, as_of)
        write_report(history.sparkSession, version_dir, result.report)
    return result


def run_name_merge(games: DataFrame, raw_df: DataFrame, output: str) -> DataFrame:
    """Write existing and incoming names as a new version, flagging one current name per id."""
    return replace_table(merging.merge_game_names(games, raw_df), output, "games")


def run_store_merge(
    store: str, raw_df: DataFrame, output: str, as_of: datetime.date
) -> MergeResult:
    """Upsert into both tables of ``store`` and commit them as one new version of ``output``.

    ``output`` may be the store itself and can be opened like the output of a load. Its games
    table retains previous names and ids with no name. The registered views and the report's
    game count, record count, year range and top games use each id's current name.
    """
    spark = raw_df.sparkSession
    store_dir = resolve_path(spark, store)
    games = scan_parquet(spark, table_path(store_dir, "games"))
    with new_version(spark, output) as version_dir:
        result, merged_games = run_concurrently(
            spark,
            lambda: _write_history(
                scan_table(spark, store_dir, "player_history"),
                raw_df,
                version_dir,
                as_of,
            ),
            lambda: write_table(
                merging.merge_games(games, raw_df), version_dir, "games"
            ),
        )
        tables = merging.current_names(merged_games), result.history
        summary, top_games = run_concurrently(
            spark,
            views.database_summary(*tables).first,
            lambda: get_latest_top_games(*tables),
        )
        result.report.update(summary.asDict(), top_latest=top_games)
        write_report(spark, version_dir, result.report)
    open_store(spark, output, current_names=True)
    return result


def _write_history(
    history: DataFrame, raw_df: DataFrame, version_dir: str, as_of: datetime.date
) -> MergeResult:
    require_columns(raw_df, TABLE_SCHEMAS["raw_history"])
    actions_obs = Observation()
    count_exprs = [
        count_if(col("action") == action).alias(action)
        for action in merging.MERGE_ACTIONS
    ]

    def write_merged() -> DataFrame:
        with staged(merging.build_history_updates(history, raw_df, as_of)) as updates:
            merged_df = merging.apply_updates(history, updates).observe(
                actions_obs, *count_exprs
            )
            return write_table(merged_df, version_dir, "player_history")

    merged_history, missing_year_df = run_concurrently(
        raw_df.sparkSession,
        write_merged,
        lambda: write_table(
            merging.rows_without_year(raw_df, as_of), version_dir, "rows_without_year"
        ),
    )
    return MergeResult(merged_history, missing_year_df, actions_obs.get)
