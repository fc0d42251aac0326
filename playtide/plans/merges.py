"""Queries that merge the raw history into the stored tables or repair the stored history."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.load import open_store
from playtide.jobs.merge import run_history_merge, run_name_merge, run_store_merge
from playtide.jobs.repair import run_repair
from playtide.operators.views import top_games_avg
from playtide.plans.inputs import (
    LABELLED_ROWS_SQL,
    LOAD_DATE,
    REPAIRED_ROWS_SQL,
    load_stored_tables,
)
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import scan_table, scan_tables


def merge_history_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw history into a copy of the stored history and return the merged table."""
    history_df, raw_df = scan_tables(spark, data_dir, "player_history", "raw_history")
    return run_history_merge(
        history_df, raw_df, create_scratch_folder(spark, "history"), LOAD_DATE
    ).history


MERGE_HISTORY_UPDATES_SQL = f"""
WITH {LABELLED_ROWS_SQL},
updates AS (
    SELECT DISTINCT ON (appid, month) appid, month, avg_players, peak_players, year, month_num, date
    FROM labelled WHERE year IS NOT NULL
    ORDER BY scraped_at DESC, avg_players DESC, peak_players DESC
)
SELECT *, 'updated' AS action FROM updates SEMI JOIN player_history USING (appid, month)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN player_history USING (appid, month)
UNION ALL SELECT *, 'kept' FROM player_history ANTI JOIN updates USING (appid, month)
"""


def merge_game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new names into a copy of the games table, flagging one current name per appid."""
    games_df, raw_df = scan_tables(spark, data_dir, "games", "raw_history")
    return run_name_merge(games_df, raw_df, create_scratch_folder(spark, "games"))


MERGE_GAME_NAMES_SQL = """
WITH seen AS (
    SELECT appid, game_name, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
    FROM raw_history GROUP BY ALL
)
SELECT appid, game_name, games.appid IS NOT NULL AS was_stored, first_seen, last_seen,
    row_number() OVER (PARTITION BY appid ORDER BY last_seen DESC, game_name DESC) = 1 AS is_current
FROM games FULL JOIN seen USING (appid, game_name) WHERE game_name IS NOT NULL
"""


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw history into a copy of the store and rank games using their current names."""
    raw_df = scan_table(spark, data_dir, "raw_history")
    output_dir = create_scratch_folder(spark, "store")
    run_store_merge(data_dir, raw_df, output_dir, LOAD_DATE)
    return top_games_avg(*open_store(spark, output_dir, current_names=True))


REFRESHED_TOP_GAMES_SQL = f"""
WITH merged AS ({MERGE_HISTORY_UPDATES_SQL}), names AS ({MERGE_GAME_NAMES_SQL})
SELECT game_name, appid, avg(avg_players) AS avg_avg_players,
    max(peak_players) AS max_peak_players, count(*) AS months_tracked
FROM merged SEMI JOIN (SELECT appid FROM games UNION SELECT appid FROM raw_history) USING (appid)
LEFT JOIN (FROM names WHERE is_current) USING (appid) GROUP BY ALL
"""


def repair_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job and return one row per appid and calendar month."""
    result = run_repair(
        *load_stored_tables(spark, data_dir), create_scratch_folder(spark, "repaired")
    )
    return result.history.select(
        "appid", "date", "avg_players", "peak_players", "n_source_rows"
    )


REPAIRED_HISTORY_SQL = f"WITH {REPAIRED_ROWS_SQL} FROM repaired"
