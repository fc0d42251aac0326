"""Queries that clean and load the raw history."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.load import run_load, run_ranking
from playtide.operators import cleaning, loading
from playtide.plans.inputs import (
    LABELLED_ROWS_SQL,
    LOAD_DATE,
    NUMBERED_ROWS_SQL,
    trimmed_rows_sql,
)
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import (
    replace_table,
    scan_parquet,
    scan_table,
    scan_tables,
    table_path,
)


def raw_to_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw history, then rank games by lifetime average player count."""
    raw_df = scan_table(spark, data_dir, "raw_history")
    return run_ranking(raw_df, create_scratch_folder(spark, "store"), LOAD_DATE)


RAW_TO_TOP_GAMES_SQL = f"""
WITH {trimmed_rows_sql(2)}
SELECT pairs.game_name, appid, avg(avg_players) AS avg_avg_players,
    max(peak_players) AS max_peak_players, count(*) AS months_tracked
FROM kept JOIN (SELECT DISTINCT appid, game_name FROM kept) AS pairs USING (appid)
WHERE year IS NOT NULL
GROUP BY ALL
"""


def trim_leading_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows before each game's first three consecutive rows averaging 500+ players."""
    return cleaning.trim_leading_inactive(scan_table(spark, data_dir, "raw_history"))


TRIM_LEADING_INACTIVE_SQL = f"""
WITH {trimmed_rows_sql(3)}
SELECT appid, game_name, month, avg_players, peak_players, date FROM kept
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by the cleaning job, per game and in total."""
    return cleaning.cleaning_report(scan_table(spark, data_dir, "raw_history"))


CLEANING_REPORT_SQL = f"""
WITH {trimmed_rows_sql(2)},
counts AS (
    SELECT 'game' AS scope, game_name, rows_before, rows_after
    FROM (SELECT game_name, count(*) AS rows_before FROM numbered GROUP BY ALL)
    JOIN (SELECT game_name, count(*) AS rows_after FROM kept GROUP BY ALL) USING (game_name)
    UNION ALL
    SELECT 'total', '', (SELECT count(*) FROM raw_history), (SELECT count(*) FROM kept)
)
SELECT *, rows_before - rows_after AS rows_removed FROM counts
"""


def before_after_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist game's first five rows by month label, before and after cleaning."""
    return cleaning.sample_before_after(
        *scan_tables(spark, data_dir, "raw_history", "watchlist")
    )


BEFORE_AFTER_SAMPLE_SQL = f"""
WITH {trimmed_rows_sql(2)},
staged AS (SELECT 'before' AS stage, * FROM numbered UNION ALL SELECT 'after', * FROM kept)
SELECT game_name, stage,
    row_number() OVER (
        PARTITION BY game_name, stage ORDER BY month, avg_players, peak_players
    )::INT AS pos,
    month, avg_players, peak_players
FROM staged WHERE game_name IN (SELECT game_name FROM watchlist)
QUALIFY pos <= 5
"""


def trim_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows trimmed for thresholds of 100, 500 and 1000 and run lengths of 1, 2 and 3."""
    return cleaning.trim_parameter_sweep(scan_table(spark, data_dir, "raw_history"))


TRIM_PARAMETER_SWEEP_SQL = f"""
WITH {NUMBERED_ROWS_SQL},
ahead AS (
    SELECT game_name, rn,
        [avg_players, lead(avg_players) OVER series, lead(avg_players, 2) OVER series] AS next
    FROM numbered WINDOW series AS (PARTITION BY game_name ORDER BY rn)
),
tried AS (
    SELECT *, unnest([1, 2, 3]) AS run_length
    FROM (SELECT *, unnest([100, 500, 1000]) AS threshold FROM ahead)
),
cuts AS (
    SELECT threshold, run_length, game_name, count(*) AS n_rows,
        min(rn - 1) FILTER (
            list_count(next[1:run_length]) = run_length
            AND list_min(next[1:run_length]) >= threshold
        ) AS n_cut
    FROM tried GROUP BY ALL
)
SELECT threshold, run_length, count(n_cut) AS games_with_run,
    count(*) FILTER (n_cut > 0) AS games_trimmed,
    sum(n_rows - coalesce(n_cut, 0))::BIGINT AS rows_kept,
    sum(coalesce(n_cut, 0))::BIGINT AS rows_removed
FROM cuts GROUP BY ALL
"""


def load_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history without trimming leading inactive rows and return the history table."""
    raw_df = scan_parquet(spark, table_path(data_dir, "raw_history"))
    return run_load(raw_df, create_scratch_folder(spark, "store"), LOAD_DATE).history


LOAD_RAW_HISTORY_SQL = f"""
WITH {LABELLED_ROWS_SQL}
SELECT appid, month, avg_players, peak_players, year, month_num, date
FROM labelled WHERE year IS NOT NULL
"""


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct (appid, game_name) pairs in the raw history to the games table."""
    games_df = loading.distinct_games(scan_table(spark, data_dir, "raw_history"))
    return replace_table(games_df, create_scratch_folder(spark, "games"), "games")


DISTINCT_GAMES_SQL = "SELECT DISTINCT appid, game_name FROM raw_history"
