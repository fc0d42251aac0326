"""Queries that profile the raw history and run data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from playtide.operators import identity, profiling, quality, sketches
from playtide.plans.inputs import LABELLED_ROWS_SQL, LOAD_DATE, load_stored_tables
from playtide.sources.tables import scan_table, scan_tables


def _load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_history").drop("scraped_at")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw history's row and column counts and exact distinct name and appid counts."""
    return profiling.dataset_profile(_load_raw_records(spark, data_dir))


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, 5 AS n_cols,
    count(DISTINCT game_name) AS n_games, count(DISTINCT appid) AS n_appids
FROM raw_history
"""


def records_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per game name."""
    return profiling.records_per_game(_load_raw_records(spark, data_dir))


RECORDS_PER_GAME_SQL = """
SELECT game_name, count(*) AS n_records FROM raw_history WHERE game_name IS NOT NULL GROUP BY ALL
"""


def top_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten game names by raw record count."""
    return profiling.top_by_records(_load_raw_records(spark, data_dir))


TOP_BY_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_records DESC, game_name)::INT AS place, *
FROM ({RECORDS_PER_GAME_SQL})
QUALIFY place <= 10
"""


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each month label strictly and leniently, and flag whether the results agree."""
    return profiling.parse_month_labels(_load_raw_records(spark, data_dir), LOAD_DATE)


PARSE_MONTH_LABELS_SQL = f"""
WITH {LABELLED_ROWS_SQL}
SELECT month, count(*) AS n_rows, date, year, month_num,
    coalesce(year(date) = year AND month(date) = month_num, false) AS agree
FROM labelled WHERE month IS NOT NULL GROUP BY ALL
"""


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique key, foreign key and not-null constraint violations in the stored tables."""
    return quality.constraint_report(*load_stored_tables(spark, data_dir))


CONSTRAINT_REPORT_SQL = """
SELECT 'games_appid_unique' AS rule, count(*) - count(DISTINCT appid) AS violations FROM games
UNION ALL SELECT 'games_game_name_not_null', count(*) - count(game_name) FROM games
UNION ALL SELECT 'history_appid_in_games', count(*)
    FROM player_history ANTI JOIN games USING (appid)
UNION ALL SELECT 'history_month_not_null', count(*) - count(month) FROM player_history
UNION ALL SELECT 'history_avg_players_not_null', count(*) - count(avg_players) FROM player_history
UNION ALL SELECT 'history_peak_players_not_null', count(*) - count(peak_players) FROM player_history
UNION ALL SELECT 'history_date_not_null', count(*) - count(date) FROM player_history
"""


def series_continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, conflicting and missing months per appid in the stored history."""
    return quality.series_continuity_report(
        scan_table(spark, data_dir, "player_history")
    )


SERIES_CONTINUITY_REPORT_SQL = """
WITH months AS (
    SELECT appid, date_trunc('month', date) AS first_day, count(*) AS n,
        count(DISTINCT (avg_players, peak_players)) AS n_readings
    FROM player_history GROUP BY ALL
),
gaps AS (
    SELECT *, coalesce(
        date_diff('month', lag(first_day) OVER (PARTITION BY appid ORDER BY first_day), first_day),
        1
    ) - 1 AS gap
    FROM months
)
SELECT appid, sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (first_day IS NULL), 0)::BIGINT AS undated_rows,
    count(first_day) AS n_months,
    n_rows - undated_rows - n_months AS repeated_rows,
    count(first_day) FILTER (n_readings > 1) AS conflicting_months,
    sum(gap)::BIGINT AS missing_months, max(gap) AS longest_gap
FROM gaps GROUP BY appid
"""


def game_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and raw appids into connected components linked by renames and shared names."""
    return identity.game_identity_groups(
        *scan_tables(spark, data_dir, "games", "raw_history")
    )


GAME_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT appid, game_name FROM games UNION SELECT appid, game_name FROM raw_history
),
reached(appid, other) AS (
    SELECT appid, appid FROM pairs
    UNION
    SELECT reached.appid, far.appid FROM reached
    JOIN pairs AS near ON near.appid = reached.other
    JOIN pairs AS far ON far.game_name = near.game_name
)
SELECT reached.appid, min(other) AS group_id,
    count(DISTINCT other) AS n_appids, count(DISTINCT game_name) AS n_names
FROM reached JOIN pairs ON pairs.appid = reached.other GROUP BY ALL
"""


def approx_games_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct appid and game name counts per year in the raw history."""
    return sketches.approx_games_per_year(_load_raw_records(spark, data_dir))


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the monthly averages per year, to help choose a cleaning threshold."""
    return sketches.approx_player_quantiles(_load_raw_records(spark, data_dir))


def approx_top_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.2% of non-null game names) without counting every name."""
    return sketches.approx_top_by_records(_load_raw_records(spark, data_dir))
