"""Views, rankings and cohorts over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from playtide.operators import cohorts, views
from playtide.plans.inputs import NAMED_ROWS_SQL, load_stored_tables
from playtide.sources.tables import scan_table

COHORT_YEAR = 2012


def latest_player_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of the rows matching each game's maximum year and month.

    The two maxima are computed independently, so they may not identify the latest period.
    """
    latest_df = views.latest_player_data(*load_stored_tables(spark, data_dir))
    return views.register_temp_view(latest_df, "latest_player_data")


LATEST_PLAYER_DATA_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
QUALIFY year = max(year) OVER (PARTITION BY appid)
    AND month_num = max(month_num) OVER (PARTITION BY appid)
"""


def latest_player_data_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of the rows in each game's chronologically latest period."""
    latest_df = views.latest_player_data(
        *load_stored_tables(spark, data_dir), chronological=True
    )
    return views.register_temp_view(latest_df, "latest_player_data_chronological")


LATEST_PLAYER_DATA_CHRONOLOGICAL_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
QUALIFY rank() OVER (PARTITION BY appid ORDER BY year DESC, month_num DESC) = 1
"""


def top_games_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of lifetime average, all-time peak and months tracked per game."""
    return views.register_temp_view(
        views.top_games_avg(*load_stored_tables(spark, data_dir)), "top_games_avg"
    )


TOP_GAMES_AVG_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, appid, avg(avg_players) AS avg_avg_players,
    max(peak_players) AS max_peak_players, count(*) AS months_tracked
FROM named GROUP BY ALL
"""


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of average and peak players per game and year."""
    return views.register_temp_view(
        views.yearly_trends(*load_stored_tables(spark, data_dir)), "yearly_trends"
    )


YEARLY_TRENDS_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, year, avg(avg_players) AS avg_players_year, max(peak_players) AS peak_players_year
FROM named GROUP BY appid, game_name, year
"""


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count, record count and year range of the stored tables."""
    return views.database_summary(*load_stored_tables(spark, data_dir))


DATABASE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM games) AS n_games, count(*) AS n_records,
    min(year) AS min_year, max(year) AS max_year
FROM player_history
"""


def top_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows by latest average player count, formatted for display."""
    return views.top_latest(*load_stored_tables(spark, data_dir))


TOP_LATEST_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_players DESC, appid, game_name)::INT AS place,
    game_name, avg_players,
    format('{{:,}}', round_even(avg_players, 0)::BIGINT) AS avg_players_text
FROM ({LATEST_PLAYER_DATA_SQL})
QUALIFY place <= 5
"""

# Spark SQL over the registered views. yearly_trends has no appid, so the join key is game_name.
# The REBALANCE hint gives that join its own shuffle, so skewed partitions can be split.
_LATEST_AGAINST_LIFETIME = """
WITH best_years AS (
    SELECT /*+ REBALANCE */ game_name, max(avg_players_year) AS best_year_avg
    FROM yearly_trends GROUP BY game_name
),
records AS (
    SELECT game_name, appid, avg_avg_players AS lifetime_avg, best_year_avg
    FROM top_games_avg JOIN best_years USING (game_name)
)
SELECT game_name, appid, avg_players AS latest_avg, lifetime_avg, best_year_avg,
    try_divide(avg_players, lifetime_avg) AS latest_to_lifetime
FROM latest_player_data JOIN records USING (game_name, appid)
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and compare each game's latest, lifetime and best-year averages."""
    views.register_views(*load_stored_tables(spark, data_dir))
    return spark.sql(_LATEST_AGAINST_LIFETIME)


LATEST_AGAINST_LIFETIME_SQL = f"""
WITH lifetimes AS (SELECT appid, avg(avg_players) AS lifetime_avg FROM player_history GROUP BY ALL),
best_years AS (
    SELECT game_name, max(avg_players_year) AS best_year_avg FROM ({YEARLY_TRENDS_SQL}) GROUP BY ALL
)
SELECT game_name, appid, avg_players AS latest_avg, lifetime_avg, best_year_avg,
    avg_players / nullif(lifetime_avg, 0) AS latest_to_lifetime
FROM ({LATEST_PLAYER_DATA_SQL}) JOIN lifetimes USING (appid) JOIN best_years USING (game_name)
"""


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five games by average player count for each month."""
    return views.monthly_leaderboard(*load_stored_tables(spark, data_dir))


MONTHLY_LEADERBOARD_SQL = f"""
WITH {NAMED_ROWS_SQL},
best AS (
    SELECT date, appid, min(game_name) AS game_name, max(avg_players) AS avg_players
    FROM named WHERE date IS NOT NULL AND avg_players IS NOT NULL GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY avg_players DESC, appid)::INT AS place,
    appid, game_name, avg_players
FROM best QUALIFY place <= 5
"""


def tracked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history joined to game names, numbered in the overview charts' sort order."""
    return cohorts.get_tracked_history(*load_stored_tables(spark, data_dir))


TRACKED_HISTORY_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT row_number() OVER (
        ORDER BY game_name NULLS FIRST, year, month_num, appid, month,
            avg_players NULLS FIRST, peak_players NULLS FIRST
    ) AS pos,
    game_name, appid, month, avg_players, peak_players, year
FROM named
"""


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appids first observed in 2012, including those without a game name."""
    return cohorts.get_cohort_members(
        scan_table(spark, data_dir, "player_history"), COHORT_YEAR
    )


COHORT_MEMBERS_SQL = f"""
SELECT appid FROM player_history WHERE year = {COHORT_YEAR}
EXCEPT SELECT appid FROM player_history WHERE year < {COHORT_YEAR}
"""


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the games first observed in 2012, by game and period."""
    return cohorts.get_cohort_history(*load_stored_tables(spark, data_dir), COHORT_YEAR)


COHORT_HISTORY_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, appid, month, avg_players, peak_players, year FROM named
QUALIFY min(year) OVER (PARTITION BY appid) = {COHORT_YEAR}
"""


def cohort_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into cohorts by first observed year and return their size and yearly activity."""
    return cohorts.build_cohort_year_matrix(
        scan_table(spark, data_dir, "player_history")
    )


COHORT_YEAR_MATRIX_SQL = """
WITH members AS (SELECT *, min(year) OVER (PARTITION BY appid) AS first_year FROM player_history),
sizes AS (SELECT first_year, count(DISTINCT appid) AS cohort_size FROM members GROUP BY ALL)
SELECT first_year, year, cohort_size, count(DISTINCT appid) AS n_games,
    avg(avg_players) AS avg_players_year, max(peak_players) AS peak_players_year
FROM members JOIN sizes USING (first_year) GROUP BY ALL
"""
