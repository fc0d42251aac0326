"""Queries that produce chart data."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.chart import run_trend_charts
from playtide.operators import charts
from playtide.plans.inputs import NAMED_ROWS_SQL, trimmed_rows_sql, load_stored_tables
from playtide.plans.reports import COHORT_YEAR
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import scan_tables

_CAPTION_SQL = (
    "'Data: ' || strftime(min(date), '%B %Y') || ' to ' || strftime(max(date), '%B %Y')"
)


def trend_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned average and peak series, with a date-range caption, for watchlist games."""
    raw_df, watchlist = scan_tables(spark, data_dir, "raw_history", "watchlist")
    return run_trend_charts(
        raw_df, create_scratch_folder(spark, "charts"), watchlist
    ).panels


TREND_PANELS_SQL = f"""
WITH {trimmed_rows_sql(2)},
captions AS (SELECT game_name, {_CAPTION_SQL} AS range_label FROM kept GROUP BY game_name)
SELECT game_name, date, avg_players, peak_players, range_label
FROM kept JOIN captions USING (game_name) SEMI JOIN watchlist USING (game_name)
"""


def missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist names that have no rows in the raw history."""
    return charts.missing_games(
        *scan_tables(spark, data_dir, "watchlist", "raw_history")
    )


MISSING_GAMES_SQL = """
SELECT game_name, count(*) AS n_requests FROM watchlist ANTI JOIN raw_history USING (game_name)
WHERE game_name IS NOT NULL GROUP BY ALL
"""


def series_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored game's first and last month and its overview panel caption."""
    return charts.get_series_date_range(*load_stored_tables(spark, data_dir))


SERIES_DATE_RANGE_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, count(date) AS n_points, min(date) AS start_date, max(date) AS end_date,
    {_CAPTION_SQL} AS range_label
FROM named WHERE game_name IS NOT NULL GROUP BY game_name
"""


def overview_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and peak series, with a date-range caption, for every stored game."""
    return charts.build_overview_panels(*load_stored_tables(spark, data_dir))


OVERVIEW_PANELS_SQL = f"""
WITH {NAMED_ROWS_SQL},
captions AS (SELECT game_name, {_CAPTION_SQL} AS range_label FROM named GROUP BY game_name)
SELECT game_name, date, avg_players, peak_players, range_label
FROM named JOIN captions USING (game_name)
"""


def yearly_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of monthly average against year for the first five games by name."""
    return charts.build_yearly_scatter(*load_stored_tables(spark, data_dir))


YEARLY_SCATTER_SQL = f"""
WITH {NAMED_ROWS_SQL}
SELECT game_name, year, avg_players FROM named WHERE game_name IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY game_name) <= 5
"""


def cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered series of monthly averages for each game first observed in 2012."""
    return charts.build_cohort_lines(*load_stored_tables(spark, data_dir), COHORT_YEAR)


COHORT_LINES_SQL = f"""
WITH {NAMED_ROWS_SQL},
cohort AS (SELECT * FROM named QUALIFY min(year) OVER (PARTITION BY appid) = {COHORT_YEAR})
SELECT game_name,
    row_number() OVER (
        PARTITION BY game_name ORDER BY year, month_num, appid, month, avg_players
    ) AS pos,
    month, avg_players
FROM cohort WHERE game_name IS NOT NULL
"""
