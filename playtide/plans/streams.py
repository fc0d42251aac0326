"""Queries that read a table as a stream, process all available data and return the result."""

from pyspark.sql import DataFrame, SparkSession

from playtide.plans.inputs import LABELLED_ROWS_SQL, load_stored_tables
from playtide.sources.storage import create_scratch_folder
from playtide.sources.tables import stream_table
from playtide.streaming import activation, forecasts, history, pages

# CTE `readings`: rows with a non-null date, deduplicated to the latest per (appid, date).
_READINGS_SQL = f"""{LABELLED_ROWS_SQL},
readings AS (
    SELECT DISTINCT ON (appid, date) * FROM labelled WHERE date IS NOT NULL
    ORDER BY scraped_at DESC, avg_players DESC, peak_players DESC
)"""


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse game pages into typed history rows, appending them as fetches arrive."""
    fetch_stream = stream_table(spark, data_dir, "game_pages")
    return pages.page_ingest(
        fetch_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a crawl's successful and failed fetches per hour."""
    fetch_stream = stream_table(spark, data_dir, "game_pages")
    return pages.fetch_health(
        fetch_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


FETCH_HEALTH_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_fetches,
    count(html) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status = 200 AND html IS NULL) AS n_no_body,
    count(*) FILTER (status <> 200) AS n_bad_status,
    count(*) FILTER (status IS NULL) AS n_no_answer
FROM game_pages GROUP BY ALL
"""


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw history stream, keeping the latest record per appid and month label."""
    raw_stream = stream_table(spark, data_dir, "raw_history")
    return history.history_upsert(
        raw_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


NEWEST_READINGS_SQL = f"""
WITH {LABELLED_ROWS_SQL}
SELECT DISTINCT ON (appid, month) appid, month, game_name, avg_players, peak_players, scraped_at
FROM labelled WHERE month IS NOT NULL
ORDER BY scraped_at DESC, avg_players DESC, peak_players DESC, game_name DESC
"""


def stream_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's yearly average and peak players from the latest record per month."""
    raw_stream = stream_table(spark, data_dir, "raw_history")
    return history.yearly_trends(
        raw_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


REVISED_YEARLY_TRENDS_SQL = f"""
WITH {_READINGS_SQL}
SELECT appid, year(date)::INT AS year, count(*) AS n_months,
    avg(avg_players) AS avg_players_year, max(peak_players) AS peak_players_year
FROM readings GROUP BY ALL
"""


def stream_activation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's first active month, as defined by the cleaning rule."""
    raw_stream = stream_table(spark, data_dir, "raw_history")
    return activation.activation_month(
        raw_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


ACTIVATION_MONTH_SQL = f"""
WITH {_READINGS_SQL},
runs AS (
    SELECT appid, date, row_number() OVER months - 1 AS n_before,
        avg_players >= 500 AND lead(avg_players) OVER months >= 500 AS starts_run
    FROM readings WINDOW months AS (PARTITION BY appid ORDER BY date)
)
SELECT appid, count(*) AS n_months, min(date) FILTER (starts_run) AS active_from,
    coalesce(min(n_before) FILTER (starts_run), 0) AS months_before
FROM runs GROUP BY appid
"""


def stream_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five games by rolling 30-day average player count for each day."""
    raw_stream = stream_table(spark, data_dir, "raw_history")
    return history.daily_leaders(
        raw_stream, create_scratch_folder(spark, "stream")
    ).catch_up()


DAILY_LEADERS_SQL = """
WITH daily AS (
    SELECT DISTINCT ON (scrape_day, appid) scraped_at::DATE AS scrape_day, appid, avg_players
    FROM raw_history WHERE contains(month, 'Last 30 Days') AND NOT isnan(avg_players)
    ORDER BY scraped_at DESC, avg_players DESC
)
SELECT scrape_day,
    row_number() OVER (PARTITION BY scrape_day ORDER BY avg_players DESC, appid)::INT AS place,
    appid, avg_players
FROM daily QUALIFY place <= 5
"""


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored game's next-month forecast with the actual value from the stream."""
    raw_stream = stream_table(spark, data_dir, "raw_history")
    output_dir = create_scratch_folder(spark, "stream")
    return forecasts.forecast_errors(
        raw_stream, output_dir, *load_stored_tables(spark, data_dir)
    ).catch_up()
