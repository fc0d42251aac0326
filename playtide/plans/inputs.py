"""Shared query inputs, provided as DataFrame loaders and SQL CTEs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.functions.months import MONTH_NAMES
from playtide.operators.features import build_features, chronological_split
from playtide.operators.series import SeriesSet
from playtide.sources.tables import scan_tables

# Run date for the queries' loads and merges; sets the year and month of "Last 30 Days" rows.
LOAD_DATE = datetime.date(2025, 8, 15)


def load_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the ``games`` and ``player_history`` tables."""
    return scan_tables(spark, data_dir, "games", "player_history")


def load_features(spark: SparkSession, data_dir: str) -> SeriesSet:
    """Build features from the stored tables, dropping ``peak_players`` since no model uses it."""
    games_df, history_df = load_stored_tables(spark, data_dir)
    return build_features(games_df, history_df.drop("peak_players"))


def load_split(spark: SparkSession, data_dir: str) -> SeriesSet:
    """Split the output of ``load_features`` with six validation and two test rows per game."""
    return chronological_split(load_features(spark, data_dir))


# CTE `labelled`: raw_history with month labels parsed both strictly and leniently,
# and NaN averages replaced with null.
LABELLED_ROWS_SQL = rf"""
split_labels AS (
    SELECT *, regexp_extract_all(month, '[^\s\v\x85\pZ]+') AS words FROM raw_history
),
label_years AS (
    SELECT *, contains(month, 'Last 30 Days') AS running,
        CASE WHEN regexp_full_match(words[2], '[+-]?[0-9]+')
            THEN try_cast(words[2] AS INT) END AS word_year
    FROM split_labels
),
labelled AS (
    SELECT appid, game_name, month, peak_players, scraped_at,
        CASE WHEN NOT isnan(avg_players) THEN avg_players END AS avg_players,
        CASE WHEN running THEN {LOAD_DATE.year} ELSE word_year END AS year,
        CASE WHEN running THEN {LOAD_DATE.month} WHEN word_year IS NOT NULL
            THEN coalesce(list_position({list(MONTH_NAMES)}, words[1]), 1) END AS month_num,
        CASE WHEN regexp_full_match(month, '[A-Za-z]+[\s\v\x85\pZ]+[0-9]{{4}}') AND word_year > 0
            THEN make_date(
                word_year,
                list_position({[name.lower() for name in MONTH_NAMES]}, lower(words[1])),
                1
            ) END AS date
    FROM label_years
)"""

# CTE `numbered`: rows of `labelled` with a non-null game_name, plus a per-game row number `rn`.
NUMBERED_ROWS_SQL = f"""{LABELLED_ROWS_SQL},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY game_name ORDER BY date, appid, month, avg_players, peak_players
    ) AS rn
    FROM labelled WHERE game_name IS NOT NULL
)"""


def trimmed_rows_sql(run_length: int) -> str:
    """Build the ``kept`` CTE, which trims each game's leading inactive rows from ``numbered``.

    Rows are kept from the first run of at least ``run_length`` consecutive active rows onward.
    Games with no such run are not trimmed.
    """
    return f"""{NUMBERED_ROWS_SQL},
active AS (
    SELECT game_name, rn, rn - row_number() OVER (PARTITION BY game_name ORDER BY rn) AS streak
    FROM numbered WHERE avg_players >= 500
),
streaks AS (
    SELECT game_name, min(rn) AS start FROM active
    GROUP BY game_name, streak HAVING count(*) >= {run_length}
),
kept AS (
    SELECT numbered.* FROM numbered
    LEFT JOIN (SELECT game_name, min(start) AS start FROM streaks GROUP BY ALL) USING (game_name)
    WHERE rn >= coalesce(start, 1)
)"""


# CTE `repaired`: one row per month for each appid in games. Duplicates resolve to the highest
# average, and missing months are linearly interpolated.
REPAIRED_ROWS_SQL = """
readings AS (
    SELECT DISTINCT ON (appid, day) appid, date_trunc('month', date)::DATE AS day,
        avg_players AS y, peak_players AS peak, count(*) OVER (PARTITION BY appid, day) AS n
    FROM player_history SEMI JOIN games USING (appid)
    WHERE date IS NOT NULL AND avg_players IS NOT NULL ORDER BY y DESC, peak DESC
),
calendar AS (
    SELECT appid, unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH))::DATE AS date
    FROM readings GROUP BY appid
),
repaired AS (
    SELECT calendar.appid, date,
        if(a.day = date, a.y, a.y + (b.y - a.y)
            * date_diff('month', a.day, date) / date_diff('month', a.day, b.day)) AS avg_players,
        if(a.day = date, a.peak, NULL) AS peak_players, if(a.day = date, a.n, 0) AS n_source_rows
    FROM calendar
    ASOF JOIN readings a ON a.appid = calendar.appid AND date >= a.day
    ASOF JOIN readings b ON b.appid = calendar.appid AND date <= b.day
)"""

# CTE `named`: player_history joined to games; rows fan out when an appid has several names.
NAMED_ROWS_SQL = """
named AS (SELECT * FROM player_history JOIN games USING (appid))"""

# CTE `usable`: complete feature rows with `pos` and `split`. CTE `train`: its training rows.
USABLE_ROWS_SQL = f"""{NAMED_ROWS_SQL},
lagged AS (
    SELECT game_name, date, avg_players, peak_players, month(date)::INT AS month_num,
        row_number() OVER series AS rn,
        lag(avg_players, 1) OVER series AS lag1,
        lag(avg_players, 2) OVER series AS lag2,
        lag(avg_players, 3) OVER series AS lag3
    FROM named WHERE game_name IS NOT NULL
    WINDOW series AS (PARTITION BY game_name ORDER BY date, appid, avg_players, peak_players)
),
usable AS MATERIALIZED (
    SELECT *, (lag1 + lag2 + lag3) / 3 AS ma3,
        sin(2 * pi() * month_num / 12) AS month_sin,
        cos(2 * pi() * month_num / 12) AS month_cos,
        row_number() OVER (PARTITION BY game_name ORDER BY rn) AS pos,
        CASE WHEN row_number() OVER from_end <= 2 THEN 'test'
            WHEN row_number() OVER from_end <= 8 THEN 'validation' ELSE 'train' END AS split
    FROM lagged WHERE date IS NOT NULL AND avg_players + lag1 + lag2 + lag3 IS NOT NULL
    WINDOW from_end AS (PARTITION BY game_name ORDER BY rn DESC)
),
train AS (SELECT * FROM usable WHERE split = 'train')"""


def error_metrics_sql(forecast_expr: str) -> str:
    """Build the MAE, RMSE and MAPE aggregate expressions for a forecast of ``avg_players``."""
    error_expr = f"(avg_players - ({forecast_expr}))"
    return f"""avg(abs({error_expr})) AS mae,
    sqrt(avg({error_expr} ** 2)) AS rmse,
    100 * avg(CASE WHEN avg_players = 0 THEN 0 ELSE abs({error_expr} / avg_players) END) AS mape"""
