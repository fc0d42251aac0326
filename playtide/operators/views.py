"""Summary views and rankings over the games and history tables.

History is aggregated by app ID before it is joined to game names, so hot keys are reduced
map-side and a renamed game is aggregated only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
)

from playtide.functions.numbers import format_metric
from playtide.operators.joins import join_games, join_lookup, union_all
from playtide.operators.ordering import salted_sort, top_k_rows, top_k_rows_per_group

NAMED_HISTORY_COLUMNS = (
    "game_name",
    "appid",
    "month",
    "avg_players",
    "peak_players",
    "year",
)


def yearly_aggregates() -> list[Column]:
    """Return the yearly aggregates: unweighted mean of monthly averages and maximum peak."""
    return [
        avg("avg_players").alias("avg_players_year"),
        F.max("peak_players").alias("peak_players_year"),
    ]


def year_range() -> list[Column]:
    """Return the ``min_year`` and ``max_year`` aggregates."""
    return [F.min("year").alias("min_year"), F.max("year").alias("max_year")]


def _get_latest_rows(
    games: DataFrame, history: DataFrame, chronological: bool
) -> DataFrame:
    if chronological:
        yearly_df = history.groupBy("appid", "year").agg(
            F.max("month_num").alias("month_num")
        )
        grouped = yearly_df.groupBy("appid")
        last_month = max_by("month_num", "year")
    else:
        grouped = history.groupBy("appid")
        last_month = F.max("month_num")
    latest_periods = grouped.agg(
        F.max("year").alias("year"), last_month.alias("month_num")
    )
    latest_df = join_lookup(
        history, latest_periods, latest_periods.columns, "left_semi"
    )
    return join_games(latest_df, games).select(*NAMED_HISTORY_COLUMNS)


def latest_player_data(
    games: DataFrame, history: DataFrame, chronological: bool = False
) -> DataFrame:
    """Return each game's rows for its latest period, highest average first, keeping all ties.

    By default the latest period combines a game's maximum year with its maximum month
    number from *any* year, as existing reports expect. A game seen in December 2024 and
    February 2025 is therefore looked up at December 2025 and returns no row. Set
    ``chronological`` to use the actual most recent month.
    """
    latest_df = _get_latest_rows(games, history, chronological)
    return salted_sort(latest_df, [desc("avg_players"), "appid"])


def top_games_avg(games: DataFrame, history: DataFrame) -> DataFrame:
    """Return each game's lifetime average, all-time peak and row count, highest average first."""
    lifetime_stats = history.groupBy("appid").agg(
        avg("avg_players").alias("avg_avg_players"),
        F.max("peak_players").alias("max_peak_players"),
        count("*").alias("months_tracked"),
    )
    return (
        join_lookup(games, lifetime_stats, ["appid"])
        .select("game_name", *lifetime_stats.columns)
        .orderBy(desc("avg_avg_players"), "appid", "game_name")
    )


def yearly_trends(games: DataFrame, history: DataFrame) -> DataFrame:
    """Return each game's mean and peak per stored year. IDs that share a name stay separate."""
    yearly_stats = history.groupBy("appid", "year").agg(*yearly_aggregates())
    return (
        join_games(yearly_stats, games)
        .orderBy("game_name", "year", "appid")
        .select("game_name", "year", "avg_players_year", "peak_players_year")
    )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` and return ``df``."""
    df.createOrReplaceTempView(name)
    return df


def register_views(games: DataFrame, history: DataFrame) -> None:
    """Register both tables and the three summaries as temporary views for ``spark.sql``."""
    register_temp_view(games, "games")
    register_temp_view(history, "player_history")
    register_temp_view(latest_player_data(games, history), "latest_player_data")
    register_temp_view(top_games_avg(games, history), "top_games_avg")
    register_temp_view(yearly_trends(games, history), "yearly_trends")


def database_summary(games: DataFrame, history: DataFrame) -> DataFrame:
    """Return a single row with both tables' row counts and the range of stored years."""
    tagged_df = union_all(
        games.select(lit(True).alias("is_game")),
        history.select(lit(False).alias("is_game"), "year"),
    )
    return tagged_df.agg(
        count_if("is_game").alias("n_games"),
        count_if(~col("is_game")).alias("n_records"),
        *year_range(),
    )


def top_latest(
    games: DataFrame, history: DataFrame, k: int = 5, chronological: bool = False
) -> DataFrame:
    """Return the top ``k`` rows of ``latest_player_data``, adding the average as formatted text."""
    order = [desc("avg_players"), "appid", asc_nulls_last("game_name")]
    return top_k_rows(_get_latest_rows(games, history, chronological), order, k).select(
        "place",
        "game_name",
        "avg_players",
        format_metric(col("avg_players")).alias("avg_players_text"),
    )


def monthly_leaderboard(games: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` games by average players for each month.

    Each app ID appears at most once per month, under its lexicographically smallest name.
    """
    names = games.groupBy("appid").agg(F.min("game_name").alias("game_name"))
    monthly_max = (
        history.filter(col("date").isNotNull() & col("avg_players").isNotNull())
        .groupBy("appid", "date")
        .agg(F.max("avg_players").alias("avg_players"))
    )
    order = [desc("avg_players"), "appid"]
    return top_k_rows_per_group(
        join_games(monthly_max, names), ["date"], order, k
    ).select("date", "place", "appid", "game_name", "avg_players")
