"""History with game names, sorted for charting, for all games or a single first-year cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from playtide.operators.joins import join_games, join_lookup
from playtide.operators.ordering import (
    compute_num_partitions,
    add_row_number,
    salted_sort,
)
from playtide.operators.views import NAMED_HISTORY_COLUMNS

# Sort by game and period. The other columns are tie-breakers that keep the order deterministic.
_CHART_ORDER = (
    "game_name",
    "year",
    "month_num",
    "appid",
    "month",
    "avg_players",
    "peak_players",
)


def get_cohort_members(history_df: DataFrame, first_year: int) -> DataFrame:
    """Return the app ids whose earliest stored year is ``first_year``."""
    first_years_df = history_df.groupBy("appid").agg(F.min("year").alias("first_year"))
    return first_years_df.filter(col("first_year") == first_year).select("appid")


def get_cohort_rows(
    games_df: DataFrame, history_df: DataFrame, first_year: int
) -> DataFrame:
    """Return all history rows of a cohort's games, unsorted and joined with their names."""
    members_df = join_lookup(
        games_df, get_cohort_members(history_df, first_year), ["appid"], "left_semi"
    )
    return join_lookup(history_df, members_df, ["appid"])


def sort_by_game_period(named_history_df: DataFrame) -> DataFrame:
    """Sort rows by game name, stored year and month number."""
    return salted_sort(
        named_history_df,
        _CHART_ORDER,
        compute_num_partitions(named_history_df.sparkSession, None),
    )


def get_cohort_history(
    games_df: DataFrame, history_df: DataFrame, first_year: int
) -> DataFrame:
    """Return the full history of games first seen in ``first_year``, sorted by game and period."""
    cohort_df = get_cohort_rows(games_df, history_df, first_year)
    return sort_by_game_period(cohort_df).select(*NAMED_HISTORY_COLUMNS)


def get_tracked_history(games_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return all history with game names and a row number ``pos`` ordered by game and period."""
    joined_df = join_games(history_df, games_df).select(*_CHART_ORDER)
    num_partitions = compute_num_partitions(history_df.sparkSession, history_df.count())
    numbered_df = add_row_number(joined_df, _CHART_ORDER, "pos", n_tasks=num_partitions)
    return numbered_df.select("pos", *NAMED_HISTORY_COLUMNS)


def build_cohort_year_matrix(history_df: DataFrame) -> DataFrame:
    """Aggregate the number of tracked games and their activity by first-year cohort and year."""
    game_years_df = history_df.groupBy("appid", "year").agg(
        F.sum("avg_players").alias("total"),
        count("avg_players").alias("n_values"),
        F.max("peak_players").alias("peak"),
    )
    # Partitions of both windows hold one row per year. Every member has rows in the cohort's
    # first year, so the maximum game count is the cohort size.
    return (
        game_years_df.withColumn(
            "first_year", F.min("year").over(Window.partitionBy("appid"))
        )
        .groupBy("first_year", "year")
        .agg(
            count("*").alias("n_games"),
            try_divide(F.sum("total"), F.sum("n_values")).alias("avg_players_year"),
            F.max("peak").alias("peak_players_year"),
        )
        .select(
            "first_year",
            "year",
            F.max("n_games")
            .over(Window.partitionBy("first_year"))
            .alias("cohort_size"),
            "n_games",
            "avg_players_year",
            "peak_players_year",
        )
    )
