"""Build the tables for the trend charts. Rendering is left to a plotting tool."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from playtide.functions.months import range_label
from playtide.operators.cleaning import JOB_RULE, ActivityRule, mark_active
from playtide.operators.cohorts import get_cohort_rows
from playtide.operators.joins import (
    Names,
    join_games,
    join_lookup,
    create_names_df,
    materialize_filtered_games,
)
from playtide.operators.ordering import compute_num_partitions, salted_sort
from playtide.operators.profiling import distinct_names
from playtide.operators.series import GAME_KEY, SeriesSet
from playtide.sources.storage import materialize

_PANEL_COLUMNS = ("game_name", "date", "avg_players", "peak_players", "range_label")


def sort_chronological(
    df: DataFrame, keys: Sequence[str] = GAME_KEY, n_rows: int | None = None
) -> DataFrame:
    """Sort by series and date, nulls last. The ``n_rows`` estimate sets the partition count."""
    n_partitions = compute_num_partitions(df.sparkSession, n_rows)
    return salted_sort(df, [*keys, asc_nulls_last("date")], n_partitions)


def build_trend_panels(
    raw: DataFrame, names: Names = None, rule: ActivityRule = JOB_RULE
) -> DataFrame:
    """Return the requested games' cleaned average and peak series, with date range labels."""
    requested_df = materialize_filtered_games(raw, names)
    active_df = mark_active(requested_df, rule).filter("kept")
    points = active_df.withColumn(
        "range_label", range_label(col("start_date"), col("end_date"))
    )
    return sort_chronological(points, n_rows=requested_df.count()).select(
        *_PANEL_COLUMNS
    )


def build_trend_lines(marked_df: DataFrame) -> DataFrame:
    """Return the ``kept`` rows from ``mark_active``, with ``pos`` and a date range label."""
    sort_cols = [
        asc_nulls_last(name)
        for name in ("date", "month", "avg_players", "peak_players")
    ]
    lines = SeriesSet.of(marked_df.filter("kept"), GAME_KEY, sort_cols).rows
    return lines.withColumn(
        "range_label", range_label(col("start_date"), col("end_date"))
    )


def missing_games(names: DataFrame | Collection[str], history: DataFrame) -> DataFrame:
    """Return the requested names that are not in ``history``, with a request count for each."""
    return (
        create_names_df(history.sparkSession, names)
        .filter(col("game_name").isNotNull())
        .groupBy("game_name")
        .agg(count("*").alias("n_requests"))
        .join(distinct_names(history), "game_name", "left_anti")
    )


def get_series_date_range(games: DataFrame, history: DataFrame) -> DataFrame:
    """Return the dated row count, first and last month, and date range label per game name."""
    date_ranges = history.groupBy("appid").agg(
        count("date").alias("n_points"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return (
        join_lookup(games.filter(col("game_name").isNotNull()), date_ranges, ["appid"])
        .groupBy("game_name")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
        .withColumn("range_label", range_label(col("start_date"), col("end_date")))
    )


def build_overview_panels(games: DataFrame, history: DataFrame) -> DataFrame:
    """Return every stored game's average and peak series, labelled like ``build_trend_panels``."""
    range_labels = get_series_date_range(games, history).select(
        "game_name", "range_label"
    )
    points = history.join(
        materialize(join_lookup(games, range_labels, GAME_KEY)), "appid"
    )
    return sort_chronological(points, n_rows=history.count()).select(*_PANEL_COLUMNS)


def filter_first_games(df: DataFrame, n: int = 5) -> DataFrame:
    """Return all rows for the first ``n`` game names in code point order."""
    return df.join(
        distinct_names(df).orderBy("game_name").limit(n), "game_name", "left_semi"
    )


def build_yearly_scatter(games: DataFrame, history: DataFrame, n: int = 5) -> DataFrame:
    """Return monthly averages with their year for the first ``n`` game names that have history."""
    games_with_history = join_lookup(
        games, history.select("appid").distinct(), ["appid"], "left_semi"
    )
    return join_games(history, filter_first_games(games_with_history, n)).select(
        "game_name", "year", "avg_players"
    )


def build_cohort_lines(
    games: DataFrame, history: DataFrame, first_year: int
) -> DataFrame:
    """Return a series of monthly averages for each game name in a cohort, numbered by ``pos``."""
    sort_cols = ["year", "month_num", "appid", "month"]
    points = get_cohort_rows(games, history, first_year).select(
        "game_name", *sort_cols, "avg_players"
    )
    lines = SeriesSet.of(
        materialize(points), GAME_KEY, [*sort_cols, asc_nulls_last("avg_players")]
    )
    return lines.rows.select("game_name", "pos", "month", "avg_players")
