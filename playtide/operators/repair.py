"""Resampling to one row per game and calendar month, and seasonal decomposition of the result.

After deduplication a series has at most one row per calendar month, so windows partitioned
by app ID are safe from skew here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    trunc,
    when,
)

from playtide.functions.months import month_index
from playtide.operators.joins import join_lookup

_MONTHS_PER_YEAR = 12
# Below this RMS, remainders are rounding noise and outlier scores would be meaningless.
_MIN_SCALE = 1e-4


def with_rejection_reason(games: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a row is invalid, or null for a valid row."""
    known_ids = games.groupBy("appid").agg(lit(True).alias("is_known"))
    reason = (
        when(isnull("is_known"), "unknown_game")
        .when(isnull("date"), "no_date")
        .when(isnull("avg_players"), "no_average")
    )
    return join_lookup(history, known_ids, ["appid"], "left").select(
        *history.columns, reason.alias("reason")
    )


def repair_months(valid_df: DataFrame) -> DataFrame:
    """Return one row per app ID and month, from its first observation to its last.

    Duplicates resolve to the row with the highest average, then the highest peak, and
    ``n_source_rows`` counts the month's input rows. Missing months get a linearly
    interpolated average and a null peak.
    """
    deduplicated = valid_df.groupBy("appid", trunc("date", "month").alias("date")).agg(
        F.max(struct("avg_players", "peak_players")).alias("best"),
        count("*").alias("n_rows"),
    )
    average = col("best.avg_players")
    month = month_index(col("date"))
    step = col("step")
    date_window = Window.partitionBy("appid").orderBy("date")
    spans = deduplicated.withColumns(
        {
            "n_months": coalesce(lead(month).over(date_window) - month, lit(1)),
            "rise": lead(average).over(date_window) - average,
        }
    )
    interpolated = average + col("rise") * step / col("n_months")
    return spans.withColumn(
        "step", explode(sequence(lit(0), col("n_months") - 1))
    ).select(
        "appid",
        add_months("date", step).alias("date"),
        when(step == 0, average).otherwise(interpolated).alias("avg_players"),
        when(step == 0, col("best.peak_players")).alias("peak_players"),
        when(step == 0, col("n_rows")).otherwise(0).alias("n_source_rows"),
    )


def _centred_moving_average(value: Column) -> Column:
    """Return the centred 13-month average with half-weight endpoints, or null if incomplete."""
    window = Window.partitionBy("appid").orderBy("date")
    half = _MONTHS_PER_YEAR // 2
    endpoints = lag(value, half).over(window) + lead(value, half).over(window)
    return (
        F.sum(value).over(window.rowsBetween(1 - half, half - 1)) + endpoints / 2
    ) / _MONTHS_PER_YEAR


def decompose(monthly_df: DataFrame) -> DataFrame:
    """Decompose repaired series of at least two years into ``trend + seasonal + remainder``.

    This is the classical additive decomposition. ``outlier_score`` is the remainder divided
    by the series' root mean square (RMS) remainder.
    """
    game_window = Window.partitionBy("appid")
    y = col("y")
    remainder = col("remainder")
    month_effect = avg(y - col("trend")).over(
        Window.partitionBy("appid", F.month("date"))
    )
    # A series' first year contains each calendar month's effect exactly once.
    in_first_year = col("date") < add_months("first_date", _MONTHS_PER_YEAR)
    mean_effect = avg(when(in_first_year, col("effect"))).over(game_window)
    remainder_rms = sqrt(avg(remainder * remainder).over(game_window))
    return (
        monthly_df.select("appid", "date", col("avg_players").alias("y"))
        .withColumn("trend", _centred_moving_average(y))
        .withColumns(
            {
                "n_months": count("*").over(game_window),
                "first_date": F.min("date").over(game_window),
            }
        )
        .filter(col("n_months") >= 2 * _MONTHS_PER_YEAR)
        .withColumn("effect", month_effect)
        .withColumn("seasonal", col("effect") - mean_effect)
        .withColumn("remainder", y - col("trend") - col("seasonal"))
        .withColumn(
            "outlier_score",
            when(remainder_rms >= _MIN_SCALE, remainder / remainder_rms),
        )
        .drop("n_months", "first_date", "effect")
    )
