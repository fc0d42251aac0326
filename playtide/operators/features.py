"""Build the forecasting feature table and split it into train, validation and test sets.

Lags and splits count rows, not calendar months: gaps are not filled and duplicates are kept.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_pop,
    when,
)

from playtide.functions.least_squares import CONSTANT_TOLERANCE
from playtide.functions.months import calendar_month, encode_cyclical_month
from playtide.functions.numbers import all_not_null
from playtide.operators.joins import Names, filter_games, join_games, join_lookup
from playtide.operators.series import GAME_KEY, Layout, SeriesSet
from playtide.sources.storage import materialize

TARGET = "avg_players"
# Naive baseline forecast: the previous row's value.
NAIVE_FORECAST_COLUMN = "lag1"

LAG1_FEATURES = ("lag1",)
SEASONAL_FEATURES = ("lag1", "month_sin", "month_cos")
FULL_FEATURES = ("lag1", "lag2", "ma3", "month_num")

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_ROW_ORDER = ("date", "appid", "avg_players", "peak_players")
_SHORT_NAMES = {"month_sin": "sin", "month_cos": "cos"}


def get_feature_alias(feature: str) -> str:
    """Return the feature's alias for derived column names such as ``w_sin`` and ``z_sin``."""
    return _SHORT_NAMES.get(feature, feature)


def in_split(*splits: str) -> Column:
    """Return true for rows in any of the given splits."""
    return col("split").isin(*splits)


def build_game_series(
    games_df: DataFrame, history_df: DataFrame, keys: Sequence[str] = GAME_KEY
) -> SeriesSet:
    """Join history with game names into date-ordered series; id and player counts break ties."""
    history_df = history_df.select(
        *(name for name in _ROW_ORDER if name in history_df.columns)
    )
    # Pre-aggregating by id finds the long series without joining the full history. Their
    # few ids can then be broadcast even when the full games table is too large for that.
    row_counts_df = join_lookup(
        games_df, history_df.groupBy("appid").count(), ["appid"]
    )
    layout = Layout.measure(row_counts_df, keys, weight="count")
    long_games_df = layout.long_rows(games_df)
    return SeriesSet.arrange(
        layout,
        order=[asc_nulls_last(name) for name in history_df.columns],
        short=layout.short_rows(join_games(history_df, games_df)),
        long=(
            None
            if long_games_df is None
            else join_games(history_df, materialize(long_games_df))
        ),
    )


def add_lag_features(
    series: SeriesSet,
    lags: Sequence[int],
    value_col: str = TARGET,
    complete_only: bool = False,
) -> SeriesSet:
    """Add a ``lag<n>`` column for each lag, holding ``value_col`` from ``n`` rows earlier.

    With ``complete_only``, rows missing the value or any of these lags are dropped.
    """
    lags_by_column = {f"lag{n}": n for n in lags}
    if complete_only:
        return series.with_complete_lags(value_col, lags_by_column)
    return series.look_back(
        max(lags),
        lambda window: {
            name: F.lag(value_col, n).over(window) for name, n in lags_by_column.items()
        },
    )


def trailing_mean(n: int) -> Column:
    """Return the mean of ``lag1`` to ``lag<n>``, or null if any of them is null."""
    return reduce(add, (col(f"lag{lag}") for lag in range(1, n + 1))) / n


def _add_features(series: SeriesSet, complete_only: bool) -> SeriesSet:
    month_num = calendar_month(col("date"))
    return add_lag_features(
        series, (1, 2, 3), complete_only=complete_only
    ).with_columns(
        {
            "ma3": trailing_mean(3),
            "month_num": month_num,
            **encode_cyclical_month(month_num),
        }
    )


def build_features(
    games_df: DataFrame,
    history_df: DataFrame,
    names: Names = None,
    keys: Sequence[str] = GAME_KEY,
) -> SeriesSet:
    """Build features for the complete rows of all games, or only of the games in ``names``.

    A row is complete if it has a date and both it and the three preceding rows have an average.
    """
    dated_df = history_df.filter(col("date").isNotNull())
    series = build_game_series(filter_games(games_df, names), dated_df, keys)
    return _add_features(series, complete_only=True)


def with_series_length(series: SeriesSet) -> SeriesSet:
    """Add ``length``, the number of rows in each row's series."""
    return series.with_totals(length=F.max("pos"))


def chronological_split(
    features: SeriesSet, n_validation: int = 6, n_test: int = 2
) -> SeriesSet:
    """Add each row's ``split`` and ``n_train``, the number of training rows in its series.

    A series' last rows are test, those before them validation and the rest, if any, train.
    """
    if n_validation < 0 or n_test < 0:
        raise ValueError("split sizes must not be negative")
    validation_end = col("length") - n_test
    n_train = greatest(validation_end - n_validation, lit(0))
    split = when(col("pos") <= n_train, TRAIN).when(
        col("pos") <= validation_end, VALIDATION
    )
    return with_series_length(features).with_columns(
        {"split": split.otherwise(TEST), "n_train": n_train}
    )


def filter_train_rows(split_series: SeriesSet) -> SeriesSet:
    """Keep only the training rows of each series."""
    return split_series.map_rows(lambda df: df.filter(in_split(TRAIN)))


def _count_nulls(columns: Sequence[str]) -> Column:
    return reduce(add, (count_if(col(name).isNull()) for name in columns))


def split_summary(split_series: SeriesSet) -> DataFrame:
    """Return the date range, row count and feature and target null counts per series and split."""
    return split_series.rows.groupBy(*split_series.keys, "split").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("n_rows"),
        _count_nulls(FULL_FEATURES).alias("missing_x"),
        _count_nulls([TARGET]).alias("missing_y"),
    )


def missing_value_audit(games_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count each game's missing feature and target values before incomplete rows are dropped."""
    series = _add_features(
        build_game_series(games_df, history_df.drop("peak_players")),
        complete_only=False,
    )
    return series.rows.groupBy(*series.keys).agg(
        count("*").alias("n_rows"),
        _count_nulls(FULL_FEATURES).alias("missing_x"),
        _count_nulls([TARGET]).alias("missing_y"),
        count_if(all_not_null([TARGET, *FULL_FEATURES])).alias("n_complete"),
    )


def standardize(
    split_series: SeriesSet, columns: Sequence[str] = SEASONAL_FEATURES
) -> DataFrame:
    """Compute z-scores ``z_<column>`` from each series' training mean and population stddev.

    A constant column is only centred. Series without training rows are dropped.
    """
    train_stats, z_scores = {}, []
    for name in columns:
        train_value = when(in_split(TRAIN), col(name))
        train_stats |= {
            f"{name}_mean": avg(train_value),
            f"{name}_sd": stddev_pop(train_value),
        }
        stddev = col(f"{name}_sd")
        scale = when(stddev < CONSTANT_TOLERANCE, 1.0).otherwise(stddev)
        centred = col(name) - col(f"{name}_mean")
        z_scores.append((centred / scale).alias(f"z_{get_feature_alias(name)}"))
    with_stats_df = split_series.with_totals(**train_stats).rows.filter(
        col("n_train") > 0
    )
    return with_stats_df.select(*split_series.keys, "pos", "date", "split", *z_scores)
