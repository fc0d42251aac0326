"""Walk-forward backtest queries over each game's history."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.backtest import run_backtest, run_backtest_suite
from playtide.operators import backtesting, intervals, sketches, tuning
from playtide.operators.backtesting import (
    DEFAULT_ALPHA,
    MedianRatio,
    BacktestConfig,
    backtest_model,
)
from playtide.operators.features import LAG1_FEATURES, build_features
from playtide.plans.inputs import USABLE_ROWS_SQL, load_features, load_stored_tables
from playtide.sources.storage import create_scratch_folder

SEASONAL = BacktestConfig(window=24)


def backtest_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal, lag-1 and ridge models and score them against the naive baseline."""
    return run_backtest_suite(
        load_features(spark, data_dir), create_scratch_folder(spark, "suite")
    )


def sliding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's folds for sliding training windows of 12, 24 and 36 rows."""
    return backtesting.build_sliding_folds(load_features(spark, data_dir))


BACKTEST_SLIDING_FOLDS_SQL = f"""
WITH {USABLE_ROWS_SQL},
folds AS (SELECT game_name, pos, date, unnest([12, 24, 36]) AS window_rows FROM usable)
SELECT folds.game_name, window_rows, folds.pos, folds.date AS fold_date,
    min(usable.date) AS train_start, max(usable.date) AS train_end, avg(avg_players) AS train_mean
FROM folds JOIN usable ON usable.game_name = folds.game_name
    AND usable.pos BETWEEN folds.pos - window_rows AND folds.pos - 1
WHERE folds.pos > window_rows GROUP BY ALL
"""


def backtest_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal model on a 24-row window, write its scores and return the folds."""
    features = load_features(spark, data_dir)
    return run_backtest(
        features, create_scratch_folder(spark, "backtest"), SEASONAL
    ).folds


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's seasonal backtest errors and improvement over the naive baseline."""
    return tuning.backtest_summary(
        backtest_model(load_features(spark, data_dir), SEASONAL)
    )


def backtest_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's five most recent folds of the seasonal backtest."""
    return backtesting.backtest_tail(load_features(spark, data_dir), SEASONAL)


def backtest_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a lag-1 linear regression on a 24-row window and return the folds."""
    return backtest_model(
        load_features(spark, data_dir), BacktestConfig(24, LAG1_FEATURES)
    )


BACKTEST_LAG1_SQL = f"""
WITH {USABLE_ROWS_SQL},
fitted AS (
    SELECT *, avg(avg_players) OVER training AS mean_y, avg(lag1) OVER training AS mean_x,
        CASE WHEN min(lag1) OVER training < max(lag1) OVER training
            THEN regr_slope(avg_players, lag1) OVER training ELSE 0 END AS slope
    FROM usable
    WINDOW training AS (
        PARTITION BY game_name ORDER BY pos ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    )
)
SELECT game_name, pos, date, avg_players AS y,
    mean_y + slope * (lag1 - mean_x) AS model, lag1 AS naive
FROM fitted WHERE pos > 24
"""


def backtest_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal ridge model, scaling and refitting on a 24-row window per fold."""
    return backtest_model(
        load_features(spark, data_dir), BacktestConfig(24, alpha=DEFAULT_ALPHA)
    )


def backtest_custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a custom estimator that forecasts peaks from their median ratio to ``lag1``."""
    config = BacktestConfig(12, LAG1_FEATURES, estimator=MedianRatio(), min_train=3)
    folds = backtest_model(
        build_features(*load_stored_tables(spark, data_dir)), config, "peak_players"
    )
    return folds.withColumnRenamed("y", "target")


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the seasonal model per game at window sizes 12, 24 and 36, each on all its folds."""
    return tuning.window_sweep(load_features(spark, data_dir))


def select_best_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each game's best window size among 12, 24 and 36, compared on the same months."""
    return tuning.select_best_window(load_features(spark, data_dir))


def ridge_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's walk-forward errors at ridge penalties of 1, 10 and 100."""
    return tuning.ridge_alpha_sweep(load_features(spark, data_dir))


def backtest_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seasonal model with the naive baseline for each month, across all games."""
    folds = backtest_model(load_features(spark, data_dir), SEASONAL)
    return tuning.backtest_error_by_month(folds)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentage errors per year, since outliers dominate the mean."""
    folds = backtesting.walk_forward(
        load_features(spark, data_dir), {"seasonal": SEASONAL}
    )
    return sketches.approx_error_quantiles(folds, ["seasonal", "naive"])


def forecast_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's next month with a 95% prediction interval from its backtest errors."""
    return intervals.forecast_interval(
        load_features(spark, data_dir), SEASONAL.window, 0.95
    )
