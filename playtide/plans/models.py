"""Queries that fit forecasting models and evaluate them on holdout data."""

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs import forecast, study
from playtide.operators import holdout, pooled, regression, robust
from playtide.operators.features import FULL_FEATURES, LAG1_FEATURES, SEASONAL_FEATURES
from playtide.plans.inputs import (
    USABLE_ROWS_SQL,
    error_metrics_sql,
    load_features,
    load_split,
    load_stored_tables,
)
from playtide.sources.storage import create_scratch_folder


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting study and return each game's final model with its test set metrics."""
    games_df, history_df = load_stored_tables(spark, data_dir)
    return forecast.run_forecast_study(
        games_df, history_df, create_scratch_folder(spark, "study")
    ).test_scores


def forecast_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, test and backtests; return each model's gain over the naive baseline."""
    return study.run_study(
        *load_stored_tables(spark, data_dir), create_scratch_folder(spark, "study")
    ).figures


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive (previous month) forecast on each game's validation and test sets."""
    return holdout.naive_baseline(load_split(spark, data_dir))


NAIVE_BASELINE_SQL = f"""
WITH {USABLE_ROWS_SQL}
SELECT game_name, split, count(*) AS n_rows, {error_metrics_sql("lag1")}
FROM usable WHERE split <> 'train' GROUP BY game_name, split
"""


def validate_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each game's full model (two lags, moving average, month) on the validation set."""
    return holdout.validate_model(load_split(spark, data_dir), FULL_FEATURES)


def validate_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each game's lag-1 linear regression on the validation set."""
    return holdout.validate_model(load_split(spark, data_dir), LAG1_FEATURES)


VALIDATE_LAG1_SQL = f"""
WITH {USABLE_ROWS_SQL},
lines AS (
    SELECT game_name, count(*) AS n_train,
        if(min(lag1) < max(lag1), regr_slope(avg_players, lag1), 0) AS w_lag1,
        avg(avg_players) - w_lag1 * avg(lag1) AS intercept
    FROM train GROUP BY game_name
)
SELECT game_name, n_train, intercept, w_lag1, {error_metrics_sql("intercept + w_lag1 * lag1")}
FROM usable JOIN lines USING (game_name) WHERE split = 'validation'
GROUP BY game_name, n_train, intercept, w_lag1
"""


def validate_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each game's seasonal model (lag 1, cyclical month) on the validation set."""
    return holdout.validate_model(load_split(spark, data_dir), SEASONAL_FEATURES)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's validation errors for the naive, lag-1, seasonal and full models."""
    return holdout.compare_models(load_split(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest validation error for each game."""
    return holdout.select_best_model(load_split(spark, data_dir))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each game's seasonal model on all feature rows and return its forecast coefficients."""
    return regression.fit_linear(load_features(spark, data_dir).rows, SEASONAL_FEATURES)


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each game's seasonal model, then score all feature rows with the saved models."""
    split_series = load_split(spark, data_dir)
    model_dir = create_scratch_folder(spark, "models")
    forecast.fit_and_save_models(split_series, model_dir)
    return forecast.score_stored_models(split_series.rows, model_dir).select(
        "game_name", "pos", "date", "split", "y", "prediction", "residual"
    )


def forecast_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's next twelve months recursively with the seasonal model."""
    return regression.forecast_ahead(load_features(spark, data_dir), months=12).drop(
        "naive"
    )


def robust_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each game's seasonal model with a robust loss that downweights outliers."""
    return robust.fit_robust(load_features(spark, data_dir))


def pooled_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a pooled seasonal model against the naive baseline on validation and test sets."""
    return pooled.pooled_linear_model(load_split(spark, data_dir))


def pooled_learned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every holdout row with a single growth model trained on all games."""
    split_series = load_split(spark, data_dir)
    return forecast.run_pooled_forecast(
        split_series, create_scratch_folder(spark, "pooled")
    ).predictions
