"""Walk-forward backtest metrics and comparisons of models, window sizes and ridge penalties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from playtide.functions.metrics import (
    TIE_TOLERANCE,
    first_best,
    forecast_metrics,
    improvement_pct,
    mean_absolute_error,
)
from playtide.operators.backtesting import (
    DEFAULT_WINDOW,
    DEFAULT_WINDOWS,
    BacktestConfig,
    walk_forward,
)
from playtide.operators.features import SEASONAL_FEATURES, TARGET
from playtide.operators.series import GAME_KEY, SeriesSet


def _fold_metrics(forecast_col: str) -> list[Column]:
    """Return aggregates that score a forecast and the naive baseline on the same folds."""
    y, forecast = col("y"), col(forecast_col)
    naive = when(forecast.isNotNull(), col("naive"))
    improvement = improvement_pct(
        mean_absolute_error(y, forecast), mean_absolute_error(y, naive)
    )
    return [
        count(y - forecast).alias("folds"),
        *forecast_metrics(y, forecast),
        *forecast_metrics(y, naive, "naive_"),
        improvement.alias("mae_improvement_pct"),
    ]


def backtest_summary(folds: DataFrame, keys: Sequence[str] = GAME_KEY) -> DataFrame:
    """Summarise ``backtest_model`` output per series: fold count, errors and MAE improvement."""
    return folds.groupBy(*keys).agg(*_fold_metrics("model"))


def evaluate_setups(
    features: SeriesSet,
    configs: Sequence[tuple[str, BacktestConfig]],
    target: str = TARGET,
) -> DataFrame:
    """Compute ``backtest_summary`` metrics for each series and labelled config in one pass.

    Each window size has its own folds, so scores for different sizes cover different months.
    """
    forecast_cols = [f"forecast{index}" for index in range(len(configs))]
    folds = walk_forward(
        features,
        {name: config for name, (_, config) in zip(forecast_cols, configs)},
        target,
    )
    scores = [
        struct(
            lit(label).alias("model"),
            lit(config.window).alias("window_rows"),
            lit(config.alpha).alias("alpha"),
            *_fold_metrics(name),
        )
        for name, (label, config) in zip(forecast_cols, configs)
    ]
    return (
        folds.groupBy(*features.keys)
        .agg(array(*scores).alias("scores"))
        .select(*features.keys, inline("scores"))
        .filter(col("folds") > 0)
    )


def window_sweep(
    features: SeriesSet,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    feature_cols: Sequence[str] = SEASONAL_FEATURES,
) -> DataFrame:
    """Return backtest metrics per series and window size, using all folds of each size."""
    configs = [("linear", BacktestConfig(window, feature_cols)) for window in windows]
    return evaluate_setups(features, configs).drop("model", "alpha")


def ridge_alpha_sweep(
    features: SeriesSet,
    alphas: Sequence[float] = (1, 10, 100),
    window: int = DEFAULT_WINDOW,
    feature_cols: Sequence[str] = SEASONAL_FEATURES,
) -> DataFrame:
    """Return backtest errors per series and ridge penalty, factorising each fold only once."""
    scores = evaluate_setups(
        features,
        [("ridge", BacktestConfig(window, feature_cols, alpha)) for alpha in alphas],
    )
    return scores.select(*features.keys, "alpha", "folds", "mae", "rmse", "mape")


def select_best_window(
    features: SeriesSet,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    feature_cols: Sequence[str] = SEASONAL_FEATURES,
) -> DataFrame:
    """Return each series' MAE per window size on their common folds, and the best size.

    Ties go to the shortest window.
    """
    windows = sorted(windows)
    configs = {
        f"forecast{window}": BacktestConfig(window, feature_cols) for window in windows
    }
    y = col("y")
    mae_by_window = {
        window: mean_absolute_error(y, col(f"forecast{window}")) for window in windows
    }
    return (
        walk_forward(features, configs, only=col("pos") > windows[-1])
        .groupBy(*features.keys)
        .agg(
            count("*").alias("folds"),
            *(mae.alias(f"mae_{window}") for window, mae in mae_by_window.items()),
            mean_absolute_error(y, col("naive")).alias("mae_naive"),
            first_best(mae_by_window).alias("best_window"),
        )
    )


def backtest_error_by_month(
    folds: DataFrame, keys: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return model and naive MAE per date across all series, and the model's win count."""
    model_error, naive_error = (
        F.abs(col("y") - col(name)) for name in ("model", "naive")
    )
    return folds.groupBy("date").agg(
        count("*").alias("folds"),
        count_distinct(*keys).alias("n_games"),
        avg(model_error).alias("mae"),
        avg(naive_error).alias("naive_mae"),
        count_if(naive_error - model_error > TIE_TOLERANCE).alias("model_wins"),
    )
