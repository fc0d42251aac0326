"""Backtest jobs: per-fold results for one config, or a comparison of several configs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, struct, when

from playtide.jobs.actions import write_report
from playtide.operators.backtesting import (
    DEFAULT_ALPHA,
    DEFAULT_WINDOW,
    DEFAULT_WINDOWS,
    BacktestConfig,
    backtest_model,
)
from playtide.operators.features import LAG1_FEATURES, SEASONAL_FEATURES, TARGET
from playtide.operators.figures import pooled_metrics
from playtide.operators.series import SeriesSet
from playtide.operators.tuning import backtest_summary, evaluate_setups
from playtide.sources.tables import write_table
from playtide.sources.versions import new_version


@dataclass(frozen=True)
class BacktestResult:
    """Per-fold backtest results and per-game scores, read back from storage."""

    folds: DataFrame
    summary: DataFrame


def run_backtest(
    features: SeriesSet, output: str, config: BacktestConfig, target: str = TARGET
) -> BacktestResult:
    """Run a walk-forward backtest per series and write the folds, summary and overall metrics."""
    spark = features.rows.sparkSession
    metrics_obs = Observation()
    with new_version(spark, output) as version_dir:
        folds = write_table(
            backtest_model(features, config, target), version_dir, "folds"
        )
        summary = backtest_summary(folds, features.keys)
        summary = summary.observe(metrics_obs, *pooled_metrics(col("folds")))
        summary = write_table(summary, version_dir, "summary")
        write_report(spark, version_dir, metrics_obs.get)
    return BacktestResult(folds, summary)


def build_default_configs(
    windows: Sequence[int] = DEFAULT_WINDOWS,
    main_window: int = DEFAULT_WINDOW,
    feature_cols: Sequence[str] = SEASONAL_FEATURES,
    alpha: float = DEFAULT_ALPHA,
) -> list[tuple[str, BacktestConfig]]:
    """Return ``(label, config)`` pairs for the three models that the suite compares.

    ``seasonal`` is least squares on ``feature_cols`` for each of ``windows``. At ``main_window``,
    ``lag1`` uses only the previous month's value and ``ridge`` adds the L2 penalty ``alpha``.
    """
    return [
        *(("seasonal", BacktestConfig(window, feature_cols)) for window in windows),
        ("lag1", BacktestConfig(main_window, LAG1_FEATURES)),
        ("ridge", BacktestConfig(main_window, feature_cols, alpha)),
    ]


def run_backtest_suite(
    features: SeriesSet,
    output: str,
    configs: Sequence[tuple[str, BacktestConfig]] | None = None,
) -> DataFrame:
    """Evaluate labelled configs, or the defaults, against the naive baseline in a single pass.

    Writes per-game scores and reports each config's metrics pooled across all games.
    """
    spark = features.rows.sparkSession
    metrics_obs = Observation()
    configs = configs or build_default_configs()

    def build_metrics_struct(label: str, config: BacktestConfig) -> Column:
        matches_config = (col("model") == label) & (col("window_rows") == config.window)
        metrics = pooled_metrics(when(matches_config, col("folds")))
        return struct(*metrics).alias(f"{label}_{config.window}")

    scores = evaluate_setups(features, configs).drop("alpha")
    with new_version(spark, output) as version_dir:
        saved_scores = write_table(
            scores.observe(metrics_obs, *starmap(build_metrics_struct, configs)),
            version_dir,
            "scores",
        )
        write_report(
            spark,
            version_dir,
            {name: row.asDict() for name, row in metrics_obs.get.items()},
        )
    return saved_scores
