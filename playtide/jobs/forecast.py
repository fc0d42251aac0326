"""Forecast jobs: holdout evaluation, model persistence and the pooled growth forecast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, col, lit, when

from playtide.jobs.actions import write_report, run_concurrently
from playtide.operators import holdout, pooled
from playtide.operators.features import (
    SEASONAL_FEATURES,
    TARGET,
    TRAIN,
    build_features,
    chronological_split,
    in_split,
    split_summary,
)
from playtide.operators.figures import pooled_metrics
from playtide.operators.joins import Names
from playtide.operators.regression import fit_linear, predict_linear
from playtide.operators.series import SeriesSet
from playtide.sources.tables import scan_parquet, table_path, write_table
from playtide.sources.versions import (
    get_current_version,
    new_version,
    read_commit_metadata,
)


@dataclass(frozen=True)
class ForecastStudyResult:
    """Output tables of a holdout study, read back from storage."""

    splits: DataFrame
    validation_scores: DataFrame
    test_scores: DataFrame


def run_forecast_study(
    games: DataFrame,
    history: DataFrame,
    output: str,
    names: Names = None,
    n_validation: int = 6,
    n_test: int = 2,
) -> ForecastStudyResult:
    """Compare models on the validation set, then evaluate the seasonal model on the test set.

    Runs on the named games (all by default). The report contains each model's validation MAE
    and the test metrics, aggregated across games.
    """
    spark = games.sparkSession
    validation_obs = Observation()
    test_obs = Observation()
    mean_mae_exprs = [
        avg(when(col("model") == name, col("mae"))).alias(name)
        for name in ("naive", *holdout.CANDIDATE_MODELS)
    ]
    features = build_features(games, history.drop("peak_players"), names)
    with (
        chronological_split(features, n_validation, n_test).cached() as split,
        new_version(spark, output) as version_dir,
    ):
        # The first write materializes the cache so the two concurrent writes can reuse it.
        splits = write_table(split_summary(split), version_dir, "splits")
        validation_df = holdout.compare_models(split).observe(
            validation_obs, *mean_mae_exprs
        )
        test_df = holdout.final_evaluation(split).observe(
            test_obs, *pooled_metrics(lit(n_test))
        )
        scores = run_concurrently(
            spark,
            lambda: write_table(validation_df, version_dir, "validation_scores"),
            lambda: write_table(test_df, version_dir, "test_scores"),
        )
        write_report(
            spark,
            version_dir,
            {"validation_mae": validation_obs.get, "test": test_obs.get},
        )
    return ForecastStudyResult(splits, *scores)


def fit_and_save_models(
    split: SeriesSet,
    output: str,
    features: Sequence[str] = SEASONAL_FEATURES,
    target: str = TARGET,
    alpha: float = 0.0,
) -> DataFrame:
    """Fit a model per series on its training rows and save it with its keys, features and target."""
    models = fit_linear(
        split.rows.filter(in_split(TRAIN)), features, target, split.keys, alpha
    )
    metadata = {"keys": split.keys, "features": list(features), "target": target}
    with new_version(models.sparkSession, output, metadata) as version_dir:
        return write_table(models, version_dir, "models")


def score_stored_models(features_df: DataFrame, model_store: str) -> DataFrame:
    """Add ``y``, ``prediction`` and ``residual`` columns using saved models, without refitting."""
    spark = features_df.sparkSession
    version_dir = get_current_version(spark, model_store)
    metadata = read_commit_metadata(spark, version_dir)
    models = scan_parquet(spark, table_path(version_dir, "models"))
    scored_df = predict_linear(
        features_df.withColumn("y", col(metadata["target"])),
        models,
        metadata["features"],
        metadata["keys"],
    )
    return scored_df.withColumn("residual", col("y") - col("prediction"))


@dataclass(frozen=True)
class PooledForecastResult:
    """The pooled model's predictions, read back from storage, and its error metrics per split."""

    predictions: DataFrame
    report: dict[str, dict]


def run_pooled_forecast(split: SeriesSet, output: str) -> PooledForecastResult:
    """Fit one growth model across all games and report whether it beats the naive baseline."""
    forecast = pooled.pooled_growth_forecast(split)
    with new_version(forecast.sparkSession, output) as version_dir:
        predictions = write_table(forecast, version_dir, "predictions")
        error_metrics = pooled.growth_forecast_errors(predictions).collect()
        report = {row.split: row.asDict() for row in error_metrics}
        write_report(forecast.sparkSession, version_dir, report)
    return PooledForecastResult(predictions, report)
