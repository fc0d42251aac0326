"""Study job: run validation, the final test and backtests, and aggregate metrics across games."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, desc, lit

from playtide.jobs.actions import write_report, run_concurrently
from playtide.jobs.backtest import build_default_configs
from playtide.operators import holdout
from playtide.operators.features import (
    SEASONAL_FEATURES,
    TEST,
    VALIDATION,
    build_features,
    chronological_split,
)
from playtide.operators.figures import summarize_study_metrics
from playtide.operators.joins import Names, filter_games, union_all
from playtide.operators.profiling import distinct_names
from playtide.operators.regression import model_columns
from playtide.operators.tuning import evaluate_setups
from playtide.sources.tables import write_table
from playtide.sources.versions import new_version

_METRIC_KEY_COLUMNS = ("stage", "model", "window_rows")
_ERROR_COLUMNS = [
    f"{prefix}{name}" for prefix in ("", "naive_") for name in ("mae", "rmse", "mape")
]


@dataclass(frozen=True)
class StudyResult:
    """Output tables of a study, read back from storage, and its report."""

    figures: DataFrame
    scores: DataFrame
    final_models: DataFrame
    report: dict


def _select_stage_scores(df: DataFrame, stage: str, **literals) -> DataFrame:
    literal_cols = {
        name: lit(value) for name, value in {"stage": stage, **literals}.items()
    }
    return df.withColumns(literal_cols).select(
        "game_name", *_METRIC_KEY_COLUMNS, "n_rows", *_ERROR_COLUMNS
    )


def run_study(
    games: DataFrame,
    history: DataFrame,
    output: str,
    names: Names = None,
    n_validation: int = 6,
    n_test: int = 2,
) -> StudyResult:
    """Evaluate each stage's models against the naive baseline for the named games (all by default).

    The report contains the summary metrics and the number of series too short for any model.
    """
    spark = games.sparkSession
    test_obs = Observation()
    features = build_features(games, history.drop("peak_players"), names)
    with (
        chronological_split(features, n_validation, n_test).cached() as split,
        new_version(spark, output) as version_dir,
    ):
        test_df = holdout.final_evaluation(split).observe(
            test_obs, count("*").alias("n")
        )
        series_names = distinct_names(
            filter_games(games, names).join(history, "appid", "left_semi")
        )
        test_df, n_series = run_concurrently(
            spark,
            lambda: write_table(test_df, version_dir, "final_models"),
            series_names.count,
        )
        validation_df = holdout.validate_against_naive(split)
        backtest_df = evaluate_setups(split, build_default_configs()).withColumnRenamed(
            "folds", "n_rows"
        )
        stage_scores = union_all(
            _select_stage_scores(
                validation_df, VALIDATION, window_rows=0, n_rows=n_validation
            ),
            _select_stage_scores(
                test_df, TEST, model="seasonal", window_rows=0, n_rows=n_test
            ),
            _select_stage_scores(backtest_df, "backtest"),
        )
        scores = write_table(stage_scores, version_dir, "scores")
        metrics = write_table(
            summarize_study_metrics(scores, _METRIC_KEY_COLUMNS), version_dir, "figures"
        )
        metrics = metrics.orderBy(desc("stage"), "model", "window_rows")
        report = {
            "series_too_short": n_series - test_obs.get["n"],
            "figures": [row.asDict() for row in metrics.collect()],
        }
        write_report(spark, version_dir, report)
    models = test_df.select(
        "game_name", "test_start", "test_end", *model_columns(SEASONAL_FEATURES)
    )
    return StudyResult(metrics, scores, models, report)
