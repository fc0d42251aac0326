"""Holdout evaluation of forecasts on the validation and test rows of ``chronological_split``.

Predictions are one step ahead and use each row's observed features. Series too short to
have training rows are not fitted and are omitted from the output.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    isnull,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from playtide.functions import least_squares
from playtide.functions.batches import (
    append_columns,
    find_group_starts,
    to_matrix,
    align_batches_to_groups,
    append_double_fields,
)
from playtide.functions.metrics import array_metrics, first_best, forecast_metrics
from playtide.functions.numbers import all_not_null
from playtide.operators.features import (
    FULL_FEATURES,
    LAG1_FEATURES,
    NAIVE_FORECAST_COLUMN,
    SEASONAL_FEATURES,
    TARGET,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
)
from playtide.operators.regression import ModelSet, linear_prediction, model_columns
from playtide.operators.series import SeriesSet

# Ordered by increasing model complexity.
CANDIDATE_MODELS = {
    "lag1": LAG1_FEATURES,
    "seasonal": SEASONAL_FEATURES,
    "full": FULL_FEATURES,
}


def scores(forecast: Column, prefix: str = "") -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` aggregates for a forecast of average players."""
    return forecast_metrics(col(TARGET), forecast, prefix)


def naive_baseline(split_series: SeriesSet) -> DataFrame:
    """Evaluate the naive (previous month) forecast on each series' validation and test rows."""
    return (
        split_series.rows.filter(in_split(VALIDATION, TEST))
        .groupBy(*split_series.keys, "split")
        .agg(count("*").alias("n_rows"), *scores(col(NAIVE_FORECAST_COLUMN)))
    )


def _fit_within_partitions(
    df: DataFrame, keys: Sequence[str], models: ModelSet
) -> DataFrame:
    """Fit models per series and collect its ``held_out`` rows into an array.

    Each series must be contained in a single partition.
    """

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_holdout = batch["held_out"].is_valid().to_numpy(zero_copy_only=False)
        group_starts = find_group_starts(batch, keys)
        group_sizes = np.diff(group_starts, append=len(batch))
        n_holdout = np.add.reduceat(is_holdout, group_starts)
        is_valid_group = (0 < n_holdout) & (n_holdout < group_sizes)
        is_valid_row = np.repeat(is_valid_group, group_sizes)
        n_train = (group_sizes - n_holdout)[is_valid_group]
        train_matrix = to_matrix(batch, models.inputs)[:, is_valid_row & ~is_holdout]
        moments = least_squares.compute_moments(
            train_matrix, np.cumsum(n_train) - n_train
        )
        output_columns = {
            "n_rows": n_train,
            **dict(zip(models.outputs, models.solve(moments))),
        }
        offsets = np.cumulative_sum(
            n_holdout[is_valid_group], dtype=np.int32, include_initial=True
        )
        holdout_lists = pa.ListArray.from_arrays(
            offsets, batch["held_out"].filter(is_valid_row & is_holdout)
        )
        return append_columns(
            batch, keys, group_starts[is_valid_group], output_columns
        ).append_column("held_out", holdout_lists)

    schema = StructType([*df.select(*keys).schema]).add("n_rows", "long")
    schema = append_double_fields(schema, models.outputs)
    schema.add("held_out", ArrayType(df.schema["held_out"].dataType))
    return df.sortWithinPartitions(*keys).mapInArrow(
        lambda batches: map(fit_batch, align_batches_to_groups(batches, keys)), schema
    )


def _fit_on_prior_splits(
    split_series: SeriesSet, eval_split: str, models: ModelSet
) -> DataFrame:
    """Fit models per series on the rows that precede ``eval_split``.

    The evaluation split is small, so its rows are collected into the ``held_out`` array.
    """
    keys = list(split_series.keys)
    is_eval = in_split(eval_split)
    row_struct = struct(
        "date", col(NAIVE_FORECAST_COLUMN).alias("naive"), *models.inputs
    )
    held_out = when(is_eval, row_struct).alias("held_out")
    is_eligible = (col("n_train") > 0) & in_split(TRAIN, VALIDATION, eval_split)
    is_eligible &= all_not_null(models.inputs)
    series = split_series.map_rows(
        lambda df: df.filter(is_eligible).select(*keys, *models.inputs, held_out)
    )
    short_models_df = _fit_within_partitions(series.short, keys, models)
    if series.long is None:
        return short_models_df
    holdout_df = series.long.groupBy(*keys).agg(
        collect_list("held_out").alias("held_out")
    )
    long_models_df = models.fit(series.long.filter(isnull("held_out")), keys)
    return short_models_df.unionByName(long_models_df.join(holdout_df, keys))


def _model_error_metrics(features: Sequence[str], prefix: str = "") -> list[Column]:
    """Return error metrics on ``held_out`` for the model whose columns start with ``prefix``."""
    forecasts = transform(
        "held_out",
        lambda row: linear_prediction({name: row[name] for name in features}, prefix),
    )
    return array_metrics(col("held_out")[TARGET], forecasts)


def _naive_error_metrics(prefix: str = "") -> list[Column]:
    return array_metrics(col("held_out")[TARGET], col("held_out")["naive"], prefix)


def validate_model(split_series: SeriesSet, features: Sequence[str]) -> DataFrame:
    """Fit each series on its ``n_train`` training rows; return weights and validation metrics."""
    return _fit_on_prior_splits(
        split_series, VALIDATION, ModelSet({"": features})
    ).select(
        *split_series.keys,
        col("n_rows").alias("n_train"),
        *model_columns(features),
        *_model_error_metrics(features),
    )


def _validate_candidates(
    split_series: SeriesSet, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return validation metrics per series, as one struct for ``naive`` and one per candidate."""
    models = ModelSet({f"{name}_": features for name, features in candidates.items()})
    return _fit_on_prior_splits(split_series, VALIDATION, models).select(
        *split_series.keys,
        struct(*_naive_error_metrics()).alias("naive"),
        *(
            struct(*_model_error_metrics(features, f"{name}_")).alias(name)
            for name, features in candidates.items()
        ),
    )


def validate_against_naive(
    split_series: SeriesSet, candidates: Mapping[str, Sequence[str]] = CANDIDATE_MODELS
) -> DataFrame:
    """Return validation metrics per series and ``model``, with naive baseline metrics alongside."""
    metrics_df = _validate_candidates(split_series, candidates)
    naive_metrics = [
        col("naive")[name].alias(f"naive_{name}") for name in ("mae", "rmse", "mape")
    ]
    return metrics_df.unpivot(
        [*split_series.keys, "naive"], list(candidates), "model", "errors"
    ).select(*split_series.keys, "model", "errors.*", *naive_metrics)


def compare_models(
    split_series: SeriesSet, candidates: Mapping[str, Sequence[str]] = CANDIDATE_MODELS
) -> DataFrame:
    """Return one row of validation metrics per series and ``model``, including ``naive``."""
    return (
        _validate_candidates(split_series, candidates)
        .unpivot(list(split_series.keys), ["naive", *candidates], "model", "errors")
        .select(*split_series.keys, "model", "errors.*")
    )


def select_best_model(
    split_series: SeriesSet, candidates: Mapping[str, Sequence[str]] = CANDIDATE_MODELS
) -> DataFrame:
    """Return each series' validation MAE per model and its best model; ties go to the simplest."""
    mae_by_model = {name: col(name)["mae"] for name in ["naive", *candidates]}
    return _validate_candidates(split_series, candidates).select(
        *split_series.keys,
        *(mae.alias(f"mae_{name}") for name, mae in mae_by_model.items()),
        first_best(mae_by_model).alias("best_model"),
    )


def final_evaluation(
    split_series: SeriesSet, features: Sequence[str] = SEASONAL_FEATURES
) -> DataFrame:
    """Evaluate the model and the naive baseline on the test split.

    The model is first refitted on the ``n_fit`` training and validation rows.
    """
    return _fit_on_prior_splits(split_series, TEST, ModelSet({"": features})).select(
        *split_series.keys,
        col("n_rows").alias("n_fit"),
        array_min("held_out.date").alias("test_start"),
        array_max("held_out.date").alias("test_end"),
        *model_columns(features),
        *_model_error_metrics(features),
        *_naive_error_metrics("naive_"),
    )
