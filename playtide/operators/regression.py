"""Per-series linear regression: fit models into a coefficient table and predict from it."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    col,
    element_at,
    lit,
    month,
    posexplode,
    sequence,
    struct,
)

from playtide.functions import least_squares
from playtide.functions.months import encode_cyclical_month
from playtide.operators.features import (
    NAIVE_FORECAST_COLUMN,
    SEASONAL_FEATURES,
    TARGET,
    get_feature_alias,
    with_series_length,
)
from playtide.operators.joins import join_lookup
from playtide.operators.moments import MomentAggregation
from playtide.operators.series import GAME_KEY, SeriesSet

# Outside holdout evaluation, a seasonal model needs a year of training rows to be reliable.
MIN_SEASONAL_ROWS = 12


def model_columns(features: Sequence[str], prefix: str = "") -> list[str]:
    """Return the column names of a model's intercept and weights."""
    return [
        f"{prefix}intercept",
        *(f"{prefix}w_{get_feature_alias(name)}" for name in features),
    ]


@dataclass(frozen=True)
class ModelSet:
    """Linear models of one ``target`` on several sets of ``features``, keyed by column prefix.

    All models are fitted on the same rows: those with no nulls in any feature set.
    """

    features: Mapping[str, Sequence[str]]
    target: str = TARGET
    alpha: float = 0.0

    def __post_init__(self):
        if self.alpha < 0:
            raise ValueError(f"alpha must not be negative, got {self.alpha}")

    @property
    def inputs(self) -> list[str]:
        """The distinct feature columns, followed by the target column."""
        return [*dict.fromkeys(chain(*self.features.values())), self.target]

    @property
    def outputs(self) -> list[str]:
        """The intercept and weight columns of each model."""
        return [
            *chain(
                *(
                    model_columns(features, prefix)
                    for prefix, features in self.features.items()
                )
            )
        ]

    def solve(self, moments: least_squares.Moments) -> Iterator[np.ndarray]:
        """Compute each group's ``outputs`` from the moments of its ``inputs``."""
        for features in self.features.values():
            model_moments = moments.select([*map(self.inputs.index, features), -1])
            intercept, weights = least_squares.solve(model_moments, self.alpha)
            yield from (intercept, *weights.T)

    def fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``n_rows`` and the fitted ``outputs`` per key, for any partitioning or size."""
        return MomentAggregation(keys, self.inputs).apply(df, self.outputs, self.solve)


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    keys: Sequence[str] = GAME_KEY,
    alpha: float = 0.0,
) -> DataFrame:
    """Fit one least-squares model per key, returning ``n_rows``, ``intercept`` and ``w_<feature>``.

    Rows with null inputs are skipped, and collinear features get the minimum-norm solution.
    A positive ``alpha`` gives ridge regression on standardized features. Without keys,
    a single model is fitted to all rows.
    """
    return ModelSet({"": features}, target, alpha).fit(df, keys)


def linear_prediction(
    features: Sequence[str] | Mapping[str, Column], prefix: str = ""
) -> Column:
    """Build a prediction expression from the intercept and weight columns in each row.

    ``features`` is either a sequence of column names or a mapping of feature names to values.
    """
    intercept, *weights = map(col, model_columns(list(features), prefix))
    values = features.values() if isinstance(features, Mapping) else map(col, features)
    return reduce(
        add, (weight * value for weight, value in zip(weights, values)), intercept
    )


def join_models(
    df: DataFrame, models: DataFrame, keys: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Join the model columns to each row by key; they are null for keys without a model."""
    if keys:
        return join_lookup(df, models, keys, "left")
    global_model = models.select(struct(*models.columns)).scalar()
    return df.withColumn("_model", global_model).select(*df.columns, "_model.*")


def predict_linear(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = GAME_KEY,
) -> DataFrame:
    """Add an unclipped ``prediction`` from each key's model, or null if the key has no model."""
    prediction = linear_prediction(features).alias("prediction")
    return join_models(df, models, keys).select(*df.columns, prediction)


def forecast_ahead(
    feature_series: SeriesSet, months: int = 12, min_rows: int = MIN_SEASONAL_ROWS
) -> DataFrame:
    """Forecast the next ``months`` of each series with a seasonal model fitted to all its rows.

    Forecasting is recursive: each forecast becomes the next step's ``lag1``. ``naive`` is the
    last observed value.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months}")
    keys = list(feature_series.keys)
    models_df = fit_linear(feature_series.rows, SEASONAL_FEATURES, keys=keys)
    latest_df = with_series_length(feature_series).rows.filter(
        col("pos") == col("length")
    )

    def append_forecast(acc: Column, horizon: Column) -> Column:
        month_features = encode_cyclical_month(month(add_months("date", horizon)))
        return array_append(
            acc,
            linear_prediction(
                {NAIVE_FORECAST_COLUMN: element_at(acc, -1), **month_features}
            ),
        )

    forecasts = aggregate(sequence(lit(1), lit(months)), array(TARGET), append_forecast)
    return (
        latest_df.join(models_df.filter(col("n_rows") >= min_rows), keys)
        .select(
            *keys, "date", TARGET, posexplode(forecasts).alias("horizon", "forecast")
        )
        .filter(col("horizon") > 0)
        .select(
            *keys,
            "horizon",
            add_months("date", col("horizon")).alias("date"),
            "forecast",
            col(TARGET).alias("naive"),
        )
    )
