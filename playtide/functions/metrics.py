"""Aggregate expressions for forecast error metrics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

# Errors within this tolerance are tied, so floating-point noise cannot affect model selection.
TIE_TOLERANCE = 1e-4


def mean_absolute_error(actual: Column, forecast: Column) -> Column:
    """Compute the mean absolute error (MAE) of the forecast."""
    return avg(F.abs(actual - forecast))


def mean_squared_log_error(actual: Column, forecast: Column) -> Column:
    """Compute the mean squared log error (MSLE), which weights small and large games equally."""
    return avg(when(actual >= 0, F.pow(log1p(actual) - log1p(forecast), 2)))


def _error_terms(actual: Column, forecast: Column) -> Column:
    error = actual - forecast
    relative_error = when(actual != 0, F.abs(try_divide(error, actual))).when(
        error.isNotNull(), 0.0
    )
    return struct(
        F.abs(error).alias("absolute"),
        (error * error).alias("squared"),
        relative_error.alias("relative"),
    )


def _aggregate_error_terms(
    terms: Column, mean_fn: Callable[[Column], Column], prefix: str
) -> list[Column]:
    return [
        mean_fn(terms["absolute"]).alias(f"{prefix}mae"),
        sqrt(mean_fn(terms["squared"])).alias(f"{prefix}rmse"),
        (mean_fn(terms["relative"]) * 100).alias(f"{prefix}mape"),
    ]


def forecast_metrics(
    actual: Column, forecast: Column, prefix: str = ""
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` aggregates over rows where both values are non-null.

    MAPE is a percentage. A row whose actual value is zero adds no error to it but is still counted.
    """
    return _aggregate_error_terms(_error_terms(actual, forecast), avg, prefix)


def array_metrics(actuals: Column, forecasts: Column, prefix: str = "") -> list[Column]:
    """Compute ``forecast_metrics`` per row from two non-empty array columns."""

    def array_mean(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(actuals)

    return _aggregate_error_terms(
        zip_with(actuals, forecasts, _error_terms), array_mean, prefix
    )


def improvement_pct(error: Column, baseline_error: Column) -> Column:
    """Return the percentage error reduction from the baseline; null if the baseline error is 0."""
    return try_divide(baseline_error - error, baseline_error) * 100


def first_best(errors: Mapping[str | int, Column]) -> Column:
    """Return the first label whose error ties with the minimum. List simpler candidates first."""
    tie_threshold = array_min(array(*errors.values())) + TIE_TOLERANCE
    return coalesce(
        *(when(error <= tie_threshold, label) for label, error in errors.items())
    )
