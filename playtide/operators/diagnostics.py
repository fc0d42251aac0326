"""Autocorrelation and multicollinearity diagnostics for time series and their features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from playtide.functions import least_squares
from playtide.functions.numbers import all_not_null
from playtide.operators.features import FULL_FEATURES, TARGET
from playtide.operators.moments import MomentAggregation
from playtide.operators.series import GAME_KEY, SeriesSet

DEFAULT_LAGS = 24
# Standard normal quantile for a two-sided 95% confidence interval.
_Z_95 = 1.959964


def _autocorrelations(series: SeriesSet, n_lags: int, value_col: str) -> DataFrame:
    """Return ``n_rows`` and the lag-indexed array ``acfs`` per series (null if it is constant)."""
    lags = range(1, n_lags + 1)
    deviation = col("deviation")
    lagged_series = (
        series.with_totals(mean=avg(value_col))
        .with_columns({"deviation": col(value_col) - col("mean")})
        .look_back(
            n_lags,
            lambda window: {
                f"back{k}": F.lag(deviation, k, 0.0).over(window) for k in lags
            },
        )
    )
    product_sums = [
        F.sum(deviation * deviation),
        *(F.sum(deviation * col(f"back{k}")) for k in lags),
    ]
    sums_df = lagged_series.rows.groupBy(*series.keys).agg(
        count("*").alias("n_rows"),
        when(F.min(value_col) < F.max(value_col), array(*product_sums)).alias("sums"),
    )
    acfs = transform("sums", lambda total: try_divide(total, col("sums")[0]))
    return sums_df.select(*series.keys, "n_rows", acfs.alias("acfs"))


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _partial_autocorrelations(acfs: Column, max_lag: Column) -> Column:
    """Compute the PACF array up to ``max_lag`` with the Durbin-Levinson recursion (Durbin 1960).

    Each step extends the Yule-Walker weights by one lag; the new weight is the PACF at that lag.
    """

    def extend_by_one_lag(state: Column, acf: Column) -> Column:
        weights = state["weights"]
        previous_acfs = F.slice(acfs, 2, size(weights))
        new_weight = try_divide(
            acf - _dot(weights, reverse(previous_acfs)),
            1 - _dot(weights, previous_acfs),
        )

        def build_next_state(weight: Column) -> Column:
            updated_weights = zip_with(
                weights, reverse(weights), lambda a, b: a - weight * b
            )
            return struct(
                array_append(updated_weights, weight).alias("weights"),
                array_append(state["values"], weight).alias("values"),
            )

        # The one-element array makes Spark evaluate the new weight once, not per use.
        return transform(array(new_weight), build_next_state)[0]

    initial_state = struct(array().alias("weights"), array(lit(1.0)).alias("values"))
    initial_state = initial_state.cast(
        "struct<weights: array<double>, values: array<double>>"
    )
    return aggregate(
        F.slice(acfs, 2, max_lag),
        initial_state,
        extend_by_one_lag,
        lambda state: state["values"],
    )


def correlogram(
    series: SeriesSet, n_lags: int = DEFAULT_LAGS, value_col: str = TARGET
) -> DataFrame:
    """Compute ``acf``, ``pacf`` and 95% confidence bands per series for lags 0 to ``n_lags``.

    The ACF is not adjusted for length, so it is 0 for lags beyond the end of a series. The PACF
    is null for lags beyond half of ``n_rows``. All values are null for a constant series.
    """
    n_rows = col("n_rows")
    lag = col("lag")
    acfs = col("acfs")
    max_lag = least(floor(n_rows / 2), lit(n_lags)).cast("int")
    values_by_lag = arrays_zip(
        sequence(lit(0), lit(n_lags)).alias("lag"),
        coalesce(acfs, array()).alias("acf"),
        coalesce(_partial_autocorrelations(acfs, max_lag), array()).alias("pacf"),
    )

    def build_confidence_band(name: str, variance_factor: Column) -> Column:
        half_width = when(lag == 0, 0.0).otherwise(
            _Z_95 * sqrt(variance_factor / n_rows)
        )
        return when(col(name).isNotNull(), half_width).alias(f"{name}_band")

    previous_acfs = F.slice(acfs, 2, greatest(lag - 1, lit(0)))
    return (
        _autocorrelations(series, n_lags, value_col)
        .select("*", inline(values_by_lag))
        .select(
            *series.keys,
            "lag",
            "n_rows",
            "acf",
            build_confidence_band("acf", 1 + 2 * _dot(previous_acfs, previous_acfs)),
            "pacf",
            build_confidence_band("pacf", lit(1.0)),
        )
    )


def acf(
    series: SeriesSet, n_lags: int = DEFAULT_LAGS, value_col: str = TARGET
) -> DataFrame:
    """Compute only the autocorrelations; see ``correlogram``."""
    return (
        _autocorrelations(series, n_lags, value_col)
        .withColumn("lag", explode(sequence(lit(0), lit(n_lags))))
        .select(*series.keys, "lag", "n_rows", get("acfs", "lag").alias("acf"))
    )


def pacf(
    series: SeriesSet, n_lags: int = DEFAULT_LAGS, value_col: str = TARGET
) -> DataFrame:
    """Return only the partial autocorrelations; see ``correlogram``."""
    return correlogram(series, n_lags, value_col).select(
        *series.keys, "lag", "n_rows", "pacf"
    )


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] = (TARGET, *FULL_FEATURES),
    keys: Sequence[str] = GAME_KEY,
) -> DataFrame:
    """Compute Pearson ``corr`` per key and ordered column pair; null if either is constant."""
    stddevs = {
        name: when(
            F.max(name) - F.min(name) >= least_squares.CONSTANT_TOLERANCE,
            stddev_pop(name),
        )
        for name in columns
    }
    cells = [
        struct(
            lit(a).alias("col_a"),
            lit(b).alias("col_b"),
            try_divide(covar_pop(*sorted((a, b))), stddevs[a] * stddevs[b]).alias(
                "corr"
            ),
        )
        for a in columns
        for b in columns
    ]
    matrices_df = (
        df.filter(all_not_null(columns))
        .groupBy(*keys)
        .agg(array(*cells).alias("cells"))
    )
    return matrices_df.select(*keys, inline("cells"))


def condition_number(
    df: DataFrame,
    features: Sequence[str] = FULL_FEATURES,
    keys: Sequence[str] = GAME_KEY,
) -> DataFrame:
    """Compute ``cond``, the ratio of largest to smallest singular value per key; null if singular.

    The features are not centred or scaled, and no intercept is added.
    """
    return MomentAggregation(keys, features).apply(
        df, ["cond"], lambda moments: [least_squares.compute_condition_numbers(moments)]
    )
