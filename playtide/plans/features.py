"""Queries that build the feature table and run diagnostics on each game's training series."""

from pyspark.sql import DataFrame, SparkSession

from playtide.operators import diagnostics, features, repair
from playtide.operators.series import SeriesSet
from playtide.plans.inputs import (
    REPAIRED_ROWS_SQL,
    USABLE_ROWS_SQL,
    load_split,
    load_stored_tables,
)


def _load_train_series(spark: SparkSession, data_dir: str) -> SeriesSet:
    return features.filter_train_rows(load_split(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete feature rows: two lags, a moving average, and numeric and cyclical month."""
    features_df = features.build_features(*load_stored_tables(spark, data_dir)).rows
    feature_cols = [*features.FULL_FEATURES, "month_sin", "month_cos"]
    return features_df.select(
        "game_name", "pos", "date", "avg_players", "peak_players", *feature_cols
    )


BUILD_FEATURES_SQL = f"""
WITH {USABLE_ROWS_SQL}
SELECT game_name, pos, date, avg_players, peak_players,
    lag1, lag2, ma3, month_num, month_sin, month_cos
FROM usable
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each game's feature rows chronologically into train, validation and test sets."""
    split_df = load_split(spark, data_dir).rows
    return split_df.select("game_name", "pos", "date", "avg_players", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {USABLE_ROWS_SQL}
SELECT game_name, pos, date, avg_players, split FROM usable
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each game's train, validation and test sets."""
    return features.split_summary(load_split(spark, data_dir)).drop(
        "missing_x", "missing_y"
    )


SPLIT_SUMMARY_SQL = f"""
WITH {USABLE_ROWS_SQL}
SELECT game_name, split, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows
FROM usable GROUP BY ALL
"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing feature values, missing target values and complete rows per game."""
    return features.missing_value_audit(*load_stored_tables(spark, data_dir))


MISSING_VALUE_AUDIT_SQL = f"""
WITH {USABLE_ROWS_SQL}
SELECT game_name, count(*) AS n_rows,
    4 * count(*) - count(lag1) - count(lag2) - count(lag1 + lag2 + lag3) - count(month_num)
        AS missing_x,
    count(*) - count(avg_players) AS missing_y,
    count(avg_players + lag1 + lag2 + lag3 + month_num) AS n_complete
FROM lagged GROUP BY ALL
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the seasonal model's features to z-scores using each game's training statistics."""
    return features.standardize(load_split(spark, data_dir))


STANDARDIZE_FEATURES_SQL = f"""
WITH {USABLE_ROWS_SQL},
scales AS (
    SELECT game_name, avg(lag1) AS m1, avg(month_sin) AS m2, avg(month_cos) AS m3,
        stddev_pop(lag1) AS s1, stddev_pop(month_sin) AS s2, stddev_pop(month_cos) AS s3
    FROM train GROUP BY ALL
)
SELECT game_name, pos, date, split,
    (lag1 - m1) / if(s1 < 1e-9, 1, s1) AS z_lag1,
    (month_sin - m2) / if(s2 < 1e-9, 1, s2) AS z_sin,
    (month_cos - m3) / if(s3 < 1e-9, 1, s3) AS z_cos
FROM usable JOIN scales USING (game_name)
"""


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each game's training series at lags 0 to 24."""
    return diagnostics.acf(_load_train_series(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_train"
    )


ACF_SQL = f"""
WITH {USABLE_ROWS_SQL},
centred AS (
    SELECT game_name, pos, avg_players,
        avg_players - avg(avg_players) OVER (PARTITION BY game_name) AS z
    FROM train
),
later AS (SELECT *, unnest(range(25))::INT AS lag FROM centred)
SELECT later.game_name, lag, count(*) AS n_train,
    CASE WHEN min(later.avg_players) < max(later.avg_players)
        THEN coalesce(sum(later.z * earlier.z), 0) / sum(later.z ** 2) END AS acf
FROM later LEFT JOIN centred AS earlier
    ON earlier.game_name = later.game_name AND earlier.pos = later.pos - lag
GROUP BY later.game_name, lag
"""


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each game's training series at lags 0 to 24."""
    return diagnostics.pacf(_load_train_series(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_train"
    )


def correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of each game's training series with 95% confidence bands."""
    return diagnostics.correlogram(_load_train_series(spark, data_dir)).drop("n_rows")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the target and four features on each game's training set."""
    return diagnostics.correlation_matrix(_load_train_series(spark, data_dir).rows)


CORRELATION_MATRIX_SQL = f"""
WITH {USABLE_ROWS_SQL},
cells AS (
    SELECT game_name, pos,
        unnest(['avg_players', 'lag1', 'lag2', 'ma3', 'month_num']) AS name,
        unnest([avg_players, lag1, lag2, ma3, month_num]) AS value
    FROM train
)
SELECT game_name, a.name AS col_a, b.name AS col_b,
    CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
        THEN corr(a.value, b.value) END AS corr
FROM cells AS a JOIN cells AS b USING (game_name, pos)
GROUP BY game_name, col_a, col_b
"""


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the multicollinearity of the four features on each game's training set."""
    condition_numbers_df = diagnostics.condition_number(
        _load_train_series(spark, data_dir).rows
    )
    return condition_numbers_df.withColumnRenamed("n_rows", "n_train")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each appid's repaired series into trend, annual seasonality and remainder.

    The result also includes an outlier score based on the remainder.
    """
    validated_df = repair.with_rejection_reason(*load_stored_tables(spark, data_dir))
    return repair.decompose(repair.repair_months(validated_df.filter("reason IS NULL")))


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {REPAIRED_ROWS_SQL},
trends AS (
    SELECT a.appid, a.date, a.avg_players AS y, month(a.date) AS month_num,
        if(count(*) = 13, sum(
            b.avg_players / if(abs(date_diff('month', a.date, b.date)) = 6, 24, 12)
        ), NULL) AS trend
    FROM repaired a JOIN repaired b
        ON a.appid = b.appid AND abs(date_diff('month', a.date, b.date)) <= 6
    WHERE a.appid IN (SELECT appid FROM repaired GROUP BY appid HAVING count(*) >= 24)
    GROUP BY ALL
),
effects AS (
    SELECT appid, month_num,
        avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY appid) AS seasonal
    FROM trends GROUP BY appid, month_num
),
parts AS (
    SELECT appid, date, y, trend, seasonal, y - trend - seasonal AS remainder,
        sqrt(avg(remainder ** 2) OVER (PARTITION BY appid)) AS scale
    FROM trends JOIN effects USING (appid, month_num)
)
SELECT * EXCLUDE scale, if(scale >= 0.0001, remainder / scale, NULL) AS outlier_score FROM parts
"""
