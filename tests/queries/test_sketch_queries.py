"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, when

from playtide.operators import sketches
from playtide.plans import backtests, profiling
from tests.support import records, series


def group_rows_by_year(data_dir):
    rows_by_year = defaultdict(list)
    for row in records.read(data_dir, "raw_history"):
        if date := records.parse_date_strict(row["month"]):
            rows_by_year[date.year].append(row)
    return rows_by_year


def assert_approx_quantile(estimate, probability, values):
    """Assert that the estimate is one of the values and has a rank error within 0.1%."""
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(values), estimate, rtol=1e-9, atol=1e-6)
    )
    assert np.abs(ranks - probability * len(values)).min() <= 0.001 * len(values) + 1


def test_approx_games_per_year(spark, data_dir):
    rows_by_year = group_rows_by_year(data_dir)
    estimates = profiling.approx_games_per_year(spark, data_dir).collect()
    assert {row.year: row.n_rows for row in estimates} == {
        y: len(r) for y, r in rows_by_year.items()
    }
    for year, _, n_appids, n_names in estimates:
        for estimate, column in [(n_appids, "appid"), (n_names, "game_name")]:
            exact = len({row[column] for row in rows_by_year[year]} - {None})
            assert abs(estimate - exact) <= 0.03 * exact


def test_approx_player_quantiles(spark, data_dir):
    values_by_year = {}
    for year, rows in group_rows_by_year(data_dir).items():
        values = np.array([row["avg_players"] for row in rows], dtype=float)
        if not np.isnan(values).all():
            values_by_year[year] = values[~np.isnan(values)]
    estimates = profiling.approx_player_quantiles(spark, data_dir).collect()
    assert sorted(row.year for row in estimates) == sorted(values_by_year)
    for year, n_values, n_active, *quantiles in estimates:
        assert (n_values, n_active) == (
            len(values_by_year[year]),
            (values_by_year[year] >= 500).sum(),
        )
        for estimate, probability in zip(quantiles, (0.1, 0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, probability, values_by_year[year])


def test_approx_error_quantiles(spark, data_dir):
    pct_errors = defaultdict(list)
    for rows, predictions in series.backtests(
        data_dir, 24, series.SEASONAL_FEATURES, 0
    ).values():
        for row, prediction in zip(rows[rows["y"] != 0], predictions[rows["y"] != 0]):
            for model, forecast in [("seasonal", prediction), ("naive", row["lag1"])]:
                pct_errors[row["date"].year, model].append(
                    100 * abs(1 - forecast / row["y"])
                )
    estimates = backtests.approx_error_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        k: len(v) for k, v in pct_errors.items()
    }
    for year, model, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, probability, pct_errors[year, model])


def assert_frequent_items(actual, exact_counts):
    total = exact_counts.total()
    estimates = {name: n for name, n, _ in actual}
    assert [row.n_total for row in actual] == [total] * len(estimates)
    assert estimates.keys() >= {
        name for name, n in exact_counts.items() if n >= 0.002 * total
    }
    for name, estimate in estimates.items():
        assert (
            0.001 * total <= estimate <= exact_counts[name] < estimate + 0.001 * total
        )


def test_approx_top_by_records(spark, data_dir):
    exact_counts = Counter(
        row["game_name"] for row in records.read(data_dir, "raw_history")
    )
    del exact_counts[None]
    assert_frequent_items(
        profiling.approx_top_by_records(spark, data_dir).collect(), exact_counts
    )


def test_frequent_names_are_retained_when_sketch_exceeds_capacity(spark):
    row_id = col("id")
    frequent_name = when(row_id < 100, "early").when(row_id % 499 == 1, "scattered")
    name = frequent_name.otherwise(row_id.cast("string"))
    names_df = spark.range(50_000, numPartitions=7).select(name.alias("game_name"))
    actual = sketches.approx_top_by_records(names_df).collect()
    assert {row.game_name for row in actual} == {"early", "scattered"}
    assert_frequent_items(actual, Counter(row.game_name for row in names_df.collect()))
