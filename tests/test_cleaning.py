"""Tests for trimming leading inactive months from each series."""

import math
import random
from collections import Counter

import pytest

from playtide.operators.charts import build_trend_panels
from playtide.operators.cleaning import (
    ActivityRule,
    sample_before_after,
    trim_leading_inactive,
)
from playtide.schemas import RAW_RECORD_SCHEMA
from tests.support import records
from tests.support.awkward import label
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import (
    create_df,
    largest_partition_share,
    make_monthly_records,
    settings,
)

# Averages in date order, followed by the expected row counts for run lengths 2 and 3.
TRIM_CASES = {
    "false start, exact threshold, later dip": ([10, 600, 20, 500, 700, 800, 5], 4, 4),
    "run of exactly two": ([10, 600, 700, 20, 30], 4, 5),
    "never active": ([1, 2, 3], 3, 3),
    "always active": ([900, 900, 900], 3, 3),
    "one row": ([900], 1, 1),
    "null breaks a run": ([600, None, 600, 600, 600], 3, 3),
    "NaN breaks a run": ([600, math.nan, 600, 600, 600], 3, 3),
}


@pytest.mark.parametrize("run_length", [2, 3])
def test_row_counts_after_trimming(spark, run_length):
    raw_df = make_monthly_records(
        spark, {name: case[0] for name, case in TRIM_CASES.items()}
    )
    trimmed_rows = trim_leading_inactive(
        raw_df, ActivityRule(500, run_length)
    ).collect()
    expected = {name: case[run_length - 1] for name, case in TRIM_CASES.items()}
    assert Counter(row.game_name for row in trimmed_rows) == expected


def test_undated_row_sorts_last_and_can_complete_active_run(spark):
    monthly_averages = [("Last 30 Days", 700), ("May 2020", 10), ("June 2020", 600)]
    raw_df = create_df(
        spark, RAW_RECORD_SCHEMA, [(1, "A", *pair, 0) for pair in monthly_averages]
    )
    trimmed_df = trim_leading_inactive(raw_df, ActivityRule(500, 2))
    assert {row.month for row in trimmed_df.collect()} == {"June 2020", "Last 30 Days"}


def test_keying_by_appid_keeps_rows_with_null_names(spark, tiny_tasks):
    rows = [
        (appid, None, label(n), 100.0 * n * appid, 0)
        for appid in (1, 5)
        for n in range(45)
    ]
    trimmed_df = trim_leading_inactive(
        create_df(spark, RAW_RECORD_SCHEMA, rows), keys=["appid"]
    )
    assert Counter(row.appid for row in trimmed_df.collect()) == {1: 40, 5: 44}


@pytest.mark.parametrize("run_length", [1, 2, 5])
def test_trimming_long_series_matches_reference_and_is_idempotent(
    spark, tiny_tasks, run_length
):
    rng = random.Random(run_length)
    rows = [
        (
            rng.randrange(1 + game % 4),
            f"Game {game}",
            rng.choice([None, "Last 30 Days", "may 2012", *map(label, range(game))]),
            rng.choice([None, 1.0, 499.0, 500.0, 800.0, 801.0]),
            rng.choice([None, 1, 2]),
        )
        for game in range(30)
        for _ in range(rng.randrange(30, 90))
    ]
    rule = ActivityRule(500, run_length)
    expected = records.clean_records(rows, 500, run_length)
    for input_rows in (rows, [row[:5] for row in expected]):
        assert_same_rows(
            trim_leading_inactive(
                create_df(spark, RAW_RECORD_SCHEMA, input_rows), rule
            ),
            expected,
        )


def test_rejects_zero_run_length():
    with pytest.raises(ValueError, match="run_length"):
        ActivityRule(run_length=0)


def test_samples_are_ordered_by_month_label_by_default(spark):
    raw_df = make_monthly_records(spark, {"A": [1, 600, 600, 600], "B": [1]})

    def get_first_months(**options):
        sample_df = sample_before_after(raw_df, ["A"], n=1, **options)
        return dict(sample_df.select("stage", "month").collect())

    assert get_first_months() == {"before": "April 2012", "after": "April 2012"}
    assert get_first_months(order_by="date") == {
        "before": "January 2012",
        "after": "February 2012",
    }


def test_trend_panels_are_sorted_in_plot_order(spark):
    current_month_df = create_df(
        spark, RAW_RECORD_SCHEMA, [(1, "B", "Last 30 Days", 4, 0)]
    )
    raw_df = current_month_df.union(
        make_monthly_records(spark, {"B": [1, 700, 600], "A": [2]})
    )
    assert collect_tuples(
        build_trend_panels(raw_df).select("game_name", "avg_players", "range_label")
    ) == [
        ("A", 2, "Data: January 2012 to January 2012"),
        *(("B", value, "Data: February 2012 to March 2012") for value in (700, 600, 4)),
    ]


def test_hot_key_rows_are_spread_across_partitions(spark, tiny_tasks):
    rows = [(1, "Hot", label(n % 50), 20.0 * (n % 50), n) for n in range(5000)]
    trimmed_df = trim_leading_inactive(create_df(spark, RAW_RECORD_SCHEMA, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert largest_partition_share(trimmed_df) < 0.5
    assert trimmed_df.count() == 2500
