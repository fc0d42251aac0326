"""Tests for summary views and cohorts against hand-computed results, including row order."""

import pytest

from playtide.operators import cohorts, views
from playtide.operators.loading import load_tables
from playtide.schemas import RAW_RECORD_SCHEMA
from tests.support.compare import collect_tuples
from tests.support.spark import AS_OF, create_df

RAW_RECORDS = [
    (20, "Beta", "February 2025", 300, 500),
    (20, "Beta", "January 2025", 100, 200),
    (10, "Alpha", "February 2025", 1000, 1200),
    (10, "Alpha", "December 2024", 600, 1000),
    (10, "Alpha", "January 2025", 800, 1500),
]


@pytest.fixture
def tables(spark):
    return load_tables(create_df(spark, RAW_RECORD_SCHEMA, RAW_RECORDS), AS_OF)


def test_independent_year_and_month_maxima_drop_game_that_chronological_view_keeps(
    tables,
):
    def collect_latest(**options):
        return collect_tuples(
            views.latest_player_data(*tables, **options).select("game_name", "month")
        )

    assert collect_latest() == [("Beta", "February 2025")]
    assert collect_latest(chronological=True) == [
        ("Alpha", "February 2025"),
        ("Beta", "February 2025"),
    ]


def test_views_are_sorted_and_registration_is_idempotent(spark, tables):
    views.register_views(*tables)
    views.register_views(*tables)
    assert collect_tuples(spark.sql("SELECT * FROM top_games_avg")) == [
        ("Alpha", 10, 800, 1500, 3),
        ("Beta", 20, 200, 500, 2),
    ]
    assert collect_tuples(spark.sql("SELECT * FROM yearly_trends")) == [
        ("Alpha", 2024, 600, 1000),
        ("Alpha", 2025, 900, 1500),
        ("Beta", 2025, 200, 500),
    ]


@pytest.mark.parametrize(
    ("year", "averages"), [(2024, [600, 800, 1000]), (2025, [100, 300])]
)
def test_cohort_history_is_complete_and_chronological(tables, year, averages):
    assert [
        row.avg_players for row in cohorts.get_cohort_history(*tables, year).collect()
    ] == averages


def test_renamed_game_aggregates_full_history_under_each_name(spark):
    records_df = create_df(
        spark,
        RAW_RECORD_SCHEMA,
        [*RAW_RECORDS[:2], (20, "Gamma", "March 2025", 200, 1)],
    )
    assert collect_tuples(views.top_games_avg(*load_tables(records_df, AS_OF))) == [
        ("Beta", 20, 200, 500, 3),
        ("Gamma", 20, 200, 500, 3),
    ]
