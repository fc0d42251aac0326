"""Test that each query with a SQL equivalent returns the same rows and schema as DuckDB."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from playtide.plans import (
    backtests,
    charts,
    cleaning,
    features,
    merges,
    models,
    profiling,
    reports,
    streams,
)
from playtide.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows

SQL_EQUIVALENTS = [
    (cleaning.raw_to_top_games, cleaning.RAW_TO_TOP_GAMES_SQL),
    (cleaning.trim_leading_inactive, cleaning.TRIM_LEADING_INACTIVE_SQL),
    (cleaning.cleaning_report, cleaning.CLEANING_REPORT_SQL),
    (cleaning.before_after_sample, cleaning.BEFORE_AFTER_SAMPLE_SQL),
    (cleaning.trim_parameter_sweep, cleaning.TRIM_PARAMETER_SWEEP_SQL),
    (cleaning.load_raw_history, cleaning.LOAD_RAW_HISTORY_SQL),
    (cleaning.distinct_games, cleaning.DISTINCT_GAMES_SQL),
    (profiling.dataset_profile, profiling.DATASET_PROFILE_SQL),
    (profiling.records_per_game, profiling.RECORDS_PER_GAME_SQL),
    (profiling.top_by_records, profiling.TOP_BY_RECORDS_SQL),
    (profiling.parse_month_labels, profiling.PARSE_MONTH_LABELS_SQL),
    (profiling.constraint_report, profiling.CONSTRAINT_REPORT_SQL),
    (profiling.series_continuity_report, profiling.SERIES_CONTINUITY_REPORT_SQL),
    (profiling.game_identity_groups, profiling.GAME_IDENTITY_GROUPS_SQL),
    (reports.latest_player_data, reports.LATEST_PLAYER_DATA_SQL),
    (
        reports.latest_player_data_chronological,
        reports.LATEST_PLAYER_DATA_CHRONOLOGICAL_SQL,
    ),
    (reports.top_games_avg, reports.TOP_GAMES_AVG_SQL),
    (reports.yearly_trends, reports.YEARLY_TRENDS_SQL),
    (reports.database_summary, reports.DATABASE_SUMMARY_SQL),
    (reports.top_latest, reports.TOP_LATEST_SQL),
    (reports.sql_over_views, reports.LATEST_AGAINST_LIFETIME_SQL),
    (reports.monthly_leaderboard, reports.MONTHLY_LEADERBOARD_SQL),
    (reports.tracked_history, reports.TRACKED_HISTORY_SQL),
    (reports.cohort_members, reports.COHORT_MEMBERS_SQL),
    (reports.cohort_history, reports.COHORT_HISTORY_SQL),
    (reports.cohort_year_matrix, reports.COHORT_YEAR_MATRIX_SQL),
    (charts.trend_panels, charts.TREND_PANELS_SQL),
    (charts.missing_games, charts.MISSING_GAMES_SQL),
    (charts.series_date_range, charts.SERIES_DATE_RANGE_SQL),
    (charts.overview_panels, charts.OVERVIEW_PANELS_SQL),
    (charts.yearly_scatter, charts.YEARLY_SCATTER_SQL),
    (charts.cohort_lines, charts.COHORT_LINES_SQL),
    (features.build_features, features.BUILD_FEATURES_SQL),
    (features.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL),
    (features.split_summary, features.SPLIT_SUMMARY_SQL),
    (features.missing_value_audit, features.MISSING_VALUE_AUDIT_SQL),
    (features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    (features.acf, features.ACF_SQL),
    (features.correlation_matrix, features.CORRELATION_MATRIX_SQL),
    (models.naive_baseline, models.NAIVE_BASELINE_SQL),
    (models.validate_lag1, models.VALIDATE_LAG1_SQL),
    (backtests.sliding_folds, backtests.BACKTEST_SLIDING_FOLDS_SQL),
    (backtests.backtest_lag1, backtests.BACKTEST_LAG1_SQL),
    (merges.merge_history_updates, merges.MERGE_HISTORY_UPDATES_SQL),
    (merges.merge_game_names, merges.MERGE_GAME_NAMES_SQL),
    (merges.refresh_store, merges.REFRESHED_TOP_GAMES_SQL),
    (merges.repair_monthly_history, merges.REPAIRED_HISTORY_SQL),
    (features.seasonal_decomposition, features.SEASONAL_DECOMPOSITION_SQL),
    (streams.stream_fetch_health, streams.FETCH_HEALTH_SQL),
    (streams.stream_history_upsert, streams.NEWEST_READINGS_SQL),
    (streams.stream_yearly_trends, streams.REVISED_YEARLY_TRENDS_SQL),
    (streams.stream_activation_month, streams.ACTIVATION_MONTH_SQL),
    (streams.stream_daily_leaders, streams.DAILY_LEADERS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_EQUIVALENTS,
    ids=[query.__name__ for query, _ in SQL_EQUIVALENTS],
)
def test_query_matches_sql_equivalent(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).to_arrow_table()

    result_df = query(spark, data_dir)

    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(
        result_df, [tuple(row.values()) for row in expected.to_pylist()], abs_=1e-8
    )
