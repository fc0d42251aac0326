"""Test the physical plan properties that query performance depends on."""

import re

import pytest

from playtide.jobs.load import run_ranking
from playtide.operators import collection
from playtide.operators.extraction import extract_listings
from playtide.operators.features import build_features
from playtide.plans import backtests, cleaning, exports, features, models, reports
from playtide.plans.inputs import load_stored_tables
from playtide.sources.tables import scan_table, scan_tables
from tests.support.spark import AS_OF, get_final_plan, settings


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan):
    fields = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    return set(re.findall(r"(\w+)#", fields))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.trim_leading_inactive,
        features.build_features,
        features.standardize_features,
        features.correlogram,
        features.correlation_matrix,
        models.naive_baseline,
        backtests.sliding_folds,
    ],
)
def test_window_queries_use_one_shuffle_and_no_python_udfs(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_backtest_windows_share_feature_shuffle_and_one_arrow_pass(spark, sample_dir):
    plan = get_final_plan(backtests.window_sweep(spark, sample_dir))
    assert plan.count("MapInArrow") == 1
    assert count_shuffles(plan.split("MapInArrow")[1]) == 1
    assert get_scanned_columns(plan) == {"appid", "game_name", "date", "avg_players"}


def test_fitting_and_scoring_use_one_shuffle_and_one_arrow_pass(spark, sample_dir):
    plan = get_final_plan(models.validate_seasonal(spark, sample_dir))
    assert count_shuffles(plan) == plan.count("MapInArrow") == 1
    assert "ReusedExchange" not in plan


def test_run_ranking_scans_raw_history_twice(spark, awkward_dir, tiny_tasks, tmp_path):
    raw_df = scan_table(spark, awkward_dir, "raw_history")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run_ranking(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path), AS_OF
    ).collect()
    assert rows_read.value == 2 * raw_df.count()


def test_game_name_filter_is_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 500}):
        plan = get_final_plan(
            build_features(*load_stored_tables(spark, sample_dir), ["NA", "null"]).rows
        )
    assert re.search(r"PushedFilters: \[[^\]]*In\(game_name", plan)


def test_views_aggregate_before_join(spark, sample_dir):
    plan = get_final_plan(reports.top_games_avg(spark, sample_dir))
    assert plan.index("Join") < plan.index("partial_avg")


@pytest.mark.parametrize("max_broadcast_ids", [0, 1_000_000])
def test_pages_are_parsed_once_and_never_sorted(
    spark, sample_dir, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(collection, "_MAX_BROADCAST_IDS", max_broadcast_ids)
    ranking_pages, game_pages = scan_tables(
        spark, sample_dir, "ranking_pages", "game_pages"
    )
    plan = get_final_plan(
        collection.parse_listed_pages(extract_listings(ranking_pages), game_pages)
    )
    assert plan.count("find_table_rows(") == 1
    assert "Sort" not in plan


def test_csv_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(exports.bad_export_lines(spark, sample_dir)).count("from_csv(")
        == 1
    )
