"""Tests for the side outputs and reports of the batch jobs."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from playtide.errors import MissingInputError, SchemaMismatchError
from playtide.jobs import backtest, chart, clean, collect, forecast, load, merge, repair
from playtide.operators import collection
from playtide.operators.backtesting import BacktestConfig
from playtide.operators.cleaning import ActivityRule
from playtide.operators.extraction import extract_listings
from playtide.operators.features import chronological_split
from playtide.operators.loading import load_tables
from playtide.schemas import TABLE_SCHEMAS
from playtide.sources.tables import scan_parquet, table_path
from playtide.sources.versions import get_current_version
from tests.support.awkward import (
    FETCHED_AT,
    BASE_URL,
    render_history_page,
    render_ranking_page,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import (
    AS_OF,
    create_df,
    make_monthly_features,
    make_monthly_records,
)

LATER_FETCHED_AT = FETCHED_AT.replace(hour=23)
RAW_CSV = """appid,game_name,month,avg_players,peak_players
1,A,March 2020,70,80
1,A,January 2020,5,8
1,A,February 2020,60,90
2,,January 2020,1234.5,2000
2,B,January,1,1
a made-up broken line
"""


@pytest.fixture
def fetched(spark):
    ranking_html = render_ranking_page(
        (1, "A"), (2, "Lost"), (1, "A again"), (3, "Blank")
    )
    html = render_history_page([("May 2020", 1200.5, 2000), ("June 2020", 7, 12.5)])
    fetches = [
        (1, f"{BASE_URL}1", 200, html),
        (2, f"{BASE_URL}2", 404, html),
        (3, f"{BASE_URL}3", 200, ""),
    ]
    return (
        create_df(
            spark,
            TABLE_SCHEMAS["ranking_pages"],
            [(1, "top", 200, ranking_html, FETCHED_AT)],
        ),
        create_df(
            spark,
            TABLE_SCHEMAS["game_pages"],
            [(*fetch, FETCHED_AT) for fetch in fetches],
        ),
    )


def test_collection_continues_after_failures_and_reports_them(fetched, tmp_path):
    result = collect.run_collection(*fetched, str(tmp_path), limit=0)

    assert result.report == {
        "listings": 4,
        "failed_listings": 1,
        "records": 2,
        "rejected_rows": 2,
    }
    saved_report = json.loads((tmp_path / "v000001" / "report.json").read_text())
    assert saved_report == result.report | {"csv": f"{tmp_path}/v000001/records"}
    assert collect_tuples(result.failed_listings.select("appid", "game_name")) == [
        (2, "Lost")
    ]
    cells = ["June 2020", "7", "+1", "+1%", "12.5"]
    assert_same_rows(
        result.rejected_rows.select("game_name", "cells", "reason"),
        [(name, cells, "peak_players") for name in ("A", "A again")],
    )
    lines = {
        line
        for part_file in tmp_path.rglob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert lines == {
        "appid,game_name,month,avg_players,peak_players",
        "1,A,May 2020,1200.5,2000",
        "1,A again,May 2020,1200.5,2000",
    }


def test_collection_parses_long_page_without_closing_tags(spark, fetched, tmp_path):
    html = '<table class="common-table">' + "<tr><td>May 2020<td>1<td><td><td>2" * 5001
    pages_df = create_df(
        spark, TABLE_SCHEMAS["game_pages"], [(1, f"{BASE_URL}3", 200, html, FETCHED_AT)]
    )
    result = collect.run_collection(fetched[0], pages_df, str(tmp_path))
    assert collect_tuples(result.records) == [(3, "Blank", "May 2020", 1, 2)] * 5000


def test_preview_scans_past_empty_listings_and_stops_early(spark, fetched, monkeypatch):
    games = [(2, "Lost")] * 20 + [(1, "A")] * 500
    ranking_df = create_df(
        spark,
        TABLE_SCHEMAS["ranking_pages"],
        [(1, "top", 200, render_ranking_page(*games), FETCHED_AT)],
    )
    listing_counts = []
    original_ingest_history = collection.ingest_history

    def spy_ingest_history(listings_df, *args):
        listing_counts.append(listings_df.count())
        return original_ingest_history(listings_df, *args)

    monkeypatch.setattr(collection, "ingest_history", spy_ingest_history)
    preview_df = collection.preview_rows(
        collection.rank_listings(extract_listings(ranking_df)), fetched[1]
    )
    assert_same_rows(
        preview_df, [(pos, 1, "A", "May 2020", 1200.5, 2000) for pos in range(1, 11)]
    )
    assert listing_counts == [8, 64]


def test_listing_without_page_counts_toward_limit(fetched, tmp_path):
    result = collect.run_collection(*fetched, str(tmp_path), limit=2)
    assert collect_tuples(result.ranked_records) == [
        (1, 1, "A", "May 2020", 1200.5, 2000)
    ]


def test_cleaning_reports_removed_rows_and_is_idempotent(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_CSV)
    rule = ActivityRule(50, 2)
    output_path = str(tmp_path / "cleaned.csv")

    first_run = clean.run_cleaning(spark, str(tmp_path / "raw.csv"), output_path, rule)
    second_run = clean.run_cleaning(spark, output_path, output_path, rule)

    assert first_run.report == {
        "bad_lines": 1,
        "games_before": 2,
        "rows_before": 5,
        "rows_after": 3,
        "rows_removed": 2,
    }
    assert collect_tuples(first_run.bad_lines) == [("raw.csv", "a made-up broken line")]
    assert_same_rows(second_run.records, collect_tuples(first_run.records))


def test_load_reports_table_stats_and_is_idempotent(spark, tmp_path):
    (tmp_path / "players.csv").write_text(RAW_CSV)
    store_path = str(tmp_path / "store")

    first_run = load.run_export_load(spark, str(tmp_path), store_path, AS_OF)
    load.run_export_load(spark, str(tmp_path), store_path, AS_OF)

    assert first_run.report == {
        "file": "players.csv",
        "rows_read": 5,
        "n_games": 3,
        "n_records": 4,
        "min_year": 2020,
        "max_year": 2020,
        "top_latest": [("B", "1,234"), (None, "1,234"), ("A", "70")],
    }
    for stored_df, expected_df in zip(
        load.open_store(spark, store_path), (first_run.games, first_run.history)
    ):
        assert_same_rows(stored_df, collect_tuples(expected_df))
    assert spark.table("top_games_avg").count() == 3


def test_load_with_invalid_input_writes_nothing(spark, tmp_path):
    store_path = str(tmp_path / "store")
    with pytest.raises(MissingInputError, match="contains 'players'"):
        load.run_export_load(spark, str(tmp_path), store_path, AS_OF)
    with pytest.raises(
        SchemaMismatchError, match="appid must be bigint but is string; game_name"
    ):
        load.run_load(create_df(spark, "appid string", []), store_path, AS_OF)
    assert not list(tmp_path.iterdir())


def test_merge_is_incremental_and_idempotent(spark, tmp_path):
    store_path = str(tmp_path)
    load.run_load(make_monthly_records(spark, {"Old": [1, 2]}), store_path, AS_OF)
    labels = ["February 2012", "March 2012", "March"]
    raw_df = create_df(
        spark,
        TABLE_SCHEMAS["raw_history"],
        [(1, "New", label, 9, 9, FETCHED_AT) for label in labels],
    )

    first_run = merge.run_store_merge(store_path, raw_df, store_path, AS_OF)
    second_run = merge.run_store_merge(store_path, raw_df, store_path, AS_OF)
    merge.run_store_merge(store_path, raw_df.limit(0), store_path, AS_OF)

    store_stats = {"n_games": 1, "n_records": 3, "min_year": 2012, "max_year": 2012}
    store_stats["top_latest"] = [("New", "9")]
    assert first_run.report == {"inserted": 1, "updated": 1, "kept": 1} | store_stats
    assert second_run.report == {"inserted": 0, "updated": 2, "kept": 1} | store_stats
    assert_same_rows(
        second_run.history.drop("action"),
        collect_tuples(first_run.history.drop("action")),
    )
    assert collect_tuples(first_run.rows_without_year.select("month")) == [("March",)]
    games_df = scan_parquet(
        spark, table_path(get_current_version(spark, store_path), "games")
    )
    assert dict(games_df.select("game_name", "is_current").collect()) == {
        "Old": False,
        "New": True,
    }


def test_merged_store_lists_each_game_exactly_once_with_current_names(spark, tmp_path):
    store_path = str(tmp_path)
    load.run_load(
        make_monthly_records(spark, {None: [1], "Old": [2]}), store_path, AS_OF
    )
    raw_rows = [
        (2, "New", "January 2012", 3, 3, FETCHED_AT),
        (2, None, "January 2012", 3, 3, LATER_FETCHED_AT),
    ]
    merge.run_store_merge(
        store_path,
        create_df(spark, TABLE_SCHEMAS["raw_history"], raw_rows),
        store_path,
        AS_OF,
    )

    for current_names, expected in [
        (False, [None, None, "Old", "New"]),
        (True, [None, "New"]),
    ]:
        load.open_store(spark, store_path, current_names)
        for view in ("latest_player_data", "top_games_avg", "yearly_trends"):
            assert_same_rows(spark.table(view).select("game_name"), zip(expected))


def test_repair_reports_changes_and_writes_readable_store(spark, tmp_path):
    games_df, history_df = load_tables(
        make_monthly_records(spark, {"A": [1, None, 3], "B": [4]}), AS_OF
    )
    history_df = history_df.union(history_df.filter("avg_players = 1"))
    history_df = history_df.union(
        history_df.filter("avg_players = 3").withColumn("date", lit(None))
    )
    result = repair.run_repair(games_df.filter("appid = 1"), history_df, str(tmp_path))

    expected_report = {
        "rows_read": 6,
        "rows_set_aside": 3,
        "repeats_removed": 1,
        "months_filled": 1,
    }
    assert result.report == expected_report
    reasons_df = result.set_aside.select("reason")
    assert_same_rows(reasons_df, zip(["unknown_game", "no_date", "no_average"]))
    load.open_store(spark, str(tmp_path))
    assert collect_tuples(spark.table("top_games_avg")) == [("A", 1, 2.0, 2, 3)]


def test_forecast_study_reports_splits_and_validation_scores_for_requested_games(
    spark, tmp_path
):
    records_df = make_monthly_records(
        spark, {"A": range(20), "Short": range(5), "Other": range(20)}
    )
    study = forecast.run_forecast_study(
        *load_tables(records_df, AS_OF), str(tmp_path), ["A", "Short"]
    )

    split_sizes_df = study.splits.select(
        "game_name", "split", "n_rows", "missing_x", "missing_y"
    )
    expected = [
        ("A", "train", 9),
        ("A", "validation", 6),
        ("A", "test", 2),
        ("Short", "test", 2),
    ]
    assert_same_rows(split_sizes_df, [(*row, 0, 0) for row in expected])
    # In the training set, month is collinear with the three lags and gets a quarter of the weight,
    # so the full model is off by 12 / 4 once the month wraps around to January.
    assert_same_rows(
        study.validation_scores.select("game_name", "model", "mae"),
        [
            ("A", "naive", 1.0),
            ("A", "lag1", 0.0),
            ("A", "seasonal", 0.0),
            ("A", "full", 3.0),
        ],
    )
    assert collect_tuples(study.test_scores.select("game_name", "n_fit")) == [("A", 15)]


def test_stored_models_score_new_rows_using_saved_features_and_target(spark, tmp_path):
    split = chronological_split(make_monthly_features(spark, {"A": range(0, 200, 10)}))
    forecast.fit_and_save_models(
        split, str(tmp_path), features=["lag2"], target="peak_players"
    )

    new_features = make_monthly_features(
        spark, {"A": [0, 1000, 0, 0], "Unknown": [0] * 4}
    )
    scored_df = forecast.score_stored_models(new_features.rows, str(tmp_path))

    assert_same_rows(
        scored_df.select("game_name", "y", "prediction", "residual"),
        [("A", 3, 102.0, -99.0), ("Unknown", 3, None, None)],
    )


def test_pooled_forecast_reports_model_and_naive_msle_per_split(spark, tmp_path):
    split = chronological_split(
        make_monthly_features(spark, {"A": [100 * 1.1**n for n in range(40)]})
    )
    report = forecast.run_pooled_forecast(split, str(tmp_path)).report
    assert [report[name]["n_rows"] for name in ("validation", "test")] == [6, 2]
    assert all(
        metrics["msle"] < metrics["naive_msle"] / 100 for metrics in report.values()
    )


def test_backtest_stores_scores_per_game(spark, tmp_path):
    features = make_monthly_features(spark, {"A": range(0, 40, 2)})
    result = backtest.run_backtest(features, str(tmp_path), BacktestConfig(12))
    scores_df = result.summary.select(
        "folds", "mae", "naive_mae", "mae_improvement_pct"
    )
    assert_same_rows(scores_df, [(5, 0.0, 2.0, 100.0)])


def test_charts_report_requested_games_without_data(spark, tmp_path):
    raw_df = make_monthly_records(spark, {"A": [1, 2], "B": [3]})
    result = chart.run_trend_charts(raw_df, str(tmp_path), ["A", "A", "a", "a"])
    assert Counter(row.game_name for row in result.panels.collect()) == {"A": 2}
    assert collect_tuples(result.missing_games) == [("a", 2)]


def test_charts_default_to_all_games(spark, tmp_path):
    result = chart.run_trend_charts(
        make_monthly_records(spark, {"A": [1, 2], "B": [3]}), str(tmp_path)
    )
    assert result.panels.count() == 3
    assert result.missing_games.isEmpty()
