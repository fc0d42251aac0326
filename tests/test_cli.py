"""End-to-end CLI tests that run each command on the output of the previous one."""

import json
from pathlib import Path

import pytest

from playtide.cli import main
from playtide.sources.tables import scan_parquet, table_path
from playtide.sources.versions import get_current_version
from tests.support import awkward
from tests.support.compare import assert_same_rows


def read_output_table(spark, output_dir, table):
    return scan_parquet(
        spark, table_path(get_current_version(spark, output_dir), table)
    )


def report(spark, output_dir):
    return json.loads(
        Path(get_current_version(spark, output_dir), "report.json").read_text()
    )


@pytest.fixture
def csv(tmp_path):
    """Write a CSV with a 30-month linear trend, a single-month game and a malformed line."""
    lines = [f"1,Line,{awkward.label(n)},{100 * n},{200 * n}" for n in range(30)]
    (tmp_path / "players.csv").write_text(
        "\n".join([*lines, "2,Short,May 2020,1,1", "broken"])
    )
    return str(tmp_path / "players.csv")


@pytest.fixture
def store(spark, csv, tmp_path):
    assert main(["load", str(tmp_path), str(tmp_path / "store")]) == 0
    return str(tmp_path / "store")


def test_model_commands_report_metrics(spark, store, tmp_path, capsys):
    def run_command(command, *options):
        assert main([command, store, str(tmp_path / command), *options]) == 0
        return report(spark, str(tmp_path / command))

    def get_key_metrics(metrics):
        return [
            round(metrics[name], 6)
            for name in ("n_games", "n_rows", "mae", "naive_mae")
        ]

    forecast_report = run_command("forecast")
    assert forecast_report["validation_mae"]["naive"] == 100
    assert get_key_metrics(forecast_report["test"]) == [1, 2, 0, 100]
    assert get_key_metrics(run_command("backtest")["seasonal_12"]) == [1, 15, 0, 100]
    peak_report = run_command("folds", "--window", "25", "--target", "peak_players")
    assert get_key_metrics(peak_report)[:3] == [1, 2, 0]
    folds_df = read_output_table(spark, str(tmp_path / "folds"), "folds").select(
        "pos", "model"
    )
    assert_same_rows(folds_df, [(26, 5600.0), (27, 5800.0)])
    study_report = run_command("study")
    assert study_report["series_too_short"] == 1 and len(study_report["figures"]) == 8
    assert "median_improvement_pct" in capsys.readouterr().out
    assert run_command("repair")["rows_read"] == 31

    run_command("repair")
    assert main(["superseded", str(tmp_path / "repair")]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/repair/v000001\n"


def test_chart_command_reports_samples_and_missing_games(spark, csv, tmp_path, capsys):
    output_dir = str(tmp_path / "charts")
    assert (
        main(
            [
                "chart",
                csv,
                output_dir,
                "--games",
                "Line",
                "Absent",
                "--threshold",
                "1000",
            ]
        )
        == 0
    )
    assert report(spark, output_dir) == {
        "samples": 10,
        "lines": 20,
        "missing_games": 1,
        "bad_lines": 1,
    }
    assert (
        read_output_table(spark, output_dir, "lines").first().range_label
        == "Data: November 2012 to June 2014"
    )
    assert "Absent" in capsys.readouterr().out


def test_stream_command_fits_models_from_loaded_store(spark, store, tmp_path):
    scraped_row = (1, "Line", awkward.label(30), 3007.0, 0, awkward.FETCHED_AT)
    awkward.write_parquet_file(
        tmp_path / "raw_history.parquet", "raw_history", [scraped_row]
    )
    job_dir = str(tmp_path / "job")
    output_dir = str(tmp_path / "out")
    options = ["--store", store, "--output", output_dir]
    assert main(["stream", "forecast_errors", str(tmp_path), job_dir, *options]) == 0
    errors_df = read_output_table(spark, output_dir, "result").select(
        "forecast", "actual"
    )
    assert_same_rows(errors_df, [(3000.0, 3007.0)])


def test_end_to_end_from_pages_to_sql_query(spark, awkward_dir, tmp_path, capsys):
    raw_csv, cleaned_csv, store_dir, forecast_dir, backtest_dir = (
        str(tmp_path / name)
        for name in ("raw.csv", "players.csv", "store", "study", "suite")
    )
    commands = [
        ["collect", awkward_dir, raw_csv, "--limit", "3"],
        ["clean", raw_csv, cleaned_csv, "--threshold", "100", "--run-length", "3"],
        ["load", str(tmp_path), store_dir, "--as-of", "2025-08-15"],
        ["forecast", store_dir, forecast_dir, "--games", "Hot", "--test-rows", "4"],
        [
            "backtest",
            store_dir,
            backtest_dir,
            "--windows",
            "6",
            "--features",
            "lag1",
            "ma3",
        ],
        ["merge", store_dir, awkward_dir, store_dir],
        ["sql", store_dir, "SELECT game_name FROM top_games_avg WHERE appid = 99"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)

    test_split_df = read_output_table(spark, forecast_dir, "splits").filter(
        "split = 'test'"
    )
    assert dict(test_split_df.select("game_name", "n_rows").collect()) == {"Hot": 4}
    configs_df = read_output_table(spark, backtest_dir, "scores").select(
        "model", "window_rows"
    )
    assert dict(configs_df.collect()) == {"seasonal": 6, "lag1": 24, "ridge": 24}
    assert "Newcomer" in capsys.readouterr().out


def test_query_and_stream_commands_write_full_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "constraint_report",
                awkward_dir,
                "--rows",
                "1",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert read_output_table(spark, output_dir, "result").count() == 7

    job_dir = str(tmp_path / "health")
    assert (
        main(["stream", "fetch_health", awkward_dir, job_dir, "--output", output_dir])
        == 0
    )
    assert (
        read_output_table(spark, output_dir, "result")
        .groupBy()
        .sum("n_no_answer")
        .first()[0]
        == 3
    )


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    missing_path = str(tmp_path / "absent.csv")
    assert main(["clean", missing_path, str(tmp_path / "out")]) == 1
    assert capsys.readouterr().err == f"playtide: CSV file not found: {missing_path}\n"
