"""Collect, clean, load, query and forecast monthly player counts.

TABLES is a folder of <table>.parquet files or folders, or the output of a job that writes
such tables. Each run adds a new version to its OUTPUT, visible to readers once committed.
"""

import argparse
import datetime
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from playtide.errors import PlaytideError
from playtide.functions.links import DEFAULT_SITE
from playtide.jobs import (
    backtest,
    chain,
    chart,
    clean,
    collect,
    forecast,
    load,
    merge,
    repair,
    study,
)
from playtide.operators.backtesting import (
    DEFAULT_ALPHA,
    DEFAULT_WINDOW,
    DEFAULT_WINDOWS,
    BacktestConfig,
)
from playtide.operators.cleaning import JOB_RULE, ActivityRule
from playtide.operators.features import SEASONAL_FEATURES, TARGET, build_features
from playtide.plans.catalog import named_queries
from playtide.session import create_session_builder
from playtide.sources.exports import DEFAULT_NAME_TOKEN
from playtide.sources.tables import replace_table, scan_table, scan_tables, stream_table
from playtide.sources.versions import resolve_path, list_superseded_versions
from playtide.streaming import activation, forecasts, history, pages

# Streaming job name -> (job factory, streaming source table, *static tables).
_STREAMS = {
    "page_ingest": (pages.page_ingest, "game_pages"),
    "fetch_health": (pages.fetch_health, "game_pages"),
    "history_upsert": (history.history_upsert, "raw_history"),
    "yearly_trends": (history.yearly_trends, "raw_history"),
    "daily_leaders": (history.daily_leaders, "raw_history"),
    "activation_month": (activation.activation_month, "raw_history"),
    "forecast_errors": (
        forecasts.forecast_errors,
        "raw_history",
        "games",
        "player_history",
    ),
}


def _open_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return load.open_store(spark, args.tables, args.current_names)


def _build_activity_rule(args: argparse.Namespace) -> ActivityRule:
    return ActivityRule(args.threshold, args.run_length)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df = replace_table(result_df, args.output, "result")
    result_df.show(args.rows, truncate=60)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse fetched ranking and game pages into the raw history CSV."""
    page_dfs = scan_tables(spark, args.tables, "ranking_pages", "game_pages")
    collect.run_collection(*page_dfs, args.output, args.limit, args.site)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Trim each game's leading inactive rows from a history CSV."""
    clean.run_cleaning(spark, args.csv, args.output, _build_activity_rule(args))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder's newest CSV into the games and history tables."""
    load.run_export_load(
        spark, args.folder, args.output, args.as_of, args.token, args.file
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert newly collected rows into the games and history tables."""
    raw_df = scan_table(spark, args.collected, "raw_history")
    merge.run_store_merge(args.tables, raw_df, args.output, args.as_of)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a store with exactly one row per game and calendar month."""
    repair.run_repair(*_open_store(spark, args), args.output)


def _chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a raw CSV's samples before and after cleaning, and its cleaned trend lines."""
    charts = chart.run_game_charts(
        spark, args.csv, args.output, args.games, _build_activity_rule(args)
    )
    charts.samples.orderBy("game_name", desc("stage"), "pos").show(
        args.rows, truncate=60
    )
    if charts.report["missing_games"]:
        charts.missing_games.toDF("missing", "n_requests").show(args.rows, truncate=60)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare models on the validation set and evaluate the seasonal model on the test set."""
    split_sizes = args.validation_rows, args.test_rows
    forecast.run_forecast_study(
        *_open_store(spark, args), args.output, args.games, *split_sizes
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run walk-forward backtests of the seasonal, lag-1 and ridge models."""
    features_df = build_features(*_open_store(spark, args), args.games)
    configs = backtest.build_default_configs(
        args.windows, args.main_window, args.features, args.alpha
    )
    backtest.run_backtest_suite(features_df, args.output, configs)


def _folds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest one window and target, and store every fold."""
    features_df = build_features(*_open_store(spark, args), args.games)
    config = BacktestConfig(args.window, args.features)
    folds_df = backtest.run_backtest(
        features_df, args.output, config, args.target
    ).folds
    folds_df.orderBy("game_name", desc("pos")).show(args.rows, truncate=60)


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run validation, test and backtests, and show each model's gain over the naive baseline."""
    split_sizes = args.validation_rows, args.test_rows
    study.run_study(
        *_open_store(spark, args), args.output, args.games, *split_sizes
    ).figures.show()


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, clean, load and forecast, resuming after the last completed stage."""
    pipeline = chain.Chain(
        spark,
        args.tables,
        args.output,
        args.as_of,
        _build_activity_rule(args),
        args.site,
    )
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from incoming files, resuming from the checkpoint."""
    job_factory, source_table, *static_tables = _STREAMS[args.name]
    stream_df = stream_table(spark, args.tables, source_table)
    store_path = resolve_path(spark, args.store or args.tables)
    job = job_factory(
        stream_df, args.folder, *scan_tables(spark, store_path, *static_tables)
    )
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        _output_result(job.catch_up(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries."""
    _output_result(
        named_queries()[args.name](spark, resolve_path(spark, args.tables)), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over games, player_history and the three summary views."""
    _open_store(spark, args)
    _output_result(spark.sql(args.statement), args)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List an output's superseded version folders, which can be deleted."""
    for folder in list_superseded_versions(spark, args.output):
        print(folder)


def _get_option_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each option."""
    return {
        "--limit": dict(
            type=int, default=0, help="collect only the first listings; 0 for all"
        ),
        "--site": dict(
            default=DEFAULT_SITE, help="the site that the pages were fetched from"
        ),
        "--threshold": dict(
            type=float, default=JOB_RULE.threshold, help="least active average"
        ),
        "--run-length": dict(
            type=int, default=JOB_RULE.run_length, help="active rows in a run"
        ),
        "--as-of": dict(
            type=datetime.date.fromisoformat,
            default=datetime.date.today(),
            help="the load date, which dates the running period",
        ),
        "--token": dict(
            default=DEFAULT_NAME_TOKEN, help="what the file's name must contain"
        ),
        "--file": dict(help="load this file instead of the newest"),
        "--games": dict(nargs="+", metavar="NAME", help="only these games"),
        "--validation-rows": dict(type=int, default=6, help="validation rows per game"),
        "--test-rows": dict(type=int, default=2, help="test rows per game"),
        "--current-names": dict(
            action="store_true", help="give each id only its current name"
        ),
        "--window": dict(
            type=int, default=DEFAULT_WINDOW, help="training rows per fold"
        ),
        "--target": dict(
            choices=(TARGET, "peak_players"), default=TARGET, help="what to predict"
        ),
        "--windows": dict(
            nargs="+", type=int, default=DEFAULT_WINDOWS, help="seasonal windows"
        ),
        "--main-window": dict(
            type=int, default=DEFAULT_WINDOW, help="lag-1 and ridge window"
        ),
        "--features": dict(
            nargs="+", default=SEASONAL_FEATURES, help="the models' inputs"
        ),
        "--alpha": dict(type=float, default=DEFAULT_ALPHA, help="the ridge penalty"),
        "--stage": dict(choices=chain.STAGES, help="run this stage alone"),
        "--store": dict(help="where games and player_history lie, if not in TABLES"),
        "--every": dict(
            metavar="INTERVAL", help="keep running, such as every '5 minutes'"
        ),
        "--output": dict(help="also store the whole result here"),
        "--rows": dict(type=int, default=20, help="rows to print"),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_specs = _get_option_specs()

    def add_command(name: str, handler, arguments: str, name_choices=None) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if name_choices:
            subparser.add_argument(
                "name",
                metavar="NAME",
                choices=name_choices,
                help=", ".join(name_choices),
            )
        for argument in arguments.split():
            subparser.add_argument(
                argument, **option_specs.get(argument, {"metavar": argument.upper()})
            )

    add_command("collect", _collect, "tables output --limit --site")
    add_command("clean", _clean, "csv output --threshold --run-length")
    add_command("load", _load, "folder output --as-of --token --file")
    add_command("merge", _merge, "tables collected output --as-of")
    add_command("repair", _repair, "tables output --current-names")
    add_command("chart", _chart, "csv output --games --threshold --run-length --rows")
    model_args = "tables output --games --current-names"
    add_command("forecast", _forecast, f"{model_args} --validation-rows --test-rows")
    add_command(
        "backtest",
        _backtest,
        f"{model_args} --windows --main-window --features --alpha",
    )
    add_command("folds", _folds, f"{model_args} --window --target --features --rows")
    add_command("study", _study, f"{model_args} --validation-rows --test-rows")
    add_command(
        "chain", _chain, "tables output --stage --as-of --threshold --run-length --site"
    )
    add_command(
        "stream", _stream, "tables folder --store --every --output --rows", _STREAMS
    )
    add_command("query", _query, "tables --output --rows", sorted(named_queries()))
    add_command("sql", _sql, "tables statement --current-names --output --rows")
    add_command("superseded", _superseded, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playtide").setLevel(logging.INFO)
    try:
        args.run(create_session_builder().getOrCreate(), args)
    except PlaytideError as error:
        print(f"playtide: {error}", file=sys.stderr)
        return 1
    return 0
