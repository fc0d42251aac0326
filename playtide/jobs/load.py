"""Load jobs: write history records to a store of two tables and three summary views."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from playtide.jobs.actions import write_report, run_concurrently
from playtide.operators import merging, views
from playtide.operators.cleaning import JOB_RULE, ActivityRule, trim_leading_inactive
from playtide.operators.loading import distinct_games, project_history
from playtide.schemas import RAW_RECORD_SCHEMA, require_columns
from playtide.sources import history_csv
from playtide.sources.exports import DEFAULT_NAME_TOKEN, ExportFolder, Exports
from playtide.sources.storage import size_limit, staged, workspace
from playtide.sources.tables import scan_parquet, scan_tables, table_path, write_table
from playtide.sources.versions import new_version, resolve_path

# Each task sorts its whole input partition, which takes about 20x its Parquet size in memory.
_SORTED_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class LoadResult:
    """Output tables of a load job, read back from storage."""

    games: DataFrame
    history: DataFrame
    report: dict


@dataclass(frozen=True)
class ExportRecords:
    """Typed records and malformed lines of an export directory, read back from storage."""

    records: DataFrame
    bad_lines: DataFrame


def run_load(records: DataFrame, output: str, as_of: datetime.date) -> LoadResult:
    """Overwrite the store at ``output`` with raw or cleaned records and register its views.

    Both tables are committed atomically. ``as_of`` is the load date. The report contains the
    number of rows read, the number of games and records written, and the year range.
    """
    require_columns(records, RAW_RECORD_SCHEMA)
    spark = records.sparkSession
    with new_version(spark, output) as version_dir:
        result = _write_tables(records, version_dir, as_of)
        write_report(spark, version_dir, result.report)
    views.register_views(result.games, result.history)
    return result


def _write_tables(
    records: DataFrame, version_dir: str, as_of: datetime.date
) -> LoadResult:
    input_obs = Observation()
    games_obs = Observation()
    history_obs = Observation()
    games_df = distinct_games(records).observe(games_obs, count("*").alias("n_games"))
    history_df = (
        project_history(
            records.observe(input_obs, count("*").alias("rows_read")), as_of
        ).observe(history_obs, count("*").alias("n_records"), *views.year_range())
        # Sorting lets single-game queries skip data using Parquet min/max statistics.
        .sortWithinPartitions("appid")
    )
    spark = records.sparkSession
    with size_limit(spark, "spark.sql.files.maxPartitionBytes", _SORTED_BYTES_PER_TASK):
        games, history = run_concurrently(
            spark,
            lambda: write_table(games_df, version_dir, "games"),
            lambda: write_table(history_df, version_dir, "player_history"),
        )
    return LoadResult(games, history, input_obs.get | games_obs.get | history_obs.get)


def get_latest_top_games(
    games: DataFrame, history: DataFrame
) -> list[tuple[str | None, str]]:
    """Return the name and formatted average of the top five latest records, for reporting."""
    top_games = views.top_latest(games, history).collect()
    return [(row.game_name, row.avg_players_text) for row in top_games]


def run_export_load(
    spark: SparkSession,
    source: str | Exports,
    output: str,
    as_of: datetime.date,
    token: str = DEFAULT_NAME_TOKEN,
    file_name: str | None = None,
) -> LoadResult:
    """Load ``file_name``, or else the latest CSV in ``source`` with ``token`` in its name.

    Behaves like ``run_load``, but also writes the file's ``bad_lines`` alongside the tables and
    reports the file name and the five games with the highest latest average. Raises
    ``MissingInputError`` and writes nothing if no file matches.
    """
    exports = _open_exports(spark, source)
    selected_file = exports.choose(token, file_name)
    with (
        staged(exports.scan(selected_file)) as lines,
        new_version(spark, output) as version_dir,
    ):
        result, _ = run_concurrently(
            spark,
            lambda: _write_tables(
                history_csv.select_records_with_dates(lines), version_dir, as_of
            ),
            lambda: write_table(history_csv.bad_lines(lines), version_dir, "bad_lines"),
        )
        result.report.update(
            file=selected_file,
            top_latest=get_latest_top_games(result.games, result.history),
        )
        write_report(spark, version_dir, result.report)
    views.register_views(result.games, result.history)
    return result


def read_exports(
    spark: SparkSession, source: str | Exports, output: str
) -> ExportRecords:
    """Write the records of all files in ``source`` to one table, plus a ``bad_lines`` table."""
    with (
        staged(_open_exports(spark, source).scan_all()) as lines,
        new_version(spark, output) as version_dir,
    ):
        tables = run_concurrently(
            spark,
            lambda: write_table(
                history_csv.select_valid_records(lines), version_dir, "records"
            ),
            lambda: write_table(history_csv.bad_lines(lines), version_dir, "bad_lines"),
        )
    return ExportRecords(*tables)


def _open_exports(spark: SparkSession, source: str | Exports) -> Exports:
    return ExportFolder(spark, source) if isinstance(source, str) else source


def run_ranking(
    raw_df: DataFrame, output: str, as_of: datetime.date, rule: ActivityRule = JOB_RULE
) -> DataFrame:
    """Clean and load raw records, then rank the games by their lifetime average."""
    require_columns(raw_df, RAW_RECORD_SCHEMA)
    with workspace(raw_df.sparkSession) as stage:
        result = run_load(
            trim_leading_inactive(raw_df, rule, stage=stage), output, as_of
        )
    return views.top_games_avg(result.games, result.history)


def open_store(
    spark: SparkSession, store: str, current_names: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the games and history of the last committed load or merge and register SQL views.

    With ``current_names``, each id keeps only its current name, so a renamed game counts once.
    """
    version_dir = resolve_path(spark, store)
    games, history = scan_tables(spark, version_dir, "games", "player_history")
    if current_names:
        games = merging.current_names(
            scan_parquet(spark, table_path(version_dir, "games"))
        )
    views.register_views(games, history)
    return games, history
