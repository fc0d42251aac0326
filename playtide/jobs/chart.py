"""Chart jobs: build trend lines for the requested games and report games with no data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtide.jobs.actions import write_report, run_concurrently, write_counted
from playtide.operators import charts
from playtide.operators.cleaning import (
    JOB_RULE,
    ActivityRule,
    get_first_rows_by_stage,
    mark_active,
)
from playtide.operators.joins import Names, filter_games, union_all
from playtide.sources import history_csv
from playtide.sources.storage import workspace
from playtide.sources.versions import new_version

_POINT_COLUMNS = ("pos", "month", "date", "avg_players", "peak_players")


@dataclass(frozen=True)
class TrendChartsResult:
    """Trend lines in plot order and the saved table of requested games with no data."""

    panels: DataFrame
    missing_games: DataFrame


def run_trend_charts(
    raw_df: DataFrame, output: str, names: Names = None, rule: ActivityRule = JOB_RULE
) -> TrendChartsResult:
    """Build trend panels for the named games (all by default) and report unmatched names."""
    spark = raw_df.sparkSession
    unmatched_df = charts.missing_games(() if names is None else names, raw_df)
    with new_version(spark, output) as version_dir:
        panels, (missing_df, n_missing) = run_concurrently(
            spark,
            lambda: charts.build_trend_panels(raw_df, names, rule),
            lambda: write_counted(unmatched_df, version_dir, "missing_games"),
        )
        write_report(spark, version_dir, {"missing_games": n_missing})
    return TrendChartsResult(panels, missing_df)


@dataclass(frozen=True)
class GameChartsResult:
    """Outputs of a chart job, read back from storage."""

    samples: DataFrame
    lines: DataFrame
    missing_games: DataFrame
    bad_lines: DataFrame
    report: dict[str, int]

    def sections(self) -> DataFrame:
        """Union the samples, trend lines and missing games, labelled by a ``section`` column."""
        missing_df = self.missing_games.withColumns(
            {"section": lit("missing"), "pos": lit(1)}
        )
        return union_all(
            self.samples.withColumnRenamed("stage", "section"),
            self.lines.withColumn("section", lit("chart")),
            missing_df,
        ).select("game_name", "section", *_POINT_COLUMNS, "range_label")


def run_game_charts(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    names: Names = None,
    rule: ActivityRule = JOB_RULE,
    n_sample_rows: int = 5,
) -> GameChartsResult:
    """Write cleaned trend lines and pre- and post-cleaning sample rows for the named games.

    ``source`` is the path of a raw CSV or a DataFrame of its validated lines. Malformed lines
    and names with no records do not fail the job; they are saved and counted.
    """
    validated_df = (
        history_csv.scan_csv(spark, source) if isinstance(source, str) else source
    )
    with workspace(spark) as stage, new_version(spark, output) as version_dir:
        lines = stage(validated_df)
        records = filter_games(history_csv.select_valid_records(lines), names)
        flagged_df = mark_active(records, rule, stage=stage)
        samples = get_first_rows_by_stage(flagged_df, n_sample_rows, "month")
        tables = {
            "samples": samples.select("game_name", "stage", *_POINT_COLUMNS),
            "lines": charts.build_trend_lines(flagged_df).select(
                "game_name", *_POINT_COLUMNS, "range_label"
            ),
            "missing_games": charts.missing_games(
                () if names is None else names, flagged_df
            ),
            "bad_lines": history_csv.bad_lines(lines),
        }
        writes = (
            partial(write_counted, df, version_dir, name) for name, df in tables.items()
        )
        saved_tables, counts = zip(*run_concurrently(spark, *writes))
        report = dict(zip(tables, counts))
        write_report(spark, version_dir, report)
    return GameChartsResult(*saved_tables, report)
