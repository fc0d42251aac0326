"""Cleaning job: remove each game's leading inactive months from the raw history CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from playtide.jobs.actions import write_report, run_concurrently
from playtide.operators.cleaning import JOB_RULE, ActivityRule, trim_leading_inactive
from playtide.schemas import RAW_RECORD_SCHEMA
from playtide.sources import history_csv
from playtide.sources.storage import staged
from playtide.sources.tables import write_table
from playtide.sources.versions import new_version


@dataclass(frozen=True)
class CleaningResult:
    """Outputs of a cleaning job, read back from storage."""

    records: DataFrame
    bad_lines: DataFrame
    report: dict[str, int]


def run_cleaning(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    rule: ActivityRule = JOB_RULE,
) -> CleaningResult:
    """Trim leading inactive months and write a six-column CSV plus a ``bad_lines`` table.

    ``source`` is the path of a history CSV or a DataFrame of its validated lines. Dates are
    re-parsed from the month labels, so cleaning is idempotent.
    """
    validated_df = (
        history_csv.scan_csv(spark, source) if isinstance(source, str) else source
    )
    with staged(validated_df) as lines, new_version(spark, output) as version_dir:
        raw_df = history_csv.select_valid_records(lines).select(
            *RAW_RECORD_SCHEMA.names
        )
        output_obs = Observation()
        cleaned_df = trim_leading_inactive(raw_df, rule).observe(
            output_obs, count("*").alias("rows_after")
        )
        records, bad_lines, report = run_concurrently(
            spark,
            lambda: history_csv.write_csv(cleaned_df, version_dir),
            lambda: write_table(history_csv.bad_lines(lines), version_dir, "bad_lines"),
            lambda: _count_input(lines),
        )
        report |= output_obs.get
        report["rows_removed"] = report["rows_before"] - report["rows_after"]
        write_report(
            spark, version_dir, report | {"csv": history_csv.records_path(version_dir)}
        )
    return CleaningResult(records, bad_lines, report)


def _count_input(lines: DataFrame) -> dict[str, int]:
    is_valid = col("verdict") == "good"
    counts = lines.agg(
        count_if(col("verdict") == "bad").alias("bad_lines"),
        count_distinct(when(is_valid, col("game_name"))).alias("games_before"),
        count_if(is_valid).alias("rows_before"),
    )
    return counts.first().asDict()
