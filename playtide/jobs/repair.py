"""Repair job: deduplicate and gap-fill a store so lags and windows align with calendar months."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, month, year, zeroifnull

from playtide.functions.months import month_label
from playtide.jobs.actions import write_report, run_concurrently
from playtide.operators.loading import HISTORY_COLUMNS
from playtide.operators.repair import repair_months, with_rejection_reason
from playtide.sources.tables import write_table
from playtide.sources.versions import new_version


@dataclass(frozen=True)
class RepairResult:
    """Outputs of a repair job, read back from storage."""

    history: DataFrame
    set_aside: DataFrame
    report: dict[str, int]


def run_repair(games: DataFrame, history: DataFrame, output: str) -> RepairResult:
    """Write a store with one row per game and month, in the standard layout other jobs read.

    Rows with an unknown game, no date or no average are quarantined in the ``set_aside`` table.
    """
    spark = games.sparkSession
    validated_df = with_rejection_reason(games, history)
    date_col = col("date")
    repaired_obs = Observation()
    rejected_obs = Observation()
    repaired_df = (
        repair_months(validated_df.filter(isnull("reason")))
        .withColumns(
            {
                "month": month_label(date_col),
                "year": year(date_col),
                "month_num": month(date_col),
            }
        )
        .select(*HISTORY_COLUMNS, "n_source_rows")
        .observe(
            repaired_obs,
            zeroifnull(F.sum("n_source_rows")).alias("good"),
            count_if(col("n_source_rows") > 0).alias("readings"),
            count_if(col("n_source_rows") == 0).alias("filled"),
        )
    )
    rejected_df = validated_df.dropna(subset="reason").observe(
        rejected_obs, count("*").alias("n")
    )
    with new_version(spark, output) as version_dir:
        saved_history, saved_rejects, _ = run_concurrently(
            spark,
            lambda: write_table(repaired_df, version_dir, "player_history"),
            lambda: write_table(rejected_df, version_dir, "set_aside"),
            lambda: write_table(games, version_dir, "games"),
        )
        report = {
            "rows_read": repaired_obs.get["good"] + rejected_obs.get["n"],
            "rows_set_aside": rejected_obs.get["n"],
            "repeats_removed": repaired_obs.get["good"] - repaired_obs.get["readings"],
            "months_filled": repaired_obs.get["filled"],
        }
        write_report(spark, version_dir, report)
    return RepairResult(saved_history, saved_rejects, report)
