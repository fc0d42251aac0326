"""Data quality checks for export files before a load and for stored tables after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, when

from playtide.functions.months import month_index
from playtide.sources.exports import DEFAULT_NAME_TOKEN, Exports, is_eligible_export

_REQUIRED_HISTORY_COLUMNS = ("month", "avg_players", "peak_players", "date")
_LINE_STATUSES = ("blank", "header", "good", "bad")


def export_file_audit(exports: Exports, token: str = DEFAULT_NAME_TOKEN) -> DataFrame:
    """Count each file's lines by status and flag whether it is eligible and chosen for loading."""
    line_counts_df = (
        exports.scan_all()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                count_if(col("verdict") == status).alias(f"n_{status}")
                for status in _LINE_STATUSES
            ),
        )
    )
    file_name = col("file_name")
    return (
        exports.files()
        .select(
            file_name,
            is_eligible_export(file_name, token).alias("eligible"),
            file_name.eqNullSafe(exports.newest(token).scalar()).alias("chosen"),
        )
        .join(line_counts_df, "file_name", "left")
        .fillna(0)
    )


def constraint_report(games: DataFrame, history: DataFrame) -> DataFrame:
    """Count violations of each key and not-null constraint, none of which Parquet enforces."""
    game_counts_df = games.groupBy("appid").agg(
        F.count("*").alias("n_names"),
        count_if(col("game_name").isNull()).alias("no_name"),
    )
    history_counts_df = history.groupBy("appid").agg(
        F.count("*").alias("n_records"),
        *(
            count_if(col(name).isNull()).alias(f"no_{name}")
            for name in _REQUIRED_HISTORY_COLUMNS
        ),
    )
    violations = {
        "games_appid_unique": col("n_names") - 1,
        "games_game_name_not_null": col("no_name"),
        "history_appid_in_games": when(col("n_names").isNull(), col("n_records")),
        **{
            f"history_{name}_not_null": col(f"no_{name}")
            for name in _REQUIRED_HISTORY_COLUMNS
        },
    }
    return (
        game_counts_df.join(history_counts_df, "appid", "full")
        .agg(
            *(
                coalesce(F.sum(count), lit(0)).alias(rule)
                for rule, count in violations.items()
            )
        )
        .unpivot([], list(violations), "rule", "violations")
    )


def series_continuity_report(history: DataFrame) -> DataFrame:
    """Report duplicate, conflicting and missing months per app ID; these distort row-based lags."""

    def has_conflict(col_name: str):
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(col_name) != F.max(col_name))

    monthly_df = history.groupBy("appid", month_index(col("date")).alias("period")).agg(
        F.count("*").alias("n"),
        (has_conflict("avg_players") | has_conflict("peak_players")).alias("differ"),
    )
    period = col("period")
    has_date = col("period").isNotNull()
    # Aggregation leaves one row per calendar month, so this window is small even for a hot key.
    gap = period - lag(period).over(Window.partitionBy("appid").orderBy(period)) - 1
    return (
        monthly_df.withColumn("gap", coalesce(gap, lit(0)).cast("long"))
        .groupBy("appid")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(has_date, 0).otherwise(col("n"))).alias("undated_rows"),
            F.count(period).alias("n_months"),
            F.sum(when(has_date, col("n") - 1).otherwise(0)).alias("repeated_rows"),
            count_if(has_date & col("differ")).alias("conflicting_months"),
            F.sum("gap").alias("missing_months"),
            F.max("gap").alias("longest_gap"),
        )
    )
