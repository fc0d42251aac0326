"""Streaming evaluation of next-month forecasts against actual values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playtide.functions.metrics import mean_absolute_error
from playtide.functions.months import month_label
from playtide.functions.numbers import nan_to_null
from playtide.operators.features import build_features
from playtide.operators.joins import join_lookup, build_bloom_filter
from playtide.operators.regression import forecast_ahead
from playtide.sources import versions
from playtide.sources.tables import replace_table, scan_parquet, table_path
from playtide.streaming.job import StreamJob
from playtide.streaming.upserts import UpsertTable

_JOIN_KEY = ("game_name", "month")


def forecast_errors(
    raw: DataFrame, folder: str, games: DataFrame, history: DataFrame
) -> StreamJob:
    """Create a job that joins each game's forecast for the month after ``history`` to its actual.

    The models are fitted once, when ``folder`` is first used; a restarted job reuses the stored
    forecasts. The running MAE of the model and of the naive baseline is available in the job's
    report and in the ``errors`` side table.
    """
    forecasts = _write_forecasts(games, history, f"{folder}/forecasts")
    forecast_lookup = forecasts.withColumn("month", month_label(col("date")))
    actuals = raw.select(
        "game_name",
        "month",
        "scraped_at",
        nan_to_null(col("avg_players")).alias("actual"),
    ).filter(col("actual").isNotNull())
    # Prefilter before the join: a scrape has a game's full history, but at most one month matches.
    bloom_filter = build_bloom_filter(forecast_lookup, _JOIN_KEY)

    def join_forecasts(batch_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(bloom_filter(batch_df), forecast_lookup, _JOIN_KEY)
        return joined_df.select(*forecasts.columns, "actual", "scraped_at")

    result_table = UpsertTable(
        f"{folder}/result",
        join_forecasts(actuals),
        ["game_name"],
        precedence=["scraped_at", "actual"],
    )

    def compute_metrics() -> DataFrame:
        return result_table.read().agg(
            count("*").alias("n_games"),
            mean_absolute_error(col("actual"), col("forecast")).alias("mae"),
            mean_absolute_error(col("actual"), col("naive")).alias("naive_mae"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_table.upsert(join_forecasts(batch_df), batch_id)

    return StreamJob(
        folder,
        actuals.writeStream.foreachBatch(write_batch),
        result=lambda: result_table.read().drop("scraped_at"),
        side_tables={"errors": compute_metrics},
        report=lambda: compute_metrics().first().asDict(),
    )


def _write_forecasts(games: DataFrame, history: DataFrame, output: str) -> DataFrame:
    spark = games.sparkSession
    current_version = versions.find_current_version(spark, output)
    if current_version is not None:
        return scan_parquet(spark, table_path(current_version, "forecasts"))
    features = build_features(games, history.drop("peak_players"))
    return replace_table(
        forecast_ahead(features, months=1).drop("horizon"), output, "forecasts"
    )
