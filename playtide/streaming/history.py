"""Streaming jobs that consume scraped history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    collect_set,
    count,
    desc,
    lit,
    size,
    struct,
    try_divide,
    when,
    year,
)

from playtide.functions.months import CURRENT_PERIOD_LABEL
from playtide.operators.merging import HISTORY_KEY, RECORD_PRECEDENCE
from playtide.operators.ordering import top_k_rows_per_group
from playtide.operators.periods import filter_dated_rows, replace_nan_with_null
from playtide.streaming.job import StreamJob, for_each_cached_batch, create_upsert_job
from playtide.streaming.upserts import UpsertTable


def history_upsert(raw: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts the latest record per id and month label, in any arrival order.

    Rows with a null month label go to the ``unlabelled_rows`` side table, counted per batch.
    """
    value_columns = ["game_name", "avg_players", "peak_players", "scraped_at"]
    records = replace_nan_with_null(raw).select(*HISTORY_KEY, *value_columns)
    has_label = col("month").isNotNull()

    def count_unlabelled_rows(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_id_column = lit(batch_id).cast("long").alias("batch_id")
        grouped = batch_df.filter(~has_label).groupBy(batch_id_column, *records.columns)
        return grouped.agg(count("*").alias("n_rows"))

    precedence = [*RECORD_PRECEDENCE, "game_name"]
    result_table = UpsertTable(f"{folder}/result", records, HISTORY_KEY, precedence)
    unlabelled_table = UpsertTable(
        f"{folder}/unlabelled_rows",
        count_unlabelled_rows(records, 0),
        ["batch_id", *records.columns],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_table.upsert(batch_df.filter(has_label), batch_id)
        unlabelled_table.upsert(count_unlabelled_rows(batch_df, batch_id), batch_id)

    writer = for_each_cached_batch(records, write_batch)
    return StreamJob(
        folder, writer, result_table.read, {"unlabelled_rows": unlabelled_table.read}
    )


def yearly_trends(raw: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains each id's yearly mean and peak from its latest monthly records.

    State is bounded to twelve records per id and year. A revision replaces that month's
    previous value, so the yearly peak can decrease.
    """
    record = struct(*RECORD_PRECEDENCE)
    latest_by_month = (
        F.max(when(col("month_num") == month, record)) for month in range(1, 13)
    )
    averages = array_compact(col("readings.avg_players"))
    total = aggregate(averages, lit(0.0), lambda acc, x: acc + x)
    yearly_stats = (
        filter_dated_rows(raw)
        .withColumns({"year": year("date"), "month_num": F.month("date")})
        .groupBy("appid", "year")
        .agg(array_compact(array(*latest_by_month)).alias("readings"))
        .select(
            "appid",
            "year",
            size("readings").cast("long").alias("n_months"),
            try_divide(total, size(averages)).alias("avg_players_year"),
            array_max("readings.peak_players").alias("peak_players_year"),
        )
    )
    return create_upsert_job(yearly_stats, folder, ["appid", "year"])


def daily_leaders(raw: DataFrame, folder: str, k: int = 5) -> StreamJob:
    """Create a job that maintains each day's top ``k`` games by rolling 30-day average.

    Each game is ranked by its last scrape of the day. A later scrape can lower a top game's
    value, so all daily values are stored and the days present in a batch are re-ranked.
    """
    day = col("scrape_day")
    scrapes = (
        replace_nan_with_null(raw)
        .filter(
            col("month").contains(CURRENT_PERIOD_LABEL) & col("avg_players").isNotNull()
        )
        .withColumn("scrape_day", col("scraped_at").cast("date"))
        .select(day, "appid", "scraped_at", "avg_players")
    )

    def rank_games(daily_values: DataFrame) -> DataFrame:
        top = top_k_rows_per_group(
            daily_values, ["scrape_day"], [desc("avg_players"), "appid"], k
        )
        return top.select(day, "place", "appid", "avg_players")

    daily_table = UpsertTable(
        f"{folder}/daily_values",
        scrapes,
        keys=["scrape_day", "appid"],
        precedence=["scraped_at", "avg_players"],
        partition_by=["scrape_day"],
    )
    result_table = UpsertTable(
        f"{folder}/result", rank_games(daily_table.read()), ["scrape_day", "place"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.upsert(batch_df, batch_id)
        [affected_days] = batch_df.agg(collect_set(day)).first()
        result_table.upsert(
            rank_games(daily_table.read().filter(day.isin(affected_days))), batch_id
        )

    return StreamJob(
        folder, for_each_cached_batch(scrapes, write_batch), result_table.read
    )
