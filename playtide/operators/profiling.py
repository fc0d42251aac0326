"""Data profiling for scraped history: dataset shape, record counts per game and month labels."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    month,
    year,
)

from playtide.operators.ordering import top_k_rows
from playtide.operators.periods import with_periods


def dataset_profile(records: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns, distinct names and distinct app IDs."""
    # Pre-aggregate by ID and name so that the two distinct counts do not expand every input row.
    return (
        records.groupBy("appid", "game_name")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            lit(len(records.columns)).alias("n_cols"),
            count_distinct("game_name").alias("n_games"),
            count_distinct("appid").alias("n_appids"),
        )
    )


def distinct_names(records: DataFrame) -> DataFrame:
    """Return the distinct non-null game names."""
    return records.select("game_name").filter(col("game_name").isNotNull()).distinct()


def records_per_game(records: DataFrame) -> DataFrame:
    """Count the records for each non-null game name."""
    named_df = records.filter(col("game_name").isNotNull())
    return named_df.groupBy("game_name").agg(count("*").alias("n_records"))


def top_by_records(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` game names with the most records, breaking ties by name."""
    return top_k_rows(records_per_game(records), [desc("n_records"), "game_name"], k)


def parse_month_labels(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compare the strict (cleaning) and lenient (loading) parses of each distinct month label."""
    month_label = col("month")
    is_same_month = (year("date") == col("year")) & (month("date") == col("month_num"))
    return (
        records.filter(month_label.isNotNull())
        .groupBy(month_label)
        .agg(count("*").alias("n_rows"))
        .transform(with_periods, as_of)
        .withColumn("agree", coalesce(is_same_month, lit(False)))
    )
