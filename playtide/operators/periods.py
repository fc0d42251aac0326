"""Derive date and period columns from the month labels of scraped records."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from playtide.functions.months import parse_month_date, parse_month_num, parse_year
from playtide.functions.numbers import nan_to_null


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown does not evaluate it again."""
    return explode(array(expr))


def replace_nan_with_null(records: DataFrame) -> DataFrame:
    """Replace NaN with null in ``avg_players``."""
    return records.withColumn("avg_players", nan_to_null(col("avg_players")))


def with_dates(records: DataFrame) -> DataFrame:
    """Add a strictly parsed ``date`` and replace NaN with null in ``avg_players``."""
    return replace_nan_with_null(records).withColumn(
        "date", parse_month_date(col("month"))
    )


def filter_dated_rows(records: DataFrame) -> DataFrame:
    """Return the rows of ``with_dates`` with a non-null ``date``."""
    parsed_df = replace_nan_with_null(records).withColumn(
        "date", _evaluate_once(parse_month_date(col("month")))
    )
    return parsed_df.filter(col("date").isNotNull())


def with_periods(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Add leniently parsed ``year`` and ``month_num``, plus ``date`` if that column is missing.

    ``as_of`` is the load date, used to resolve the current, in-progress period.
    """
    month_label = col("month")
    if "date" not in records.columns:
        records = records.withColumn("date", parse_month_date(month_label))
    return records.withColumn(
        "year", _evaluate_once(parse_year(month_label, as_of))
    ).withColumn("month_num", parse_month_num(month_label, col("year"), as_of))


def drop_invalid_periods(records: DataFrame) -> DataFrame:
    """Drop rows whose label has no parsable year. Rows missing only ``date`` are kept."""
    return records.filter(col("year").isNotNull())
